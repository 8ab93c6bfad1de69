"""From raw documents to piece ids for training: each stage takes what the one before it kept.

Documents without a certain language go, one of each group of near duplicates stays, documents that
hold benchmark items go, secrets are redacted, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergeloom.llm import decontamination, language_id, near_duplicates, pieces, secret_scan
from mergeloom.llm.common import find_package, read_documents
from mergeloom.session import TableStore


#: Text bytes that a Python worker gets at once. The Arrow buffers on both sides and what a stage makes of a text take
#: many times as much, and workers keep it between stages.
BATCH_BYTES = 2 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers find the package, and hand them texts in batches of bounded size."""
    find_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is certain, by dictionaries learned from those that carry a label."""
    prepare_workers(spark)
    return language_id.keep_identified(docs, language_id.learn_dictionaries(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    prepare_workers(spark)
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    prepare_workers(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    prepare_workers(spark)
    return secret_scan.redact_secrets(docs, secret_scan.learn_formats(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their piece ids, and whether these decode to the very text."""
    prepare_workers(spark)
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("benchmarks", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next one reads it."""
    store = TableStore(spark)
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = store.save(stage(spark, docs, folder), name.replace(" ", "_"), publish=False)
    return docs
