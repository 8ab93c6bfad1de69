"""mergeloom: profile, normalize, merge and export multi-source entity records with Spark.

The library turns overlapping JSON feeds about the same people into one table of
entity records. Every operator is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so the whole flow is one lazy Spark plan that
Catalyst optimizes and that scales with the cluster.

Layers:

* ``mergeloom.sources``    read the raw feeds (JSONL lines, JSON-array files), load and sample them, and write tables.
* ``mergeloom.functions``  column helpers: typed JSON access, text cleaning, date parsing, hashing, rounding.
* ``mergeloom.operators``  normalization, merge rules, derived fields, export, audits and profiling.
* ``mergeloom.streaming``  incremental loads and upserts with Structured Streaming.
* ``mergeloom.plans``      ready-made jobs over a folder of feed tables.
"""

from datetime import datetime, timezone

__version__ = "0.1.0"

#: The run time used by the ready-made jobs; every operator that needs a clock takes it as a parameter.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
