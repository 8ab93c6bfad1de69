"""The network of profiles that are viewed together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_rank(links: DataFrame, nodes: DataFrame, checkpoint: Callable[[DataFrame], DataFrame],
              damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``slug, score`` for every row of ``nodes``, from distinct ``links`` (``slug, target``); scores sum to 1, and what
    nodes without links hold is spread evenly.

    Even spreading only scales all scores alike, so each node starts with 1 and passes ``damping`` of what it last got
    on along its links; scores are the sums of all that nodes got. Nodes that nobody links to drop out at once. When
    every node gets nearly the same share of what it got a step before, the rest is a geometric series and is added
    at once. No score is off by more than ``tolerance`` of the total."""
    counts = links.groupBy("slug").agg((F.lit(damping) / F.count("*")).alias("share"))
    shares = checkpoint(links.join(counts, "slug"))
    steps = [checkpoint(nodes.select("slug", F.lit(1.0).alias("got"), F.lit(0.0).alias("before")))]
    got = total = float(steps[0].count())
    rest = 1.0
    while got:
        passed = shares.join(steps[-1], "slug").select(F.col("target").alias("slug"), (F.col("share") * F.col("got")).alias("got"),
                                                       F.lit(0.0).alias("before"))
        kept = steps[-1].filter("got > 0").select("slug", F.lit(0.0).alias("got"), F.col("got").alias("before"))
        steps.append(checkpoint(passed.unionByName(kept).groupBy("slug").agg(F.sum("got").alias("got"), F.sum("before").alias("before"))))
        sums = steps[-1].agg(F.sum("got"), F.sum("before")).first()
        got = sums[0] or 0.0
        total += got
        ratio = got / sums[1]
        off = steps[-1].agg(F.sum(F.abs(F.col("got") - ratio * F.col("before")))).first()[0]
        rest = 1 / (1 - ratio)
        if off * damping / (1 - damping) * rest <= tolerance * total:
            break
    total += got * (rest - 1)
    parts = [step.select("slug", (F.col("got") * (rest if i == len(steps) - 1 else 1.0)).alias("got")) for i, step in enumerate(steps)]
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.unionByName(part)
    return everything.groupBy("slug").agg((F.sum("got") / total).alias("score"))
