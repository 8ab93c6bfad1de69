"""Reuse of built column expressions within one Spark application.

Building a large expression (staging a feed is thousands of nodes) costs one call into
the JVM per node. The expressions are unresolved and immutable, so a list built once can
serve every later plan of the same application; the cache key includes the application
id so a new Spark context never sees expressions of an old one.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_application(fn):
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (sc.applicationId if sc is not None else None, args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
