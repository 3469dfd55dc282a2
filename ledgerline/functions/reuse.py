"""Build a column expression once per Spark context and reuse it.

Every PySpark column operation is a call into the JVM; the loader's large
expressions (CSV record formatting, typing, target conformance) would otherwise
be rebuilt call by call for every run. Column expressions are immutable and can
be shared by any number of DataFrames of the same context.
"""

from __future__ import annotations

import functools
import threading

from pyspark import SparkContext


def per_context(build):
    cache: dict = {}
    lock = threading.Lock()

    @functools.wraps(build)
    def cached(*args):
        context = SparkContext._active_spark_context
        with lock:
            if cache.get("__context") is not context:
                cache.clear()
                cache["__context"] = context
            if args not in cache:
                cache[args] = build(*args)
            return cache[args]

    return cached
