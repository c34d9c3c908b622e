"""Marking functions of (session, data folder) as queries."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tubelens.session import apply_defaults

QueryFn = Callable[[SparkSession, str], DataFrame]


def query(fn: QueryFn) -> QueryFn:
    """Run ``fn`` with the session settings the transforms rely on (UTC times)."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        apply_defaults(spark)
        return fn(spark, data_dir)

    return run
