"""Reading the landed input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tubelens.schemas import INPUT_TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Columns absent from the files read as null; extra columns are ignored.
    The declared schema keeps the scan from sampling files for inference.
    """
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(base_dir, name))


def read_with_position(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table keeping each row's stored position as ``__file`` and ``__row``.

    Some rules break ties by the order in which rows were stored; the file
    path and the row's index inside its file make that order explicit.
    """
    df = spark.read.schema(INPUT_TABLES[name]).parquet(table_path(base_dir, name))
    return df.select("*", F.col("_metadata.file_path").alias("__file"),
                     F.col("_metadata.row_index").alias("__row"))


def read_optional(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but an absent table is an empty one."""
    path = table_path(base_dir, name)
    if _exists(spark, path):
        return read_table(spark, base_dir, name)
    return empty(spark, INPUT_TABLES[name])


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path and not path.startswith("file:"):
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    return _exists(spark, path)
