"""One name-to-path mapping for every table the jobs read.

Tables live as Parquet under a root folder, one ``<name>.parquet`` each.
Jobs name tables, never paths, so moving the lake means changing the root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "telemetry_messages": T.StructType([
        T.StructField("sequence_number", T.LongType()),
        T.StructField("partition_id", T.StringType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the lake ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table (filters and projections reach the Parquet reader)."""
    return spark.read.parquet(table_path(root, name))
