"""The broker capture: one row per delivered message.

In production the capture is a Kafka topic; here, and in tests, it is a
folder of Parquet files with the same columns, read in batch or as a file
stream.  ``maxFilesPerTrigger`` is the back-pressure knob.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import TABLE_SCHEMAS, table_path

MESSAGE_SCHEMA = TABLE_SCHEMAS["telemetry_messages"]


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """All captured messages as a batch DataFrame, spread over the cluster's cores.

    JSON parsing dominates every job that reads the capture.  A large
    capture splits into many scan tasks by itself; a small one written as a
    few large row groups would be parsed by a few tasks only, so it is
    spread round-robin over all cores first (a shuffle of a small input).
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(root, "telemetry_messages"))
    return spread_small_input(messages)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured messages as a stream with a declared schema.

    ``fmt="kafka"`` subscribes to a broker instead (the Kafka connector must be
    on the classpath); its ``value``/``timestamp``/``partition``/``offset``
    columns are renamed to the capture's names.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.selectExpr(
            "offset AS sequence_number", "CAST(partition AS STRING) AS partition_id",
            "timestamp AS enqueued_time", "CAST(key AS STRING) AS partition_key", "value AS body")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(MESSAGE_SCHEMA).load(path)


def stream_table(spark: SparkSession, path: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly appended rows of a Parquet table (bronze, silver, ...) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
