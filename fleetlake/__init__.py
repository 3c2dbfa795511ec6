"""Fleet telemetry lakehouse on Apache Spark.

Raw broker messages become an append-only bronze table, validated and
deduplicated silver trip events, enriched events, trip segments and daily
facts.  Alert detectors, control tables, cost reports, data-quality checks
and privacy jobs work on the same tables.  Every job is a plain
``DataFrame -> DataFrame`` function, shared by batch and Structured
Streaming; I/O stays at the edges (``sources``, ``streaming``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
