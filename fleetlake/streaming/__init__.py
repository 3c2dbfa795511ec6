"""Structured Streaming jobs: bronze capture, silver validation, enrichment, alerts and vehicle state.

Each job is a function that starts a query and returns it.  Exactly-once
output comes from Spark's file sink (its commit log) for plain appends, and
from batch-id-partitioned overwrites inside ``foreachBatch`` where one
micro-batch writes several tables.
"""
