"""Reading the lakehouse tables and the broker capture, in batch and as streams."""

from .tables import read_table, table_path, TABLE_SCHEMAS
from .messages import MESSAGE_SCHEMA, read_messages, stream_messages, stream_table

__all__ = ["read_table", "table_path", "TABLE_SCHEMAS", "MESSAGE_SCHEMA",
           "read_messages", "stream_messages", "stream_table"]
