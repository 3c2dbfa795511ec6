"""Exact deduplication by block naming.

Texts are cut into blocks of a fixed size and every distinct block gets an
integer name.  Adjacent names are then paired and the pairs named in turn,
until one name per document is left.  Equal texts end with equal names, and
different texts with different ones: a name is the hash of the content plus
the content's place in the sorted order of all contents with that hash, so
colliding hashes never merge two texts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.broadcast import small
from .common import attach_groups, lower_ascii, saved

BLOCK_BYTES = 16 * 1024

#: Marks the missing right half of a pair; names are never negative.
NO_NAME = -1


def name_contents(rows: DataFrame, content: list[str], hash_bits: int = 64) -> DataFrame:
    """Add the integer ``name`` of the (non-null) columns ``content`` to every row.

    Distinct contents are hashed into buckets and numbered in sorted order
    within them.  Only buckets that hold several contents (none, as a rule,
    with 64 bits) need a second look at the contents themselves.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(*content), 64 - hash_bits) if hash_bits < 64 else F.xxhash64(*content)
    rows = rows.withColumn("bucket", bucket)
    distinct = rows.select("bucket", *content).distinct()
    crowded = saved(distinct.groupBy("bucket").count().where("count > 1").select("bucket"))
    base = F.col("bucket").cast("decimal(38,0)") + F.lit(Decimal(2 ** 63))
    if crowded.isEmpty():
        return rows.withColumn("name", base.cast("decimal(38,0)")).drop("bucket")
    clashing = rows.select("bucket", *content).join(small(crowded), "bucket", "left_semi").distinct()
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*content)) - 1
    places = saved(clashing.withColumn("nth", place).where("nth > 0"))
    placed = rows.join(small(places), ["bucket", *content], "left")
    name = base + F.coalesce("nth", F.lit(0)).cast("decimal(18,0)") * F.lit(Decimal(2 ** 64))
    return placed.withColumn("name", name.cast("decimal(38,0)")).drop("bucket", "nth")


def name_texts(docs: DataFrame, key: list[str], text: str, block_bytes: int = BLOCK_BYTES,
               hash_bits: int = 64) -> DataFrame:
    """One row per ``key`` with ``level`` and ``name``, equal for two keys exactly when their texts are.

    ``key`` must identify the text: rows with equal keys must have equal texts.
    """
    data = docs.select(*key, F.col(text).cast("binary").alias("data"))
    count = F.greatest(F.ceil(F.octet_length("data") / block_bytes), F.lit(1)).cast("int")
    blocks = (data.withColumn("blocks", count)
              .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("block", F.substring("data", F.col("place") * block_bytes + 1, F.lit(block_bytes)))
              .drop("data"))
    names = saved(name_contents(blocks, ["block"], hash_bits).drop("block"))
    level, done = 0, []
    while True:
        done.append(names.where("blocks = 1").select(*key, F.lit(level).alias("level"), "name"))
        names = names.where("blocks > 1")
        if names.isEmpty():
            break
        half = lambda side: F.coalesce(F.max(F.when(F.col("place") % 2 == side, F.col("name"))), F.lit(NO_NAME))
        pairs = names.groupBy(*key, F.floor(F.col("place") / 2).cast("int").alias("half")).agg(
            F.ceil(F.max("blocks") / 2).cast("int").alias("blocks"),
            half(0).cast("decimal(38,0)").alias("left"), half(1).cast("decimal(38,0)").alias("right"))
        names = saved(name_contents(pairs, ["left", "right"], hash_bits)
                      .select(*key, F.col("half").alias("place"), "blocks", "name"))
        level += 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    return whole.distinct()


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the largest id of a group stays.

    Returns one row per document: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the lower-cased text).  Null texts count
    as empty.  Rows that repeat both id and text count as one document; rows
    that share an id but not a text are separate ones.  A null id stays only
    if its whole group has no other.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), lower_ascii(F.col(text)).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    named = name_texts(rows, ["doc_id", "text_sha256"], "text", block_bytes, hash_bits)
    named = saved(named.withColumn("identity", F.struct("level", "name")).drop("level", "name"))
    groups = saved(named.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    found = attach_groups(named, groups, "identity", "group_size", "doc_id")
    return found.select(F.col("doc_id").alias(doc_id), "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
