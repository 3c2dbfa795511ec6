"""URL filtering against lists of hosts and paths too long to check one by one.

A rule names a host, with all its subdomains, and the start of a path.  Each
URL is cut into the canonical prefixes that a rule could have; a blocked
Bloom filter of all rules passes the few that may be listed, and an exact
hash join settles those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small
from .common import LOWER, UPPER, saved

#: Bits set for each key, all in one 64-bit block.
PROBES = 4
#: Bits of the filter for each rule.
BITS_PER_RULE = 16
#: Blocks of the largest filter; about 30 MB as a broadcast table.
MAX_BLOCKS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _probe(key: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a key and the bits it sets there."""
    spread = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(PROBES):
        bit = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), mask


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """(block, bits) of a blocked Bloom filter: a key may be present if its block has all its bits."""
    block, mask = _probe(F.col(key), blocks)
    return keys.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains where the URL's path starts with the rule's; the
    longest wins (of equal length, the one with the longer host, then the
    verdict first in order).  ``rule`` is its host and path.  URLs that fit
    none have a null rule and the verdict ``default``; so do null URLs and
    those without ``://``.  Rules without a host never fit.  Repeated rows
    stay repeated.
    """
    rules = rules.where("host != '' and path is not null").select(
        F.translate("host", UPPER, LOWER).alias("r_host"), F.col("path").alias("r_path"), "verdict")
    rules = saved(rules.groupBy("r_host", "r_path").agg(F.min("verdict").alias("r_verdict"))
                  .withColumn("key", F.concat_ws("\n", "r_host", "r_path")))
    count = rules.count()
    blocks = min(max(count * BITS_PER_RULE // 64, 64), MAX_BLOCKS)
    listed = saved(bloom_filter(rules, "key", blocks))  # at most MAX_BLOCKS rows
    shapes = [tuple(r) for r in rules.select(F.size(F.split("r_host", "\\.")).alias("labels"),
                                            F.length("r_path").alias("length")).distinct().collect()]
    host, path = host_and_path(F.col(url))
    placed = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return placed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # Only prefixes as long as some rule's: their number depends on the rules' shapes, not on the pages.
    shape = F.explode(F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("length")) for a, b in shapes]))
    sought = (placed.select("host", "path").distinct().withColumn("shape", shape)
              .where((F.size(F.split("host", "\\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
              .withColumn("key", F.concat_ws("\n", F.call_function("substring_index", "host", F.lit("."), -F.col("shape.labels")),
                                             F.left("path", F.col("shape.length")))))
    block, mask = _probe(F.col("key"), blocks)
    possible = (sought.withColumns({"block": block, "mask": mask}).join(F.broadcast(listed), "block")
                .where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")))
    rank = F.struct(F.length("r_host") + F.length("r_path"), F.length("r_host"))
    # Written first, so that the join below can split a host and path that very many pages share.
    best = saved(possible.join(small(rules), "key").groupBy("host", "path")
                 .agg(F.max_by(F.struct(F.concat("r_host", "r_path").alias("rule"), "r_verdict"), rank).alias("best")))
    return (placed.join(best, ["host", "path"], "left")
            .select(*[c for c in placed.columns if c not in ("rule", "verdict")], F.col("best.rule").alias("rule"),
                    F.coalesce("best.r_verdict", F.lit(default)).alias("verdict")))
