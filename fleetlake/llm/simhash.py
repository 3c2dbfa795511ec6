"""Near-duplicate detection by SimHash fingerprints, found through a Golay code.

A 64-bit fingerprint is cut into three segments.  Two fingerprints with at
most two differing bits agree in one segment and differ by at most one bit
in the segment after it.  The binary Golay code maps each segment to a
codeword index; a segment's own index is always among the indices of its
one-bit neighbours, so an exact segment together with the nearby indices of
the next one gives a few keys that every linked pair shares.  Pairs that
meet under a key are verified bit by bit.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small
from .common import attach_groups, saved
from .components import connected_components

MAX_DISTANCE = 2
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
#: Keys with more rows than this are resolved without forming pairs.
CROWDED = 128
#: Bytes of text handled at once.
PIECE_BYTES = 1 << 20


def word_runs(data: bytes, overlap: int):
    """Lists of whitespace-separated words that cover ``data``; each repeats the last ``overlap`` of the one before."""
    start, carried = 0, []
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        words = carried + data[start:end].split()
        start = end
        if len(words) > overlap or start >= len(data):
            yield words
            carried = words[len(words) - overlap:] if overlap else []
        else:
            carried = words


def fingerprint(data: bytes, shingle: int, seed: int) -> int:
    """Signed 64-bit SimHash of the lower-cased words of ``data``."""
    from xxhash import xxh64_intdigest
    total, count, seen, words = np.zeros(64, dtype=np.int64), 0, 0, []
    for words in word_runs(data.lower(), shingle - 1):
        seen = max(seen, len(words))
        if len(words) < shingle:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        hashes = np.array([xxh64_intdigest(joined[i:j], seed)
                           for i, j in zip(starts, ends[shingle - 1:].tolist())], dtype="<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(hashes)
    if not seen:
        return 0
    if not count:
        bits = xxh64_intdigest(b" ".join(words), seed)
    else:
        bits = int.from_bytes(np.packbits(2 * total > count, bitorder="little").tobytes(), "little")
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = 3, seed: int = 42) -> DataFrame:
    """(id, fingerprint) of every row: the majority of the XXH64 bits over all word shingles, repeats included."""
    rows = docs.select(doc_id, F.col(text).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            values = [fingerprint(x.as_py() or b"", shingle, seed) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=[batch.schema.names[0], "fingerprint"])

    schema = rows.select(doc_id, F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(run, schema)


@cache
def _corrections() -> np.ndarray:
    """Error pattern of each of the 2,048 syndromes: the code is perfect, so each has one of weight 3 or less."""
    units = 1 << np.arange(23)
    errors = np.array([0, *units, *(a | b for i, a in enumerate(units) for b in units[:i]),
                       *(a | b | c for i, a in enumerate(units) for j, b in enumerate(units[:i]) for c in units[:j])])
    table = np.zeros(2048, dtype=np.int64)
    table[_syndrome(errors)] = errors
    return table


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


def codeword_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _corrections()[_syndrome(words)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, row, own) of signed fingerprints: own keys to be found under, the others to look under."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys, rows, own = [], [], []
    for k in range(3):
        exact, fuzzy, width = parts[k], parts[(k + 1) % 3], SEGMENTS[(k + 1) % 3][1]
        near = np.stack([codeword_index(fuzzy)] + [codeword_index(fuzzy ^ (1 << b)) for b in range(width)], axis=1)
        base = (k << 40) | (exact << 12)
        keys.append(base | near[:, 0])
        rows.append(np.arange(len(bits)))
        own.append(np.ones(len(bits), dtype=bool))
        near = np.sort(near, axis=1)
        r, c = np.nonzero(np.diff(near, axis=1, prepend=-1))
        keys.append(base[r] | near[r, c])
        rows.append(r)
        own.append(np.zeros(len(r), dtype=bool))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(own)


def _keys(prints: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(0, len(values), 20_000):
                key, row, own = fuzzy_keys(np.ascontiguousarray(values[i:i + 20_000]))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[i:i + 20_000][row]), pa.array(own)],
                                                 names=["key", "fingerprint", "own"])

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long, own boolean")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints at most two bits apart, and no others.

    Under a crowded key, pairs would grow with the square of the group.
    There each fingerprint names itself and its 64 one-bit neighbours as
    meeting points instead: those within two bits of each other share one,
    those who share one are within two bits, and each links to the least.
    """
    keys = saved(_keys(prints))
    crowded = saved(keys.groupBy("key").count().where(F.col("count") > CROWDED).select("key"))
    crowded = small(crowded)
    quiet = keys.join(crowded, "key", "left_anti")
    found = quiet.where("own").select("key", F.col("fingerprint").alias("a"))
    sought = quiet.where("not own").select("key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = found.join(sought, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")
    dense = keys.join(crowded, "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - ((1 << 64) if b == 63 else 0)).cast("long")
                                             for b in range(64)])
    meets = saved(dense.withColumn("flip", F.explode(flips)).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meet")))
    least = saved(meets.groupBy("meet").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    stars = meets.join(least, "meet").where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, seed: int = 42) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in two bits or fewer.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the least id reachable over links.  A text
    with fewer words than a shingle is hashed whole; null, empty and blank
    texts have fingerprint zero, linked like any other.  Repeated rows stay
    repeated; other columns are ignored.
    """
    rows = saved(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                              shingle=shingle, seed=seed))
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_docs")))
    roots = saved(connected_components(fingerprint_links(prints), "a", "b"))
    linked = saved(prints.join(roots, prints["fingerprint"] == roots["node"], "left")
                   .select("fingerprint", "first_id", "n_docs", F.coalesce("root", "fingerprint").alias("root")))
    firsts = saved(linked.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n_prints")))
    labels = saved(attach_groups(linked, firsts, "root", "n_prints", "fingerprint")
                   .select("fingerprint", "component_id", "n_docs"))
    found = attach_groups(rows, labels, "fingerprint", "n_docs", "doc_id")
    return found.select(F.col("doc_id").alias(doc_id),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
