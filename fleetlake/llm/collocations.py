"""Phrase collocations, counted by prefix-free parsing.

Texts are cut into chunks wherever the hash of neighbouring words says so.
Content alone decides on the cuts, so repeated passages fall into equal
chunks, and a dictionary of distinct chunks with their frequencies stands for
the whole corpus.  Phrases are counted inside the distinct chunks, weighted
by frequency.  Neighbouring chunks overlap by one word less than the longest
phrase has; a phrase belongs to the chunk that its first word belongs to.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.broadcast import small
from .common import saved
from .slabs import PART_BYTES, parts, slabs, slices, text_bytes
from .words import PIECE_BYTES, mixed, range_hasher

#: Words of the longest phrase.
LONGEST = 3
OVERLAP = LONGEST - 1
#: Words of an average chunk.
CHUNK_WORDS = 64
#: White space between words, and what ends a stretch of words that belong together.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Bits of the filter of frequent phrases for each of them, and of the largest filter (32 MB).
BITS_PER_PHRASE = 16
MAX_FILTER_BITS = 1 << 28

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[list(BLANKS + BREAKS)] = True
BREAK = np.zeros(256, dtype=bool)
BREAK[list(BREAKS)] = True


def _word_bounds(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of ``data``; ``first`` marks the bytes that begin a text."""
    word = ~SEPARATOR[data]
    after = np.append(word[1:] & ~first[1:], False)
    before = np.concatenate(([False], word[:-1])) & ~first
    return np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1


def parse_chunks(docs: DataFrame) -> DataFrame:
    """(group, chunk, own, count): the distinct chunks of the binary column ``text``, for each ``group``.

    The first ``own`` words of a chunk belong to it; the rest overlap the next chunk.
    """
    def run(batches):
        for batch in parts(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            data = np.frombuffer(data.tobytes().lower(), dtype=np.uint8)
            first = np.zeros(len(data) + 1, dtype=bool)
            first[offsets] = True
            first = first[:-1]
            # No phrase reaches across a break, so long texts may be cut there.
            for start, end in slabs(first | BREAK[data], PIECE_BYTES):
                part, begins = data[start:end], first[start:end]
                starts, ends = _word_bounds(part, begins)
                row = np.searchsorted(offsets, starts + start, side="right") - 1
                words = range_hasher(part)(starts, ends)
                window = words
                for i in range(1, OVERLAP):
                    window = mixed(window * np.uint64(31) + np.append(words[i:], np.zeros(i, np.uint64)))
                new = np.append(True, row[1:] != row[:-1])[:len(row)]
                cuts = np.flatnonzero(new | (window % np.uint64(CHUNK_WORDS) == 0))
                following = np.append(cuts[1:], len(row))[:len(cuts)]
                stops = np.minimum(following + OVERLAP, np.searchsorted(row, row[cuts], side="right"))
                whole = part.tobytes()
                chunks = [whole[a:b] for a, b in zip(starts[cuts].tolist(), ends[stops - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("group").take(pa.array(row[cuts])), pa.array(chunks, pa.binary()),
                     pa.array(following - cuts, pa.int64())], names=["group", "chunk", "own"])

    chunks = docs.select("group", "text").mapInArrow(run, "group string, chunk binary, own long")
    return chunks.groupBy("group", "chunk", "own").agg(F.count(F.lit(1)).alias("count"))


def _bits(words: np.ndarray, size: int) -> np.ndarray:
    """Filter bit of each phrase, from the hashes of its words in the rows of ``words``."""
    value = words[0]
    for following in words[1:]:
        value = mixed(value * np.uint64(31) + following)
    return (mixed(value) % np.uint64(size)).astype(np.int64)


def _frequent(phrases: DataFrame, words: int) -> np.ndarray:
    """A bit for each phrase of ``phrases``; other phrases may share it.

    The filter only spares work: exact counts decide in the end.
    """
    size = min(max(phrases.count() * BITS_PER_PHRASE // 64, 16) * 64, MAX_FILTER_BITS)

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            first = np.zeros(len(data), dtype=bool)
            first[offsets[:-1]] = True
            hashes = range_hasher(data)(*_word_bounds(data, first)).reshape(-1, words).T
            bits = _bits(hashes, size)
            yield pa.RecordBatch.from_arrays([pa.array(bits // 64), pa.array(np.left_shift(1, bits % 64))], names=["block", "mask"])

    blocks = (phrases.select(F.col("phrase").cast("binary")).mapInArrow(run, "block long, mask long")
              .groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow())
    out = np.zeros(size // 64, dtype=np.int64)
    out[blocks["block"].to_numpy()] = blocks["mask"].to_numpy()
    return out


def count_phrases(chunks: DataFrame, words: int, known_parts: np.ndarray | None = None) -> DataFrame:
    """(group, phrase, count) of the phrases of so many ``words`` in a dictionary of chunks.

    With ``known_parts``, a filter of the frequent phrases of one word less, phrases
    with an infrequent part are passed over.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(known_parts)

    def run(batches):
        for batch in _gathered(parts(batches, "chunk")):
            groups = batch.column("group").dictionary_encode()
            data, offsets = text_bytes(batch.column("chunk"))
            first = np.zeros(len(data), dtype=bool)
            first[offsets[:-1]] = True
            starts, ends = _word_bounds(data, first)
            row = np.searchsorted(offsets, starts, side="right") - 1
            # Words and the separators after them, by turns; every second stretch is a word.
            edges = np.empty(2 * len(starts) + 1, dtype=np.int64)
            edges[:-1:2], edges[1::2], edges[-1] = starts, ends, len(data)
            encoded = slices(data, edges).take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()
            codes, known = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
            place = np.arange(len(row)) - np.searchsorted(row, row)
            stretch = np.cumsum(BREAK[data] | first)[starts] if len(starts) else starts
            at = np.flatnonzero(place < batch.column("own").to_numpy()[row])
            at = at[at + words <= len(row)]
            at = at[stretch[at] == stretch[at + words - 1]]
            if shared.value is not None and len(at):
                found, spots = text_bytes(known)
                hashes = range_hasher(found)(spots[:-1], spots[1:])[codes]
                for shift in (0, 1):
                    part = np.stack([hashes[at + shift + i] for i in range(words - 1)])
                    bits = _bits(part, 64 * len(shared.value))
                    at = at[shared.value[bits // 64] >> (bits % 64) & 1 == 1]
            key = groups.indices.to_numpy().astype(np.int64)[row[at]]
            for i in range(words):
                if i > 1:
                    key = np.unique(key, return_inverse=True)[1]
                key = key * max(len(known), 1) + codes[at + i]
            order = np.argsort(key, kind="stable")
            new = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(order)])
            counts = np.add.reduceat(batch.column("count").to_numpy()[row[at]][order], new) if len(new) else new
            sample = at[order[new]]
            phrase = pc.binary_join_element_wise(*(known.take(pa.array(codes[sample + i])) for i in range(words)), b" ")
            yield pa.RecordBatch.from_arrays([batch.column("group").take(pa.array(row[sample])), phrase, pa.array(counts)],
                                             names=["group", "phrase", "count"])

    return (chunks.mapInArrow(run, "group string, phrase binary, count long")
            .groupBy("group", "phrase").agg(F.sum("count").alias("count")).withColumn("phrase", F.col("phrase").cast("string")))


def _gathered(batches):
    """Batches put together until they hold enough text to be worth counting at once."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PART_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _parts(phrase: str, words: int, sizes: range) -> list:
    """Of a phrase of so many words: (first word, words, text) of each run of ``sizes`` words."""
    split = F.split(phrase, " ")
    return [F.struct(F.lit(at).alias("at"), F.lit(size).alias("size"), F.array_join(F.slice(split, at + 1, size), " ").alias("text"))
            for size in sizes for at in range(words - size + 1)]


def _score(candidates: DataFrame, known: DataFrame, words: int, scale: int) -> DataFrame:
    """``candidates`` of so many words with ``l``, ``r`` and ``score`` at the cut that scores least."""
    ends = F.filter(F.array(*_parts("phrase", words, range(1, words))), lambda p: (p["at"] == 0) | (p["at"] + p["size"] == words))
    # The part before a cut after k words has k words; the part after it starts at word k.
    parts = candidates.select("group", "phrase", "a", F.explode(ends).alias("part")).select(
        "group", "phrase", "a", F.col("part.text").alias("text"), (F.col("part.at") == 0).alias("before"),
        F.when(F.col("part.at") == 0, F.col("part.size")).otherwise(F.col("part.at")).alias("k"))
    counted = parts.join(known.select("group", F.col("phrase").alias("text"), "count"), ["group", "text"])
    cuts = counted.groupBy("group", "phrase", "a", "k").agg(
        F.max(F.when(F.col("before"), F.col("count"))).alias("l"), F.max(F.when(~F.col("before"), F.col("count"))).alias("r"))
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumns({"over": F.lit(scale).cast("decimal(7,0)") * exact("a") * exact("a"), "under": exact("l") * exact("r")})
    return (cuts.withColumn("score", F.expr("over div under")).groupBy("group", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("group", "phrase", "a", "best.l", "best.r", "best.score"))


def mine_collocations(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 10, top: int = 2000,
                      scale: int = 1_000_000, inside_percent: int = 50) -> DataFrame:
    """The phrases of two or three words that stick together most, for each ``group`` (null: ``und``).

    Words are what blanks and tabs part, with A-Z lower-cased; phrases reach
    across none of ``.,;:!?`` or line ends.  A phrase that occurs ``a`` times
    scores ``scale * a * a / (l * r)``, floored, at the cut into parts that
    occur ``l`` and ``r`` times and gives the least.  Phrases under ``least``
    occurrences count for nothing; those that lie inside a longer one at least
    ``inside_percent`` of the time are left out.  Returns ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, the group's number of words ``n`` and ``score``, best
    first.  Null and empty texts have no words; repeated rows count repeatedly.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"),
                       F.make_valid_utf8(F.coalesce(F.col(text), F.lit(""))).cast("binary").alias("text"))
    chunks = saved(parse_chunks(rows))
    totals = chunks.groupBy("group").agg(F.sum(F.col("own") * F.col("count")).alias("n"))
    counts, frequent = [], None
    for words in range(1, LONGEST + 1):
        counts.append(saved(count_phrases(chunks, words, frequent).where(F.col("count") >= least)))
        frequent = _frequent(counts[-1], words) if words < LONGEST else None
    known = small(reduce(DataFrame.union, counts[:-1]))
    scored, longer = [], []
    for words, found in enumerate(counts[1:], 2):
        scored.append(_score(found.withColumnRenamed("count", "a"), known, words, scale))
        if words > 2:
            inner = F.explode(F.array(*_parts("phrase", words, range(2, words))))
            longer.append(found.select("group", inner.alias("part"), "count").select("group", F.col("part.text").alias("phrase"), "count"))
    longest = reduce(DataFrame.union, longer).groupBy("group", "phrase").agg(F.max("count").alias("longer"))
    left = (reduce(DataFrame.union, scored).join(longest, ["group", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True))))
    # The best of each share of a group, then the best of those: no task sorts a whole group.
    best, share = [F.desc("score"), F.desc("a"), "phrase"], F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["group", share], ["group"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    return (left.join(small(totals), "group")
            .select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
