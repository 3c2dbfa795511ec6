"""Byte-level BPE encoding and decoding by way of the corpus's distinct words.

Texts are split into words, the pieces that byte-pair merges never cross.
Frequent words, a bounded number, are encoded once and travel with the tasks.
The occurrences of all others are sent out with their positions, so that equal
words of the whole corpus meet and are encoded once; their ids come back and
take their places in the text.
"""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .slabs import parts, slabs, slices, text_bytes

#: How texts are split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode's white-space characters.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Frequent words, at most so many and this long, travel with the tasks: about 50 MB.
HELD_WORDS = 1_000_000
HELD_BYTES = 32
#: Bytes of text, codes or ids handled at once; several workers share an executor's memory.
PART_BYTES = 1 << 20
#: Texts by which words are judged frequent.
SAMPLED_TEXTS = 20_000


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each Unicode character is a letter, a number, white space or something else.

    Asks the tokenizer library itself, as libraries know different versions of
    Unicode: a character's last byte merges with a letter or digit after it
    only if both are in one word.
    """
    from tiktoken import Encoding
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    # No letters or numbers lie beyond; surrogates are no characters.
    chars = np.array([c for c in range(128, 0x40000) if not 0xD800 <= c < 0xE000])
    for kind, sample in ((LETTER, "a"), (NUMBER, "1")):
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, ord(sample)]): 256 + b for b in range(128, 192)}
        probe = Encoding("probe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        ids = np.array(probe.encode_ordinary("".join(f"{chr(c)}{sample} " for c in chars)))
        kinds[chars[ids[(ids == ord(sample)) | (ids >= 256)] >= 256]] = kind
        kinds[[c for c in range(128) if (chr(c).isalpha() if kind == LETTER else chr(c).isdigit())]] = kind
    kinds[WHITE_SPACE] = SPACE
    return kinds


def word_starts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 ``data`` begin, as ``PATTERN`` splits it; ``first`` marks the bytes that begin a text.

    Words begin where letters, numbers, white space and other characters meet.
    A blank belongs to the word after it, and an apostrophe that follows no
    blank to a contraction's ending.
    """
    places = np.flatnonzero(data & 0xC0 != 0x80)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    first, kinds = first[places], _kinds()[chars]
    last = np.append(first[1:], True)
    before = np.concatenate(([OTHER], kinds[:-1]))
    blank = np.concatenate(([False], chars[:-1] == ord(" "))) & ~first
    space = kinds == SPACE
    leaves = space & ~last & np.append(~space[1:], False)
    starts = first | leaves | (kinds != before) & (space | ~blank)
    quotes = np.flatnonzero((chars == ord("'")) & ~blank & (first | (before != OTHER)))
    following, within = np.append(chars, [0, 0]), np.append(~first, [False, False])
    for ending in ENDINGS:
        own = quotes
        for i, letter in enumerate(ending, 1):
            own = own[within[own + i] & (following[own + i] == ord(letter))]
        starts[own + 1] = False
        after = own + len(ending) + 1
        starts[after[after < len(starts)]] = True
    return places[starts]


def _words(column: pa.Array):
    """Dictionary-encoded words of a text column, slab by slab, each with the offsets in the column where they begin."""
    data, offsets = text_bytes(column)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    # A text may also be cut at a blank after a visible character: no word reaches across.
    safe = first[:-1].copy()
    safe[1:] |= (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 127)
    for start, end in slabs(safe, PART_BYTES):
        part, begins = data[start:end], first[start:end].copy()
        begins[:1] = True
        starts = word_starts(part, begins)
        yield slices(part, np.append(starts, len(part))).dictionary_encode(), starts + start


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) of every distinct word of the binary column ``text``."""
    def run(batches):
        for batch in parts(batches, "text", PART_BYTES):
            for words, _ in _words(batch.column("text")):
                counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(counts)], names=["word", "count"])

    return texts.select("text").mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    from tiktoken import Encoding
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_tokens(ranks), special_tokens={})


def _tokens(ranks: bytes) -> dict[bytes, int]:
    """Bytes and id of each token of a rank file."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's bytes, from the driver's disk or any store that Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def encode_words(words: DataFrame, ranks: bytes) -> DataFrame:
    """``words`` with the ``ids`` of each ``word``."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encode = _encoding(shared.value).encode_ordinary
        for batch in batches:
            ids = pa.array([encode(word.decode()) for word in batch.column("word").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return words.mapInArrow(run, words.withColumn("ids", F.lit(None).cast("array<int>")).schema)


def frequent_words(texts: DataFrame, ranks: bytes) -> tuple[pa.Array, pa.Array]:
    """Frequent words of the binary column ``text`` and their ids, most frequent first.

    Judged by a random sample of the texts: which words are held changes how
    much is shuffled, but no result.
    """
    share = SAMPLED_TEXTS / max(texts.count(), 1)
    counts = count_words(texts.sample(share, seed=1) if share < 1 else texts)
    short = encode_words(counts.where(F.octet_length("word") <= HELD_BYTES).orderBy(F.desc("count"), "word").limit(HELD_WORDS), ranks)
    table = short.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    return table["word"].combine_chunks(), table["ids"].combine_chunks()


def encode_texts(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``ids``) of every text, without special tokens; a null or empty text has none.

    Invalid UTF-8 is read with replacement characters.  Repeated rows stay
    repeated, and rows that share an id are told apart by their text; other
    columns are ignored.
    """
    body = F.make_valid_utf8(F.coalesce(F.col(text), F.lit("")))
    # Ids depend on the text alone, so copies may share what comes back for any of them.
    rows = docs.select(F.col(doc_id).alias("id"), F.struct(F.col(doc_id), F.xxhash64(body)).alias("key"),
                       body.cast("binary").alias("text"))
    held = docs.sparkSession.sparkContext.broadcast(frequent_words(rows, ranks))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def coded(column):
        """Of each slab: the words, their places among the held ones plus one (0: not held), and where they begin."""
        for words, starts in _words(column):
            places = pc.fill_null(pc.index_in(words.dictionary, held.value[0]), -1)
            yield words, places.to_numpy()[words.indices.to_numpy()] + 1, starts

    def scatter(batches):
        for batch in parts(batches, "text", PART_BYTES):
            offsets = text_bytes(batch.column("text"))[1]
            for words, codes, starts in coded(batch.column("text")):
                at = np.flatnonzero(codes == 0)
                row = np.searchsorted(offsets, starts[at], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row)), pa.array(starts[at] - offsets[row], pa.int32()),
                     words.dictionary.take(words.indices.take(pa.array(at)))], names=["key", "place", "word"])

    def answer(batches):
        encode = _encoding(shared.value).encode_ordinary
        for batch in batches:
            # Equal words follow each other, and are encoded once.
            words = batch.column("word").dictionary_encode()
            ids = [np.array(encode(word.decode()), dtype="<i4").tobytes() for word in words.dictionary.to_pylist()]
            places = batch.column("place").to_numpy().astype(">u4").tobytes()
            part = [places[4 * i:4 * i + 4] + ids[code] for i, code in enumerate(words.indices.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(part, pa.binary())], names=["key", "part"])

    def compact(batches):
        for batch in parts(batches, "text", PART_BYTES):
            offsets, found = text_bytes(batch.column("text"))[1], [(np.empty(0, np.int64), np.empty(0, np.int64))]
            found += [(starts, codes) for _, codes, starts in coded(batch.column("text"))]
            starts, codes = map(np.concatenate, zip(*found))
            edges = np.searchsorted(starts, offsets)
            # Bytes of equal weight lie together, which compresses better.
            data = [codes[a:b].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(data, pa.binary())],
                                             names=["id", "key", "codes"])

    def gather(batches):
        known = held.value[1]
        for batch in parts(batches, "codes", PART_BYTES):
            data = batch.column("codes").to_pylist()
            codes = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(d, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0] for d in data)]).astype(np.int64)
            # Each part is a place, which put them in order, and the ids.
            rest, begins = text_bytes(batch.column("returned").flatten())
            rest = np.delete(rest.view("<i4"), begins[:-1] // 4)
            ends = pa.array(begins // 4 - np.arange(len(begins)), pa.int32())
            ids = pa.concat_arrays([known, pa.ListArray.from_arrays(ends, pa.array(rest, pa.int32())).cast(known.type)])
            gaps = codes == 0
            codes[gaps] = len(known) + np.arange(np.count_nonzero(gaps))
            found = ids.take(pa.array(np.where(gaps, codes, codes - 1)))
            edges = np.cumsum([0, *(len(d) // 4 for d in data)])
            ends = found.offsets.to_numpy()[edges]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), found.flatten())],
                names=[doc_id, "ids"])

    key, own = rows.schema["key"].dataType.simpleString(), rows.schema["id"].dataType.simpleString()
    rare = rows.select("key", "text").mapInArrow(scatter, f"key {key}, place int, word binary")
    # Equal words meet in one partition; adaptive execution splits a partition that grows too large.
    met = rare.hint("rebalance", "word").sortWithinPartitions("word")
    returned = (met.mapInArrow(answer, f"key {key}, part binary").groupBy("key")
                .agg(F.sort_array(F.collect_set("part")).alias("returned")))
    whole = rows.mapInArrow(compact, f"id {own}, key {key}, codes binary")
    joined = whole.join(returned, "key", "left").select(
        "id", "codes", F.coalesce("returned", F.array().cast("array<binary>")).alias("returned"))
    return joined.mapInArrow(gather, docs.select(doc_id, F.lit(None).cast("array<int>").alias("ids")).schema)


def decode_ids(tokens: DataFrame, ranks: bytes, ids: str = "ids", data: str = "data") -> DataFrame:
    """``tokens`` with the bytes that the token ids stand for in the column ``data``; null ids give null.

    The table of the tokens' bytes, one row per id, is joined within the tasks.
    """
    held = _tokens(ranks)
    by_id = {rank: token for token, rank in held.items()}
    table = tokens.sparkSession.sparkContext.broadcast(pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary()))
    kept = [c for c in tokens.columns if c != data]

    def run(batches):
        for batch in parts(batches, ids, PART_BYTES):
            own = batch.column(ids)
            edges = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(own), 0).to_numpy())))
            found, ends = text_bytes(table.value.take(own.flatten()))
            texts = slices(found, ends[edges])
            texts = pc.if_else(own.is_valid(), texts, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, data])

    return tokens.mapInArrow(run, tokens.select(*kept).withColumn(data, F.lit(None).cast("binary")).schema)
