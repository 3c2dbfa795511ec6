"""Encoding and decoding with SentencePiece models, run by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores and settings are
read directly and rebuilt as a tokenizer: text normaliser, the ``▁`` marker
for spaces, unigram scores or byte-pair merges, and bytes for characters
outside the vocabulary.  It encodes whole batches on several threads.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from struct import unpack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)
MARK = "▁"
#: Bytes of text encoded at once.
BATCH_BYTES = 4 << 20
#: Encoded words kept in a worker's memory, about 200 bytes each.
HELD_WORDS = 500_000


def _fields(data: bytes):
    """(number, value) of the fields of a protocol-buffer message; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class Model:
    """What a model file says: pieces as (text, score, type) and the settings that encoding needs."""
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True


def parse_model(data: bytes) -> Model:
    """Read a SentencePiece model file."""
    model = Model()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.single_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def build_tokenizer(model: Model):
    """A tokenizers ``Tokenizer`` that encodes and decodes like the model."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers
    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        joins = []
        for text, score, kind in model.pieces:
            if kind in (NORMAL, USER):
                cuts = [(text[:i], text[i:]) for i in range(1, len(text))]
                joins += [(-score, ids[a], ids[b], a, b) for a, b in cuts if a in ids and b in ids]
        core = models.BPE(ids, [(a, b) for *_, a, b in sorted(joins)], unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.single_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if model.dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in text.lstrip(MARK) for text, *_ in model.pieces):
        # No piece reaches into the next word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    named = [AddedToken(text, normalized=False) for text, _, kind in model.pieces if kind == USER]
    if named:
        tokenizer.add_tokens(named)
    return tokenizer


class Encoder:
    """Encodes batches of texts as little-endian 32-bit ids; one per worker process and model.

    Where no piece reaches into the next word, texts with single spaces are
    put together from their words, each of which is encoded once and
    remembered.  The tokenizers library encodes new words, and all other
    texts, on several threads.
    """

    def __init__(self, data: bytes):
        model = parse_model(data)
        self.tokenizer = build_tokenizer(model)
        self.by_word = (self.tokenizer.pre_tokenizer is not None and model.dummy_prefix and not model.charsmap
                        and all(kind != USER for *_, kind in model.pieces))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        words = [text.split(" ") if self.by_word and MARK not in text else [""] for text in texts]
        whole = [i for i, own in enumerate(words) if "" in own]
        if len(self.known) > HELD_WORDS:
            self.known.clear()
        new = {word for own in words for word in own}.difference(self.known)
        new.discard("")
        self.known.update(zip(new, self._ids(new)))
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            words[i] = ids
        known = self.known.__getitem__
        return [own if isinstance(own, bytes) else b"".join(map(known, own)) for own in words]

    def _ids(self, texts) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, dtype="<i4").tobytes() for e in found]


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> Encoder:
    return Encoder(data)


@lru_cache(maxsize=2)
def _native(data: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=data)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file's bytes, from the driver's disk or any store that Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text", verify_every: int = 1) -> DataFrame:
    """(id, ``ids``, ``verified``) of every text; a null or empty text has no ids.

    Every text also goes through the SentencePiece library, and ``verified``
    tells whether both encode and decode it alike.  With a ``verify_every``
    above 1 only texts whose CRC-32 it divides do, and ``verified`` is null
    for the others.  Repeated rows are encoded alike; other columns are
    ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(doc_id, body.alias("text"), (F.crc32(body.cast("binary")) % verify_every == 0).alias("check"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def agrees(text: str, data: bytes) -> bool:
        ids, native = np.frombuffer(data, dtype="<i4").tolist(), _native(shared.value)
        return native.encode(text) == ids and native.decode(ids) == _encoder(shared.value).tokenizer.decode(
            ids, skip_special_tokens=False)

    def run(batches):
        encode = _encoder(shared.value).encode
        for batch in batches:
            for part in _parts(batch):
                texts = part.column(1).to_pylist()
                found = encode(texts)
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                checked = [agrees(*x) if check else None for *x, check in zip(texts, found, part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(checked, pa.bool_())],
                                                 names=[doc_id, "ids", "verified"])

    return rows.mapInArrow(run, rows.select(doc_id, F.lit(None).cast("array<int>").alias("ids"),
                                            F.lit(None).cast("boolean").alias("verified")).schema)


def _parts(batch):
    """Slices of a batch with about ``BATCH_BYTES`` of text, its second column, each."""
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(batch.column(1)), pa.int64())).to_numpy() // BATCH_BYTES
    cuts = np.flatnonzero(np.diff(ends)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def decode_ids(tokens: DataFrame, model: bytes, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(id, ``text``) from token ids; null ids give a null text."""
    rows = tokens.select(doc_id, ids)
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        decode = _encoder(shared.value).tokenizer.decode_batch
        for batch in batches:
            held = batch.column(1).to_pylist()
            texts = decode([ids or [] for ids in held], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([None if i is None else t for i, t in zip(held, texts)], pa.string())],
                names=[doc_id, "text"])

    return rows.mapInArrow(run, rows.select(doc_id, F.lit("").alias("text")).schema)
