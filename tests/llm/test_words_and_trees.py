"""Byte-level BPE, phrase collocations and the Merkle manifest against plain versions of themselves, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import byte_bpe, collocations, merkle, slabs

from .test_corpus import DOCS, ODD, lower, prose

PIECES = ["a", "B", "é", "1", "٣", " ", "  ", "\n", "\t", "'", "''", "'s", "'re", "'l", "'ll", "'LL", "'v", "'ve", "t", "d", "!", "😀",
          "_", "　", "\r\n", "'d", "꟎", "\U00010d41"]


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# ---------------------------------------------------------- byte-level BPE ---

@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(None, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tiktoken_ids(ranks):
    from base64 import b64decode
    from tiktoken import Encoding
    held = {b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=held, special_tokens={}).encode_ordinary


@pytest.mark.parametrize("size", [byte_bpe.PART_BYTES, 7])
def test_texts_split_into_words_that_encode_like_the_whole(ranks, tiktoken_ids, monkeypatch, size):
    monkeypatch.setattr(byte_bpe, "PART_BYTES", size)
    rng = random.Random(1)
    texts = ["", *("".join(rng.choices(PIECES, k=rng.randrange(16))) for _ in range(4000))]
    column = pa.array([t.encode() for t in texts], pa.binary())
    ids = []
    starts = []
    for words, begins in byte_bpe._words(column):
        ids += [tiktoken_ids(word.decode()) for word in words.dictionary_decode().to_pylist()]
        starts += begins.tolist()
    edges = np.searchsorted(starts, slabs.text_bytes(column)[1])
    for text, a, b in zip(texts, edges, edges[1:]):
        assert [i for word in ids[a:b] for i in word] == tiktoken_ids(text)


@pytest.mark.parametrize("held", [byte_bpe.HELD_WORDS, 20, 0])
def test_byte_bpe_round_trip(spark, ranks, tiktoken_ids, monkeypatch, held):
    monkeypatch.setattr(byte_bpe, "HELD_WORDS", held)
    texts = [*ODD, "don't <|endoftext|> we'll", "日本語 😀\n\n x", *(prose(40, s) for s in range(8)), prose(40, 1)]
    rows = [(i, t, None, "n") for i, t in enumerate(texts)] + [(3, "shares an id", None, "n"), (None, "no id", None, "n"), (3, "One", None, "n")]
    tokens = byte_bpe.encode_texts(spark.createDataFrame(rows, DOCS), ranks)
    found = byte_bpe.decode_ids(tokens, ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.data)) for r in found) == Counter(
        (i, tuple(tiktoken_ids(t or "")), (t or "").encode()) for i, t, *_ in rows)


def test_null_ids_decode_to_null(spark, ranks):
    tokens = spark.createDataFrame([(1, None, "kept"), (2, [], "kept"), (3, [64, 65], "kept")], "doc_id int, ids array<int>, data string")
    assert {r.doc_id: r.data for r in byte_bpe.decode_ids(tokens, ranks).collect()} == {1: None, 2: b"", 3: b"ab"}


# ------------------------------------------------------------ collocations ---

def plain_collocations(rows, least, top):
    """The definition, word for word."""
    counts, totals = defaultdict(Counter), Counter()
    for group, text in rows:
        for stretch in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", stretch)
            totals[group or "und"] += len(words)
            for size in (1, 2, 3):
                counts[group or "und"].update(zip(*(words[i:] for i in range(size))))
    for group, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        left = []
        for phrase, a in candidates.items():
            inside = [b for p, b in candidates.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if not any(100 * b >= 50 * a for b in inside):
                score, k = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                left.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(left)[:top], 1):
            yield group or "und", rank, phrase.decode(), -a, l, r, totals[group or "und"], -score


@pytest.mark.parametrize("chunk_words", [collocations.CHUNK_WORDS, 2])
def test_collocations_match_their_definition(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk_words)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["new", "York", "city", "of", "the", "a.", "b,", "x\n", "É", " "], k=rng.randrange(60))) for _ in range(60)]
    texts += ["same " * 300, "same same", None, "", " \t.", "new york, city", *(["a passage that many share. again"] * 12)]
    rows = [(rng.choice(["en", "de", None]), text) for text in texts]
    docs = spark.createDataFrame([(i, t, k, "n") for i, (k, t) in enumerate(rows)], DOCS)
    found = [tuple(r) for r in collocations.mine_collocations(docs, top=25).collect()]
    assert sorted(found) == sorted(plain_collocations(rows, 10, 25)) and len(found) > 20


def test_scores_are_exact_beyond_64_bits(spark):
    # Made-up counts of a corpus far larger than any test's.
    a, l, r = 3_000_000_000_007, 5_000_000_000_011, 7_000_000_000_013
    phrases = spark.createDataFrame([("en", "x y", a)], "group string, phrase string, a long")
    known = spark.createDataFrame([("en", "x", l), ("en", "y", r)], "group string, phrase string, count long")
    assert collocations._score(phrases, known, 2, 10 ** 6).first().score == 10 ** 6 * a * a // (l * r)


# ------------------------------------------------------------------ Merkle ---

def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [hashed("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        found.append(nodes)
    return found


def way_up(found, place):
    for nodes in found[:-1]:
        first = place // 16 * 16
        yield "".join(nodes[first:place]), "".join(nodes[place + 1:first + 16])
        place //= 16


def test_every_node_has_an_address_of_its_own():
    for depths in range(1, 5):
        used = np.concatenate([merkle.address(d, np.arange(16 ** d), depths) for d in range(depths)])
        assert sorted(used) == list(range(merkle.subtree_size(depths)))
    # The children of a node at the foot of a subtree lie side by side.
    assert (np.diff(merkle.address(3, np.arange(32, 48), 4)) == 1).all()


@pytest.mark.parametrize("height", [merkle.HEIGHT, 1])
def test_manifest_matches_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "LEAVES", 16 ** height)
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 290, **{f"s{i}": 2 for i in range(20)}}
    rows = [(i % 7 if group == "a" else i, group, hashed(f"{group}{i % 7}"), hashed("false" if i % 7 == 1 else f"{group}{i % 7}"))
            for group, size in sizes.items() for i in range(size)]
    found = merkle.verify_rows(spark.createDataFrame(rows, "id int, source string, leaf string, claimed string"), "source", ["id", "leaf"]).collect()
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(r for r in rows if r[1] == s) for s in order}
    trees = {s: levels([r[2] for r in own[s]]) for s in order}
    last = levels([trees[s][-1][0] for s in order])
    expected = Counter()
    for n, s in enumerate(order):
        for place, row in enumerate(own[s]):
            path = [*way_up(trees[s], place), *way_up(last, n)]
            folded = row[3]
            for before, after in path:
                folded = hashed(before + folded + after)
            expected[(*row, trees[s][-1][0], last[-1][0], hashed("".join(a + b for a, b in path)), folded, row[2] == row[3])] += 1
    assert Counter(tuple(r) for r in found) == expected


def test_row_digest_tells_null_from_empty(spark):
    row = spark.createDataFrame([(5, None, "", "é")], "a int, b string, c string, d string")
    assert row.select(merkle.digest(*map(F.col, "abcd"))).first()[0] == hashed("1:5-0:2:é")


def test_new_operations_take_empty_tables(spark, ranks):
    docs = spark.createDataFrame([], DOCS)
    assert byte_bpe.encode_texts(docs, ranks).count() == 0
    assert collocations.mine_collocations(docs).count() == 0
    assert merkle.verify_rows(docs.selectExpr("doc_id", "lang", "text as leaf", "text as claimed"), "lang", ["doc_id"]).count() == 0
