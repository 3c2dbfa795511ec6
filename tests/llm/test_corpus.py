"""Text-corpus operations against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import exact_dedup, hilbert, language, packing, ppm, quality_rules, sentencepiece_codec, simhash
from fleetlake.llm import queries, url_filter
from fleetlake.llm.components import connected_components
from fleetlake.llm.words import pieces

from ..conftest import lake

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "vu") for b in ("na", "rek", "si", "pol") for c in ("", "t", "da", "gu")]
DOCS = "doc_id long, text string, lang string, name string"
ODD = [None, "", "  \n\t ", "One", "one two", "É é\u00a0x", "same same same same", "x" * 40_000, "a b\nc d\na b"]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "n") for i, t in enumerate(texts)], DOCS)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_groups_match_brute_force(spark, bits):
    texts = [*ODD, "ONE", "one two", "", prose(60, 1), prose(60, 1).upper(), prose(60, 1) + "x", prose(60, 2)]
    found = exact_dedup.exact_groups(table(spark, texts), block_bytes=50, hash_bits=bits).collect()
    same = {i: [j for j, t in enumerate(texts) if lower(t) == lower(texts[i])] for i in range(len(texts))}
    assert {tuple(r) for r in found} == {
        (i, max(g), len(g), i == max(g), sha256(lower(texts[i]).encode()).hexdigest()) for i, g in same.items()}
    assert len(found) == len(texts)


def test_golay_keys_meet_for_every_pair_two_bits_apart():
    rng = random.Random(5)
    prints = np.array([rng.getrandbits(63) for _ in range(20)], dtype=np.int64)
    for a in range(0, 64, 3):
        for b in range(a, 64, 5):
            flip = (1 << a) ^ (1 << b if b != a else 0)
            near = (prints.view(np.uint64) ^ np.uint64(flip)).view(np.int64)
            own, sought = simhash.fuzzy_keys(prints), simhash.fuzzy_keys(near)
            held = set(zip(own[0][own[2]].tolist(), own[1][own[2]].tolist()))
            asked = set(zip(sought[0][~sought[2]].tolist(), sought[1][~sought[2]].tolist()))
            assert {row for _, row in held & asked} == set(range(20))


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
def test_fingerprint_links_connect_like_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    base = [rng.getrandbits(62) for _ in range(6)]
    prints = sorted({b ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for b in base for _ in range(5)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    least = {p: p for p in prints}
    for _ in prints:
        least = {p: min(least[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    assert {p: roots.get(p, p) for p in prints} == least


def test_fingerprints_match_their_definition(spark):
    from xxhash import xxh64_intdigest
    texts = [*ODD, prose(300, 4)]
    for row in simhash.near_duplicates(table(spark, texts)).collect():
        words = words_of(lower(texts[row.doc_id]))
        grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{bits:016x}"


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = hilbert.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_equal_gapless_runs(spark):
    rows = [(i, "en" if i % 3 else None, float(i % 7)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size double")
    found = hilbert.hilbert_shards(docs, ["lang", "size"], 4, ["doc_id"]).collect()
    slots = [sorted(r.slot for r in found if r.shard == k) for k in range(4)]
    assert sorted(map(len, slots)) == [12, 12, 13, 13] and all(s == list(range(len(s))) for s in slots)
    assert hilbert.hilbert_shards(docs.where("false"), ["lang", "size"], 4, ["doc_id"]).count() == 0


def test_shards_part_texts_that_begin_alike(spark):
    rows = [(i, f"https://example.org/{i % 64:02}") for i in range(640)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    held = {}
    for row in hilbert.hilbert_shards(docs, ["source"], 8, ["doc_id"]).collect():
        held.setdefault(row.shard, set()).add(row.source)
    assert [len(held[shard]) for shard in range(8)] == [8] * 8


def test_url_rules_match_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block"), ("", "/", "block")]
    urls = ["http://www.example.com/en/1?x", "https://a.B.example.COM/en/", "http://example.com/e", "x://n.net/es#t", "http://network/e",
            "http://com", "http:/com/", None, "", "://com/", "http://notexample.com/en/", "a://b.net?x=/e"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    for row in url_filter.judge_urls(pages, listed).collect():
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "://").groups() if "://" in (urls[row.page_id] or "://") else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_language_of_held_out_and_switched_texts(spark):
    # Three made-up languages with their own endings.
    def text(language, n, seed):
        return " ".join(w + {"aa": "os", "bb": "ung", "cc": "ée"}[language] for w in random.Random(seed).choices(WORDS, k=n))
    model = language.fit([(text(k, 80, s), k) for k in ("aa", "bb", "cc") for s in range(15)])
    cases = [(text(k, 30, 100 + i), k) for i, k in enumerate(["aa", "bb", "cc"] * 5)]
    cases += [(text("bb", 90, 200) + " " + text("aa", 30, 201), "bb"), (None, "und"), ("", "und"), ("12 - 3", "und")]
    found = {r.doc_id: r for r in language.identify_languages(table(spark, [t for t, _ in cases]), model).collect()}
    assert [found[i].lang_pred for i in range(len(cases))] == [k for _, k in cases]
    assert 0.7 < found[15].score < 0.8 and found[16].score == 0


def test_ppm_scores(spark):
    texts = [*[t for t in ODD if t is None or len(t) < 100], *[prose(50, s) for s in range(12)], "unseen-word " + prose(9, 1)]
    training = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*words_of(lower(t)), "\n"])
    size, base = sum(training.values()), sum(training.values()) + len(training) + 1
    for row in ppm.score_texts(table(spark, texts), F.col("doc_id") % 4 != 0).collect():
        tokens = [*words_of(lower(texts[row.doc_id])), "\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in training for t in tokens), size)
        assert row.base_score == pytest.approx(sum(log10((training[t] + 1) / base) for t in tokens))
        assert row.score < 0


def test_ppm_predicts_a_distribution(monkeypatch):
    entries = [np.concatenate(x) for x in zip(*ppm.trie_entries([b"ab", b"abc", b"b", b"abcabcabd", ppm.END], np.array([3, 2, 1, 1, 2])))]
    order = np.argsort(entries[0])
    trie = ppm.build_trie(*(x[order] for x in entries))
    whole = ppm._symbols
    monkeypatch.setattr(ppm, "_symbols", lambda words: tuple(x[:1] for x in whole(words)))
    first = [10 ** ppm.word_scores([bytes([b])], trie)[0] for b in range(256) if b != ppm.SPACE]
    # A space cannot begin a word; what the shortest context gives it is lost.
    assert 0.85 < sum(first) <= 1


def ppm_by_hand(training: list[str], text: str) -> float:
    """log10 probability of a text, byte by byte, from plain counts of what followed each context."""
    stream = lambda t: b" " + b"".join(w.encode() + b" " for w in words_of(lower(t))) + b"\n"
    seen: dict = {}
    for data in map(stream, training):
        for i in range(1, len(data)):
            for order in range(min(i, 5) + 1):
                seen.setdefault(data[i - order:i], Counter())[data[i]] += 1
    score, data = 0.0, stream(text)
    for i in range(1, len(data)):
        excluded: set = set()
        for order in range(min(i, 5), -1, -1):
            every = seen.get(data[i - order:i], {})
            left = {b: n for b, n in every.items() if b not in excluded}
            if data[i] in left:
                score += log10((2 * left[data[i]] - 1) / (2 * sum(left.values())))
                break
            if left:
                score += log10(len(left) / (2 * sum(left.values())))
            excluded |= set(every)
        else:
            score -= log10(256 - len(excluded))
    return score


def test_ppm_predicts_across_words(spark):
    texts = [*[t for t in ODD if t is None or len(t) < 100], *[prose(50, s) for s in range(12)], "Naïve unseen-word " + prose(9, 1)]
    texts += [" ".join(reversed(words_of(texts[-2])))]
    training = [t for i, t in enumerate(texts) if i % 4]
    found = {r.doc_id: r.score for r in ppm.score_texts(table(spark, texts), F.col("doc_id") % 4 != 0).collect()}
    assert found == pytest.approx({i: ppm_by_hand(training, t) for i, t in enumerate(texts)})
    # The same words in another order are another text.
    assert abs(found[len(texts) - 1] - found[len(texts) - 3]) > 1


def test_long_texts_keep_their_context_between_stretches(monkeypatch):
    text = (prose(60, 3) + "  a b c \n " + prose(9, 4)).encode()
    def symbols():
        found = Counter()
        for stretch, sign in ppm._stretches(text):
            for symbol in ppm._symbols([stretch])[0].tolist():
                found[symbol] += sign
        return {symbol: n for symbol, n in found.items() if n}
    whole = symbols()
    monkeypatch.setattr(ppm, "pieces", lambda data: pieces(data, 3))
    assert len(list(ppm._stretches(text))) > 100 and symbols() == whole


def test_large_trie_keeps_rare_contexts(spark, monkeypatch):
    letters = np.random.default_rng(3).integers(97, 123, (40_000, 10), dtype=np.uint8)
    words = sorted({row.tobytes() for row in letters})
    entries = [np.concatenate(x) for x in zip(*ppm.trie_entries(words, np.ones(len(words))))]
    assert len(entries[0]) > 600_000
    order = np.argsort(entries[0])
    asked = [*words[::100], *(word[:7] + b"new" for word in words[::100]), ppm.END, b"\xff"]
    expected = dict(zip(asked, ppm.word_scores(asked, ppm.build_trie(*(x[order] for x in entries)))))
    monkeypatch.setattr(ppm, "SPELLED_WORDS", 300)
    frame = lambda held: spark.createDataFrame([(bytearray(word),) for word in held], "word binary")
    found = ppm._spelled(frame(asked), ppm.fit_trie(frame(words).repartition(1).sortWithinPartitions("word"))).collect()
    assert {bytes(r.word): r.spelling for r in found} == pytest.approx(expected)


def test_packing_is_exact_and_tight(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *[prose(5 + 7 * s, s) for s in range(40)], "l’été, don't <|endoftext|>! 12"]
    found = packing.pack_documents(table(spark, texts), path, capacity=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids
        assert [r.length for r in own] == [min(64, len(ids) - at) for at in range(0, len(ids), 64)]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences: dict = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.01 * sum(r.length for r in found) / 64 + 1


def test_text_statistics_match_brute_force(spark):
    texts = [*ODD, "a b c a b c d", "# $x |\n\n# $x |\nok!", prose(400, 3) + " " + prose(20, 3)]
    for row in quality_rules.text_statistics(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words, lines = words_of(text), [x for x in text.split("\n") if words_of(x)]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_learned_rules_generalise():
    rng = random.Random(1)
    def row(bad):
        return {**{f: rng.random() for f in quality_rules.FEATURES}, "symbols_per_word": rng.uniform(0.5, 1) if bad else rng.uniform(0, 0.3), "bad": bad}
    rules = quality_rules.learn_rules([row(i % 5 == 0) for i in range(300)])
    assert [t.feature for t in rules[0]] == ["symbols_per_word"]
    assert quality_rules.learn_rules([]) == [] and quality_rules.learn_rules([row(False)] * 20) == []


def test_sentencepiece_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_codec.read_model(spark, path)
    texts = [*ODD, "日本語 😀", " lead", "two  spaces", "▁ mark"]
    tokens = sentencepiece_codec.encode_texts(table(spark, texts), model, verify_every=1)
    assert all(r.verified for r in tokens.collect())
    back = {r.doc_id: r.text for r in sentencepiece_codec.decode_ids(tokens, model).collect()}
    assert all(back[i] == (t or "").replace("▁", " ") for i, t in enumerate(texts))


def test_every_document_is_verified(spark):
    found = queries.sentencepiece_ids(spark, lake("sf0.001"))
    assert found.where("verified is null or not verified").count() == 0 < found.count()
