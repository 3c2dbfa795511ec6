"""Language-model scores by prediction by partial matching (PPM).

A text is predicted byte by byte, each from the five bytes before it, across
the borders of words.  For every stretch of up to five bytes a trie knows how
often each byte followed in the training texts.  A byte that its longest known
context never saw escapes to the next shorter one, which excludes the bytes
already ruled out.

What a byte costs depends on nothing but itself and its context.  So each
distinct pair of them, a *symbol*, is scored once, and texts add up the scores
of their symbols.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved
from .words import BASE, pieces

DEPTH = 5
#: The most frequent words and symbols, about so many, travel with the tasks; the others are joined.
COMMON_WORDS = 1 << 17
COMMON_SYMBOLS = 1 << 21
#: Trained symbols, about so many, that are held at once to score others.
SPELLED_WORDS = 500_000
#: Bytes of text whose symbols are worked out at once.
SLAB_BYTES = 2 << 20
#: Closes a text; no word holds white space.
END = b"\n"
SPACE = 32
#: Distinct words counted or remembered at once in a worker.
HELD_WORDS = 300_000


@dataclass(frozen=True)
class Trie:
    """Sorted (context, byte) entries with counts, and per context its totals, alone and after its bytes are excluded."""
    entries: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    total_below: np.ndarray
    kinds_below: np.ndarray


def _symbols(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of stretches of text, and the stretch of each.

    A symbol holds the length of its context, the context and the byte.  Before
    a stretch lies a space, and one closes it unless the text ends there.
    """
    space = bytes([SPACE])
    held = [space + s if s.endswith(END) else space + s + space for s in stretches]
    lengths = np.fromiter(map(len, held), dtype=np.int64, count=len(held))
    starts = np.cumsum(lengths) - lengths
    stream = np.frombuffer(b"".join(held), dtype=np.uint8).astype(np.int64)
    symbols = stream | DEPTH << 48
    for back in range(1, DEPTH + 1):
        symbols[back:] |= stream[:-back] << 8 * back
    for place in range(1, DEPTH):
        at = starts[lengths > place] + place
        symbols[at] = _entries(symbols[at], place)
    predicted = np.ones(len(stream), dtype=bool)
    predicted[starts] = False
    return symbols[predicted], np.repeat(np.arange(len(held)), lengths - 1)


def _entries(symbols: np.ndarray, order: int) -> np.ndarray:
    """The symbols with only the last ``order`` bytes of their context, -1 where it is shorter."""
    return np.where(symbols >> 48 >= order, order << 48 | symbols & (1 << 8 * order + 8) - 1, -1)


def _stretches(text: bytes) -> Iterator[tuple[bytes, int]]:
    """A text's words, A-Z lower-cased and joined by spaces, in stretches to add (1) or to take away (-1).

    An ``END`` that closes the text is kept.  A stretch after the first begins
    with the last bytes before it, as they are its context; these are taken
    away again.
    """
    words: list[bytes] = []
    for piece in pieces(text.lower()):
        if words:
            stretch = b" ".join(words)
            words = [stretch[1 - DEPTH:]]
            yield stretch, 1
            yield words[0], -1
        words += piece.split()
    if text.endswith(END):
        words.append(END)
    if words:
        yield b" ".join(words), 1


def _slabs(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The stretches of ``texts``, some ``SLAB_BYTES`` at once, with the place of their text and their sign."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for stretch, sign in _stretches(text.as_py()):
            held.append((stretch, i, sign))
            size += len(stretch)
            if size >= SLAB_BYTES:
                yield _columns(held)
                held, size = [], 0
    if held:
        yield _columns(held)


def _columns(held: list[tuple[bytes, int, int]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    stretches, places, signs = zip(*held)
    return list(stretches), np.array(places), np.array(signs)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count): how often each word occurs in the texts of the only column, A-Z lower-cased; each text adds one ``END``."""
    def packed(words):
        return pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())],
                                          names=["word", "count"])

    def run(batches):
        words: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                words[END] += 1
                for piece in pieces((value.as_py() or b"").lower()):
                    words.update(piece.split())
                if len(words) > HELD_WORDS:
                    yield packed(words)
                    words.clear()
        yield packed(words)

    return docs.mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(table: DataFrame, count: str, rows: int) -> DataFrame:
    """The rows with the highest counts, about ``rows`` of them; ties at the border stay out."""
    size = table.count()
    if size <= rows:
        return table
    border = table.agg(F.percentile_approx(count, 1 - rows / size, 100_000)).first()[0]
    return table.where(F.col(count) > border)


def _level(symbols: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries with contexts of ``order`` bytes, sorted, and their counts."""
    keys = _entries(symbols, order)
    entries, inverse = np.unique(keys[keys >= 0], return_inverse=True)
    return entries, np.bincount(inverse, counts[keys >= 0], len(entries)).astype(np.int64)


def trie_entries(words: list[bytes], times: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(entry, count) of stretches of text that occur so many times, for each length of context."""
    symbols, word = _symbols(words)
    return [_level(symbols, times[word], order) for order in range(DEPTH + 1)]


def build_trie(entries: np.ndarray, counts: np.ndarray) -> Trie:
    """The trie of sorted ``entries``; a context's bytes must all be known in the next shorter one."""
    if not len(entries):
        return Trie(*[np.empty(0, dtype=np.int64)] * 7)
    contexts, first = np.unique(entries >> 8, return_index=True)
    total, kinds = np.add.reduceat(counts, first), np.diff(np.append(first, len(entries)))
    order = entries >> 48
    shorter = np.where(order > 0, order - 1 << 48 | entries & (1 << 8 * order) - 1, entries)
    suffix = np.searchsorted(contexts, shorter[first] >> 8)
    excluded = np.add.reduceat(counts[np.searchsorted(entries, shorter)], first)
    return Trie(entries, counts, contexts << 8, total, kinds, total[suffix] - excluded, kinds[suffix] - kinds)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in a sorted table, -1 where absent."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1) if len(table) else np.full(len(keys), -1)


def _finder(table: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """``_find`` for many keys of one table: most are found by a single look at a hashed slot."""
    bits = len(table).bit_length() + 1
    slot = lambda keys: keys.view(np.uint64) * np.uint64(BASE) >> np.uint64(64 - bits)
    slots = np.zeros(1 << bits, dtype=np.int32)
    slots[slot(table)] = np.arange(len(table))

    def find(keys: np.ndarray) -> np.ndarray:
        if not len(table):
            return _find(table, keys)
        at = slots[slot(keys)]
        others = np.flatnonzero(table[at] != keys)
        at[others] = _find(table, keys[others])
        return at

    return find


def symbol_scores(symbols: np.ndarray, trie: Trie) -> np.ndarray:
    """log10 probability of each symbol's byte in its context."""
    score = np.zeros(len(symbols))
    left, longer = np.arange(len(symbols)), np.full(len(symbols), -1)
    for order in reversed(range(DEPTH + 1)):
        if not len(trie.contexts):
            break
        keys = _entries(symbols[left], order)
        node, entry = _find(trie.contexts, np.where(keys >= 0, keys & ~255, -1)), _find(trie.entries, keys)
        total = np.where(longer >= 0, trie.total_below[longer], trie.total[node])
        kinds = np.where(longer >= 0, trie.kinds_below[longer], trie.kinds[node])
        hit, miss = entry >= 0, (node >= 0) & (entry < 0) & (kinds > 0)
        score[left[hit]] += np.log10((2 * trie.counts[entry[hit]] - 1) / (2 * total[hit]))
        score[left[miss]] += np.log10(kinds[miss] / (2 * total[miss]))
        longer, left = node[~hit], left[~hit]
    known = int(trie.kinds[0]) if len(trie.kinds) else 0
    score[left] -= np.log10(max(256 - known, 1))
    return score


def word_scores(words: list[bytes], trie: Trie) -> np.ndarray:
    """log10 probability of each stretch of text, with the space or ``END`` that closes it."""
    symbols, word = _symbols(words)
    return np.bincount(word, symbol_scores(symbols, trie), len(words))


def fit_trie(texts: DataFrame) -> DataFrame:
    """(symbol, count) of the training texts in the only column; all shorter contexts follow from these."""
    def run(batches):
        for batch in batches:
            for stretches, _, signs in _slabs(batch.column(0)):
                for sign in np.unique(signs):
                    symbols, counts = np.unique(_symbols(list(compress(stretches, signs == sign)))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(symbols), pa.array(sign * counts)], names=["symbol", "count"])

    found = texts.mapInArrow(run, "symbol long, count long")
    return saved(found.groupBy("symbol").agg(F.sum("count").alias("count")).where("count > 0"))


def _scorer(trie: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that gives (symbol, score) for a table of distinct symbols.

    Symbols meet the trained ones that share the last two bytes of context, so
    that longer contexts are counted there.  The shorter ones, at most 65,536
    entries, travel with the tasks.
    """
    parts = max(1, trie.count() // SPELLED_WORDS)
    low = trie.groupBy(F.col("symbol").bitwiseAND(0xFFFF).alias("symbol")).agg(F.sum("count").alias("count")).toArrow()
    pairs, times = low["symbol"].to_numpy() | 1 << 48, low["count"].to_numpy()
    part = F.pmod(F.hash(F.shiftright("symbol", 8).bitwiseAND(0xFFFF)), F.lit(parts)).alias("part")

    def run(asked: pa.Table, known: pa.Table) -> pa.Table:
        symbols, counts = known["symbol"].to_numpy(), known["count"].to_numpy()
        levels = [*(_level(pairs, times, order) for order in (0, 1)),
                  *(_level(symbols, counts, order) for order in range(2, DEPTH + 1))]
        wanted = asked["symbol"].to_numpy()
        score = symbol_scores(wanted, build_trie(*map(np.concatenate, zip(*levels))))
        return pa.table({"symbol": wanted, "score": score})

    def scored(symbols: DataFrame) -> DataFrame:
        return (symbols.select("symbol", part).groupBy("part").cogroup(trie.select("symbol", "count", part).groupBy("part"))
                .applyInArrow(run, "symbol long, score double"))

    return scored


def _spelled(texts: DataFrame, trie: DataFrame) -> DataFrame:
    """``spelling``, the log10 probability of each text in the last column, by the columns before it or else by the text.

    Repeated rows are returned once.
    """
    key = texts.columns[:-1] or texts.columns
    scored = _scorer(trie)
    common = scored(most_frequent(trie, "count", COMMON_SYMBOLS)).toArrow().sort_by("symbol")
    shared = texts.sparkSession.sparkContext.broadcast((common["symbol"].to_numpy(), np.append(common["score"].to_numpy(), 0.0)))

    def packed(batch, rows, symbols, n, spelling):
        return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows)) for c in key), symbols, n, spelling],
                                          names=[*key, "symbol", "n", "spelling"])

    def run(batches):
        table, scores = shared.value
        find = _finder(table)
        for batch in batches:
            size = batch.num_rows
            total = np.zeros(size)
            for stretches, rows, signs in _slabs(batch.column(batch.num_columns - 1)):
                symbols, stretch = _symbols(stretches)
                at = find(symbols)
                total += np.bincount(rows, signs * np.bincount(stretch, scores[at], len(stretches)), size)
                rare = np.flatnonzero(at < 0)
                if len(rare):
                    row, symbol = rows[stretch[rare]], symbols[rare]
                    order = np.lexsort((symbol, row))
                    row, symbol = row[order], symbol[order]
                    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(symbol, prepend=-1) != 0))
                    n = np.add.reduceat(signs[stretch[rare]][order], first)
                    yield packed(batch, row[first], pa.array(symbol[first]), pa.array(n), pa.nulls(len(n), pa.float64()))
            yield packed(batch, np.arange(size), pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64()), pa.array(total))

    schema = texts.select(*key, F.lit(None).cast("long").alias("symbol"), F.lit(None).cast("long").alias("n"),
                          F.lit(None).cast("double").alias("spelling")).schema
    found = saved(texts.mapInArrow(run, schema))
    rare = found.where("symbol is not null")
    rare = rare.join(scored(rare.select("symbol").distinct()), "symbol").select(*key, (F.col("n") * F.col("score")).alias("spelling"), F.lit(0).alias("rows"))
    whole = found.where("symbol is null").select(*key, "spelling", F.lit(1).alias("rows"))
    return whole.union(rare).groupBy(*key).agg((F.sum("spelling") / F.sum("rows")).alias("spelling"))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those where ``training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under add-one word frequencies) and ``score`` (under PPM).  White space
    counts as one space.  A null text is empty: one end.  Rows that repeat both
    id and text are returned once.  With nothing to train on, every byte is
    equally likely.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("mark"), F.col(text).cast("binary").alias("text"))
    trained = docs.where(training).select(F.col(text).cast("binary").alias("text"))
    closed = F.concat(F.coalesce("text", F.lit(b"")), F.lit(END)).alias("text")
    spelled = _spelled(rows.select("doc_id", "mark", closed), fit_trie(trained.select(closed)))

    counts = saved(word_counts(trained))
    size, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    times = F.coalesce("count", F.lit(0))
    base, known = F.log10((times + 1) / F.lit(float(size + kinds + 1))), (times > 0).cast("long")
    common = most_frequent(counts, "count", COMMON_WORDS).select("word", base.alias("base")).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((common["word"].to_pylist(), common["base"].to_numpy()))
    parts = saved(_summed(rows, shared))
    nothing = F.lit(0).cast("long")
    whole = parts.where("word is null").select("doc_id", "mark", F.lit(1).alias("rows"), F.col("n").alias("n_tokens"), "known", "base")
    rare = parts.where("word is not null").select("doc_id", "mark", "word", "n").join(counts, "word", "left").select(
        "doc_id", "mark", F.lit(0), nothing, F.col("n") * known, F.col("n") * base)
    total = whole.union(rare).groupBy("doc_id", "mark").agg(*[
        (F.sum(c) / F.sum("rows")).alias(c) for c in ("n_tokens", "known", "base")])
    same = total["doc_id"].eqNullSafe(spelled["doc_id"]) & (total["mark"] == spelled["mark"])
    return total.join(spelled, same).select(
        total["doc_id"].alias(doc_id), F.col("n_tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("spelling").alias("score"))


def _summed(rows: DataFrame, shared) -> DataFrame:
    """Per text one row with its number of tokens and the sums over its common words, and one for each rarer word."""
    def run(batches):
        words, scores = shared.value
        place, scores = {word: i for i, word in enumerate(words)}, np.append(scores, 0.0)
        for batch in batches:
            places, rare, times = [], [], []
            tokens, known, base = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for i, value in enumerate(batch.column(2)):
                for held in [[END], *(piece.split() for piece in pieces((value.as_py() or b"").lower()))]:
                    counts = Counter(held)
                    found = np.fromiter(map(place.get, counts, repeat(-1)), dtype=np.int64, count=len(counts))
                    n = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
                    on = found >= 0
                    tokens[i] += len(held)
                    known[i] += n[on].sum()
                    base[i] += n @ scores[found]
                    if not on.all():
                        rare += compress(counts, ~on)
                        times.append(n[~on])
                        places.append(np.full(len(times[-1]), i))
                if len(rare) > 200_000:
                    yield packed(batch, np.concatenate(places), rare, np.concatenate(times))
                    places, rare, times = [], [], []
            if rare:
                yield packed(batch, np.concatenate(places), rare, np.concatenate(times))
            yield packed(batch, np.arange(batch.num_rows), None, tokens, known, base)

    def packed(batch, places, words, n, known=None, base=None):
        places = pa.array(places)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(places), batch.column(1).take(places),
             pa.nulls(len(n), pa.binary()) if words is None else pa.array(words, pa.binary()), pa.array(n),
             pa.nulls(len(n), pa.int64()) if known is None else pa.array(known),
             pa.nulls(len(n), pa.float64()) if base is None else pa.array(base)],
            names=["doc_id", "mark", "word", "n", "known", "base"])

    schema = rows.select("doc_id", "mark", *[F.lit(None).cast(kind).alias(c) for c, kind in (
        ("word", "binary"), ("n", "long"), ("known", "long"), ("base", "double"))]).schema
    return rows.mapInArrow(run, schema)
