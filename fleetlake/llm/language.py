"""Language identification by a linear-chain conditional random field.

Every word gets a language: its own features (the word itself, affixes and
letter n-grams) vote, and learned transitions favour staying in one
language, so that texts that switch between languages are labelled passage
by passage.  A document's language is the one with the largest share of its
words' posterior probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import pieces, range_hasher, word_bounds

#: Labelled documents per language that a model is fitted on, about, and the characters taken from each.
TRAINING_ROWS = 400
TRAINING_CHARS = 2000
UNKNOWN = "und"
#: Feature weights are kept in this many slots for each language.
SLOTS = 1 << 16
#: A chain covers so many words; longer texts are several chains.
CHAIN_WORDS = 64
LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """Weights of features (slot, language) and of transitions (from, to) between ``languages``."""
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(word of the distinct words, feature slots of each distinct word) of a text."""
    array = np.frombuffer(data, dtype=np.uint8)
    starts, ends = word_bounds(array)
    hashes = range_hasher(array)
    _, first, words = np.unique(hashes(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    ranges = [(starts, ends)]
    ranges += [(starts, np.minimum(starts + n, ends)) for n in (1, 2, 3, 4)]
    ranges += [(np.maximum(ends - n, starts), ends) for n in (1, 2, 3, 4)]
    ranges += [(np.minimum(starts + at, np.maximum(ends - 3, starts)), np.minimum(starts + at + 3, ends)) for at in (1, 3, 5)]
    ranges = [(np.minimum(s, e), e) for s, e in ranges]
    slots = [(hashes(s, e) * np.uint64(2 * kind + 3) >> np.uint64(40)) % np.uint64(SLOTS)
             for kind, (s, e) in enumerate(ranges)]
    return words, np.stack(slots, axis=1).astype(np.int64)


def posteriors(scores: np.ndarray, known: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side.

    ``scores`` is (place, chain, language) and ``known`` (place, chain) marks
    places that hold a word; the others follow a chain's end.  Returns each
    place's posterior and the expected transitions between known places.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~known] = 1
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for i in range(1, len(local)):
        now = (forward[i - 1] @ step) * local[i]
        forward[i] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    for i in range(len(local) - 1, 0, -1):
        ahead = np.where(known[i][:, None], local[i] * backward[i], 1)
        ahead /= ahead.sum(axis=1, keepdims=True)
        behind = ahead @ step.T
        on = known[i]
        total = (forward[i - 1] * behind).sum(axis=1)
        expected += step * ((forward[i - 1][on] / total[on, None]).T @ ahead[on])
        backward[i - 1] = np.where(on[:, None], behind / behind.sum(axis=1, keepdims=True), 1)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), expected


def fit(samples: list[tuple[str, str]], passes: int = 12, seed: int = 0) -> LanguageModel:
    """Fit a model on (text, language) samples.

    Each text speaks one language, so the chains are made by switching
    between texts every few words; that is what transitions are learned from.
    """
    languages = sorted({language for _, language in samples})
    rng = np.random.default_rng(seed)
    words, slots, labels, base = [], [], [], 0
    for text, language in samples:
        found, own = word_features(text.encode().lower())
        words.append(found + base)
        slots.append(own)
        labels.append(np.full(len(found), languages.index(language)))
        base += len(own)
    if not base:
        return LanguageModel(languages, np.zeros((SLOTS, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    words, slots, labels = np.concatenate(words), np.concatenate(slots), np.concatenate(labels)
    cuts = np.flatnonzero(rng.random(len(words)) < 1 / 12)
    order = np.arange(len(words))
    spans = np.split(order, cuts)
    order = np.concatenate([spans[i] for i in rng.permutation(len(spans))])
    chains = -(-len(order) // CHAIN_WORDS)
    padded = np.append(order, np.full(chains * CHAIN_WORDS - len(order), -1)).reshape(chains, CHAIN_WORDS)
    weights = np.zeros((SLOTS, len(languages)))
    transitions = np.zeros((len(languages), len(languages)))
    seen_w, seen_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(passes):
        for part in np.array_split(rng.permutation(chains), max(chains // 500, 1)):
            rows = padded[part].T
            known = rows >= 0
            own = slots[words[rows]]
            scores = weights[own].sum(axis=2)
            found, expected = posteriors(scores, known, transitions)
            truth = labels[rows]
            slope = -found
            slope[np.arange(len(rows))[:, None], np.arange(len(part)), truth] += 1
            slope[~known] = 0
            flat = own.reshape(-1, own.shape[2])
            change = np.stack([np.bincount(flat.ravel(), np.repeat(slope[..., k].ravel(), flat.shape[1]), SLOTS)
                               for k in range(len(languages))], axis=1)
            both = known[1:]
            moves = np.bincount((truth[:-1] * len(languages) + truth[1:])[both], minlength=len(languages) ** 2)
            turn = moves.reshape(expected.shape) - expected
            seen_w += change ** 2
            seen_t += turn ** 2
            weights += 0.3 * change / np.sqrt(seen_w)
            transitions += 0.3 * turn / np.sqrt(seen_t)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def language_shares(data: bytes, model: LanguageModel) -> np.ndarray:
    """Summed posterior of each language over the words of a text."""
    total = np.zeros(len(model.languages))
    for piece in pieces(data.lower()):
        words, slots = word_features(piece)
        if not len(words):
            continue
        total += _chained(model.weights[slots].sum(axis=1)[words], [len(words)], model)[0]
    return total


def _chained(scores: np.ndarray, lengths: list[int], model: LanguageModel) -> np.ndarray:
    """Summed posteriors of texts whose words' scores follow each other in ``scores``."""
    lengths = np.asarray(lengths)
    chains = -(-lengths // CHAIN_WORDS)
    text_of = np.repeat(np.arange(len(lengths)), chains)
    starts = np.cumsum(lengths) - lengths
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(chains) - chains, chains)
    at = starts[text_of] + nth * CHAIN_WORDS + np.arange(CHAIN_WORDS)[:, None]
    known = at < (starts + lengths)[text_of]
    found, _ = posteriors(scores[np.where(known, at, 0)], known, model.transitions)
    found[~known] = 0
    sums = found.sum(axis=0)
    return np.stack([np.bincount(text_of, sums[:, k], len(lengths)) for k in range(sums.shape[1])], axis=1)


def training_samples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
                     rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> list[tuple[str, str]]:
    """About ``rows`` labelled texts of each language, ``chars`` characters from anywhere in each; chosen by id."""
    docs = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = docs.groupBy(F.col(language).alias("language")).count()
    share = counts.select("language", (F.lit(rows * 1_000_000) / F.col("count")).alias("share"))
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - chars, F.lit(0)) + 1).cast("int") + 1
    chosen = docs.join(F.broadcast(share), F.col(language) == F.col("language")).where(
        F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < F.col("share"))
    found = chosen.select(F.substring(F.col(text), start, F.lit(chars)).alias("sample"), "language")
    return sorted(tuple(row) for row in found.collect())


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``lang_pred``, ``score``) of every row: its main language and that language's share of the text.

    Texts that are null or have no letter, and all texts if the model knows
    no language, get ``und`` with score 0.  Repeated rows get equal results.
    """
    rows = docs.select(doc_id, F.col(text).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def flush(held: list[bytes], model: LanguageModel) -> np.ndarray:
        """Shares of several short texts at once; a newline keeps their words apart."""
        lengths = [len(x.split()) for x in held]
        words, slots = word_features(b"\n".join(held))
        return _chained(model.weights[slots].sum(axis=1)[words], lengths, model)

    def run(batches):
        model = shared.value
        for batch in batches:
            shares = np.zeros((batch.num_rows, max(len(model.languages), 1)))
            held, places, size = [], [], 0
            for i, value in enumerate(batch.column(1)):
                data = value.as_py() or b""
                if not model.languages or not LETTER.search(data.decode("utf-8", "replace")):
                    continue
                if len(data) > 1 << 20:
                    shares[i] = language_shares(data, model)
                    continue
                held.append(data.lower())
                places.append(i)
                size += len(data)
                if size > 1 << 20:
                    shares[places] = flush(held, model)
                    held, places, size = [], [], 0
            if held:
                shares[places] = flush(held, model)
            total = shares.sum(axis=1)
            best = shares.argmax(axis=1)
            names = [model.languages[k] if t > 0 else UNKNOWN for k, t in zip(best, total)]
            score = np.minimum(shares.max(axis=1) / np.where(total > 0, total, 1), 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)],
                                             names=[doc_id, "lang_pred", "score"])

    return rows.mapInArrow(run, rows.select(doc_id, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
