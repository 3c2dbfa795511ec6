"""Quality rules: learned decision lists over text statistics.

Statistics of every text are computed with built-in functions.  From
labelled documents, sequential covering learns an ordered list of short
threshold rules that each reject documents; the list becomes one SQL
conditional expression, readable and cheap at any scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small
from .common import UPPER, saved

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Labelled documents that rules are learned from, about; which ones depends on the ids alone.
TRAINING_ROWS = 4000
#: What rules may test, as SQL over the statistics.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with statistics of ``text`` (null: no words) added.

    ``n_words`` and ``word_chars`` count whitespace-separated words and their
    code points, ``n_symbols`` characters of ``#*$%&|<>``, ``n_marks``
    exclamation marks, ``n_capitals`` letters A-Z, ``n_lines`` lines with a
    word, ``n_dup_lines`` those equal to an earlier line and
    ``n_repeat_words`` the words inside three-word windows that occur twice
    or more in the text, the first occurrence included.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    without = lambda characters: (F.length(body) - F.length(F.translate(body, characters, ""))).cast("long")
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    first = docs.withColumns({
        "_words": F.array_remove(F.split(body, "[ \\t\\n\\x0B\\f\\r]+"), ""),
        "_lines": lines,
        "n_symbols": without(SYMBOLS), "n_marks": without("!"), "n_capitals": without(UPPER),
    })
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    second = first.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") >= 3, windows),
    }).drop("_words", "_lines")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    third = second.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    same = lambda k, j: F.coalesce(F.get("_sorted", k)["h"] == F.get("_sorted", j)["h"], F.lit(False))
    again = F.filter(F.transform("_sorted", lambda x, k: F.when(same(k, k - 1) | same(k, k + 1), x["i"])),
                     lambda i: i.isNotNull())
    covered = F.flatten(F.transform(again, lambda i: F.array(i, i + 1, i + 2)))
    counts = ["n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_lines", "n_dup_lines"]
    repeated = F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(covered))).cast("long")
    # Generated columns keep later filters on them from being rewritten into repeated evaluations of the above.
    return third.select(*[c for c in docs.columns if c not in [*counts, "n_repeat_words"]],
                        F.inline(F.array(F.struct(*counts, repeated.alias("n_repeat_words")))))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Test:
    """One threshold test of a rule."""
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


def learn_rules(rows: list[dict], min_precision: float = 0.9, min_rows: int = 5, max_tests: int = 3) -> list[list[Test]]:
    """Ordered rules that recognise the ``bad`` rows, by sequential covering.

    Each row holds the features (a null never satisfies a test) and ``bad``.
    Two thirds of the rows grow a rule test by test, to the highest gain;
    the rest prune its last tests.  A rule enters the list while it covers
    ``min_rows`` rows and is right on ``min_precision`` of all rows it covers
    and of the pruning rows.  Sets of rows are bits of integers.
    """
    from math import log2
    bits = lambda keep: sum(1 << i for i, row in enumerate(rows) if keep(i, row))
    bad, grow = bits(lambda i, r: r["bad"]), bits(lambda i, r: i % 3 != 2)
    tests: dict[Test, int] = {}
    for name in FEATURES:
        values = sorted(r[name] for r in rows if r[name] is not None)
        for cut in sorted({values[len(values) * k // 64] for k in range(64)}) if values else []:
            over = bits(lambda i, r: r[name] is not None and r[name] > cut)
            known = bits(lambda i, r: r[name] is not None)
            tests[Test(name, True, float(cut))] = over
            tests[Test(name, False, float(cut))] = known & ~over
    left, rules = (1 << len(rows)) - 1, []

    def right(covered: int) -> float:
        return (covered & bad).bit_count() / max(covered.bit_count(), 1)

    while (left & bad).bit_count() >= min_rows:
        rule, covered = [], left
        while len(rule) < max_tests and right(covered & grow) < 1:
            before = log2(max(right(covered & grow), 1e-9))

            def gain(test: Test) -> float:
                now = covered & grow & tests[test]
                hits = (now & bad).bit_count()
                return hits * (log2(hits / now.bit_count()) - before) if hits else 0.0

            best = max(tests, key=gain, default=None)
            if best is None or gain(best) <= 0:
                break
            rule.append(best)
            covered &= tests[best]

        def reach(n: int) -> int:
            held = left
            for test in rule[:n]:
                held &= tests[test]
            return held

        def worth(n: int) -> float:
            held = reach(n) & ~grow
            return 2 * (held & bad).bit_count() - held.bit_count()

        length = max(range(1, len(rule) + 1), key=lambda n: (worth(n) / max((reach(n) & ~grow).bit_count(), 1), worth(n), -n),
                     default=0)
        covered = reach(length)
        if not length or (covered & bad).bit_count() < min_rows or min(right(covered), right(covered & ~grow)) < min_precision:
            break
        rules.append(rule[:length])
        left &= ~covered
    return rules


def rejected_by(rules: list[list[Test]]) -> Column:
    """Number (from 1) of the first rule that a row meets, as one conditional expression; null if it meets none."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"WHEN {' AND '.join(t.sql() for t in rule)} THEN {n}" for n, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END")


def training_statistics(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        rows: int = TRAINING_ROWS) -> list[dict]:
    """Features of about ``rows`` labelled documents, with ``bad`` where ``quality`` is 0."""
    known = labels.where("quality is not null").groupBy(doc_id).agg(F.min("quality").alias("_quality"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = saved(known.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(share * 1_000_000)))
    stats = text_statistics(docs.select(doc_id, text).join(small(chosen), doc_id), text)
    columns = [F.when(F.col("n_words") > 0, F.expr(sql)).alias(name) for name, sql in FEATURES.items()]
    found = stats.orderBy(F.xxhash64(doc_id), doc_id).select(*columns, (F.col("_quality") == 0).alias("bad"))
    return [row.asDict() for row in found.collect()]


def judge_quality(docs: DataFrame, rules: list[list[Test]], text: str = "text") -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``rule`` (the learned rule met, if any) and ``kept``.

    Every row gets a verdict: null, empty and blank texts have no words and
    fail the base rules; repeated rows get equal verdicts.
    """
    judged = text_statistics(docs, text).withColumn("base_failed", base_failed())
    rule = F.when(F.col("n_words") > 0, rejected_by(rules))
    return judged.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
