"""Quality filtering by a learned decision list over text statistics.

The statistics are column expressions. The list is learned by sequential covering: a rule
grows by the threshold condition that best separates poor documents from good ones among
the rows it still covers, loses conditions that do not pay on rows held out from growing,
and then takes the rows it covers out of play; learning ends when no rule is precise
enough. Every step is one aggregation over the labelled statistics. The result is an
ordered list of readable conditions, applied as one conditional column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
# Shares that the rules may test; each is a column of ``rule_features``.
FEATURES = (
    "symbols_per_char",
    "repeated_words",
    "repeated_lines",
    "mean_word_chars",
    "words",
    "distinct_words",
)
THRESHOLDS = 24


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and, for each row's ``text`` (null: no words):

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words that lie in an eight-word window
    found twice or more) and n_distinct_words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A blank on either side gives every text the same two empty ends to drop.
    words = F.expr("slice(parts, 2, size(parts) - 2)")
    span = WINDOW_WORDS
    staged = (
        docs.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], text.alias("body"))
        .withColumn("parts", F.split(F.concat(F.lit(" "), "body", F.lit(" ")), BLANKS))
        .withColumn("word_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("n_words", F.size("word_hashes").cast("long"))
        .withColumn("line_list", F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    )
    windows = F.when(
        F.col("n_words") > span,
        F.transform(
            F.sequence(F.lit(1), (F.col("n_words") - span + 1).cast("int")),
            lambda i: F.xxhash64(F.slice("word_hashes", i, span)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    staged = staged.select(
        *[f"kept_{i}" for i in range(len(keep))],
        "n_words",
        F.length(F.translate("body", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("line_list") - F.size(F.array_distinct("line_list"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("word_hashes")).cast("long").alias("n_distinct_words"),
        windows.alias("windows"),
    )
    # Starts of windows that occur again, found as equal neighbours in sorted order.
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    staged = staged.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)
    ).drop("windows")
    repeated = F.expr(
        "array_sort(transform(filter(zip_with(zip_with(ordered, slice(ordered, 2, size(ordered)),"
        " (x, y) -> struct(x.h AS h, x.i AS i, y.h AS after)),"
        " concat(array(named_struct('h', cast(null AS bigint), 'i', 0)), slice(ordered, 1, size(ordered) - 1)),"
        " (x, y) -> struct(x.i AS i, x.h <=> x.after OR x.h <=> y.h AS again)), x -> x.again), x -> x.i))"
    )
    staged = staged.withColumn("starts", F.when(F.col("ordered").isNotNull(), repeated)).drop("ordered")
    # Each start covers the words up to the next start, eight at most; the last covers eight.
    covered = F.expr(
        f"aggregate(zip_with(starts, slice(starts, 2, size(starts)), (a, b) -> least(coalesce(b - a, {span}), {span})),"
        " 0L, (total, x) -> total + x)"
    )
    return staged.select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)],
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_distinct_words",
    )


def rule_features(statistics: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``, none of them null."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (
        statistics.withColumn("symbols_per_char", F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)))
        .withColumn("repeated_words", F.col("n_repeat_words") / words)
        .withColumn("repeated_lines", F.col("n_dup_lines") / words)
        .withColumn("mean_word_chars", F.col("word_chars") / words)
        .withColumn("words", F.col("n_words").cast("double"))
        .withColumn("distinct_words", F.col("n_distinct_words") / words)
    )


def covers(rule: Rule) -> Column:
    """Whether a row meets all conditions of a rule."""
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def _gain(poor: int, good: int, poor_before: int, good_before: int) -> float:
    """Poor rows covered times the bits by which the condition raises their share."""
    from math import log2

    if not poor:
        return 0.0
    return poor * (log2(poor / (poor + good)) - log2(poor_before / (poor_before + good_before)))


def _counts(rows: DataFrame, conditions: Sequence[Column]) -> list[tuple[int, int]]:
    """Poor and good rows that meet each condition, in one pass."""
    totals = rows.agg(
        *[F.count_if(c & (F.col("good") == 0)).alias(f"p{i}") for i, c in enumerate(conditions)],
        *[F.count_if(c & (F.col("good") == 1)).alias(f"g{i}") for i, c in enumerate(conditions)],
    ).first()
    return [(totals[f"p{i}"], totals[f"g{i}"]) for i in range(len(conditions))]


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 6,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_covered: int = 5,
) -> list[Rule]:
    """Learn rules for poor documents from rows with the ``FEATURES``, ``good`` (0 or 1)
    and ``grow`` (boolean: learn on the row; the others judge what was learned).

    A rule is kept if at least ``min_precision`` of the held-out rows that it covers are
    poor. Without poor rows, or without rows at all, the list is empty."""
    cuts = labelled.agg(
        *[F.percentile_approx(f, [i / THRESHOLDS for i in range(THRESHOLDS + 1)], 2000).alias(f) for f in FEATURES]
    ).first()
    candidates = [
        Condition(feature, above, float(cut))
        for feature in FEATURES
        for cut in sorted(set(cuts[feature] or ()))
        for above in (True, False)
    ]
    rules: list[Rule] = []
    rest = labelled
    while candidates and len(rules) < max_rules:
        rule: Rule = ()
        growing = rest.where("grow")
        (poor, good), = _counts(growing, [F.lit(True)])
        while poor >= min_covered and good and len(rule) < max_conditions:
            found = _counts(growing.where(covers(rule)), [c.column() for c in candidates])
            gains = [_gain(p, g, poor, good) for p, g in found]
            best = max(range(len(gains)), key=gains.__getitem__)
            if gains[best] <= 0:
                break
            rule, (poor, good) = (*rule, candidates[best]), found[best]
        if not rule:
            break
        # Prune: the shortest prefix that is at least as precise on held-out rows.
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        judged = _counts(rest.where("NOT grow"), [covers(p) for p in prefixes])
        precision = [p / (p + g) if p + g >= min_covered else 0.0 for p, g in judged]
        chosen = max(range(len(prefixes)), key=lambda n: (round(precision[n], 3), -n))
        if precision[chosen] < min_precision:
            break
        rules.append(prefixes[chosen])
        rest = rest.where(~covers(prefixes[chosen]))
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """Number of the first rule that condemns a row, from 1; null if none does."""
    column = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        column = F.when(covers(rules[number - 1]), number).otherwise(column)
    return column


def filter_by_rules(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Statistics, base checks and the learned verdict of every row of ``docs``.

    ``labels`` has doc_id and quality (1 good, 0 poor; other values are ignored). Texts
    with fewer than ``min_words`` words, or more than ``max_repeated`` percent of them in
    repeated windows, fail the base checks; the list is learned on labelled documents
    that pass them. ``kept`` is false if the base checks fail or a rule applies; ``rule``
    numbers the rule. Rows that repeat an id are judged each by its own text."""
    statistics = materialize(text_statistics(docs))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    features = rule_features(statistics).withColumn("base_failed", failed)
    marks = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.min("quality").alias("good")
    )
    labelled = materialize(
        features.where("NOT base_failed")
        .join(marks, F.col("doc_id") == F.col("labelled_id"))
        .select(*FEATURES, "good", (F.expr("pmod(xxhash64(doc_id), 3)") > 0).alias("grow"))
    )
    rule = verdict(learn_rules(labelled))
    return features.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )
