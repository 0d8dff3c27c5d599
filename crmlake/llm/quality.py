"""Quality filtering by a learned, readable list of rules, in Spark expressions only.

``text_statistics`` measures each text. ``learn_rules`` reads labelled statistics and finds
an ordered list of rules such as ``symbol_share > 0.2 AND mean_word > 6.1``, each a
conjunction of thresholds that marks bad texts; ``verdict`` turns the list into one
conditional expression that any later job can apply.

Learning is sequential covering. A rule grows by the threshold with the best information
gain, is cut back to the part that holds up on labelled rows it was not grown on, and
removes what it covers before the next rule is grown. Thresholds are looked for among the
rows that the growing rule still covers, so a rare kind of bad text is found as well. All a
step needs from the data are quantiles and the numbers of rows above them, which two
aggregations give, so any number of labels can be used.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.storage import table
from crmlake.session import stored

SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
#: Statistics that rules may test.
FEATURES = ["mean_word", "symbol_share", "upper_share", "mark_share", "dup_line_share", "repeat_share", "new_word_share"]
BINS = 32


class Test(NamedTuple):
    """``feature > cut`` if ``above``, else ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > self.cut if self.above else value <= self.cut


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of each whole text.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words
    that lie in a three-word window which the text holds at least twice. A null, empty or
    blank text has no words, and all its figures are 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim("body", F.lit(SPACE))
    rows = docs.select("doc_id", body.alias("body"))
    rows = rows.select(
        "doc_id",
        "body",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("words"),
        F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"),
    )
    window = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")),
    )
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("body", F.lit("[A-Z]")).alias("n_upper"),
        F.regexp_count("body", F.lit("[!?]")).alias("n_marks"),
        F.size(F.array_distinct("words")).alias("n_new"),
        F.when(F.size("words") > 3, F.sort_array(window)).alias("windows"),
    )
    # Equal windows are neighbours now; keep where they start, in text order.
    twins = F.filter(
        "windows",
        lambda w, i: (w["hash"] == F.get("windows", i + 1)["hash"]) | (w["hash"] == F.get("windows", F.greatest(i - 1, F.lit(0)))["hash"]) & (i > 0),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(twins, lambda w: w["at"]))).drop("windows")
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1), at + 3) - at)),
        F.lit(0),
        lambda total, n: total + n,
    )
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("mean_word"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_marks", "word_chars").alias("mark_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_new", "n_words").alias("new_word_share"),
    )


def learn_rules(labelled: DataFrame, min_precision: float = 0.9, min_share: float = 0.005, max_tests: int = 4) -> list[list[Test]]:
    """Rules for bad rows from ``labelled``: ``doc_id``, the ``FEATURES`` and ``bad`` (boolean).

    A rule enters the list if, on the third of the rows held back from growing it, at least
    ``min_precision`` of what it marks is bad and that is ``min_share`` of all bad rows. If the
    best one fails, rules that begin with the next best thresholds are tried; the list ends
    when none passes. A rule has ``max_tests`` thresholds at most, so that it stays readable. Rows whose ``bad`` is null are ignored, rows with equal statistics are
    never told apart, and repeated rows count each. Without bad rows, or without any, the list
    is empty.
    """
    held = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")
    rows = stored(labelled.where("bad is not null").select(*FEATURES, "bad", held), "quality-labels")
    least = max(1, min_share * rows.where("bad and held").count())
    rules: list[list[Test]] = []
    while True:
        for candidate in _tests(rows, []):
            rule, (bad, good) = _grown(rows, candidate, least, max_tests)
            if bad >= least and bad >= min_precision * (bad + good):
                rules.append(rule)
                rows = rows.where(~_all(rule))
                break
        else:
            return rules


def _grown(rows: DataFrame, first: tuple[Test, tuple[int, int]], least: float, max_tests: int) -> tuple[list[Test], tuple[int, int]]:
    """The best rule of up to ``max_tests`` that begins with a test, and what it covers of the held-back rows (bad, good).

    A rule that covers fewer than ``least`` bad rows does not get more by growing.
    """
    rule, best, quality, covered, found = [], 0, -1.0, (0, 0), [first]
    while found:
        test, (bad, good) = found[0]
        rule.append(test)
        if bad + good and (bad - good) / (bad + good) > quality:
            best, quality, covered = len(rule), (bad - good) / (bad + good), (bad, good)
        found = _tests(rows, rule) if good and bad >= least and len(rule) < max_tests else []
    return rule[:best], covered


def _all(rule: list[Test]) -> Column:
    holds = F.lit(True)
    for test in rule:
        holds = holds & test.holds()
    return holds


def _tests(rows: DataFrame, rule: list[Test]) -> list[tuple[Test, tuple[int, int]]]:
    """Tests that add to ``rule``, the best for each side of each feature, best first.

    With each comes what it and the rule cover of the held-back rows (bad, good).
    """
    rows = rows.where(_all(rule))
    # Quantiles of the bad and of the good rows, so that few bad ones among many good ones count.
    at = [i / BINS for i in range(BINS + 1)]
    quantiles = rows.where("not held").groupBy("bad").agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in FEATURES]).collect()
    if len(quantiles) < 2:
        return []
    cuts = {f: sorted({cut for side in quantiles for cut in side[f] or []}) for f in FEATURES}
    above_cuts = [F.expr(f"array({', '.join(f'count_if({f} > {cut!r}D)' for cut in cuts[f])})").alias(f) for f in FEATURES]
    counts = {(r.bad, r.held): r for r in rows.groupBy("bad", "held").agg(F.count("*").alias("n"), *above_cuts).collect()}

    def covers(feature: str, at: int, above: bool, held: bool) -> tuple[int, int]:
        """Bad and good rows on one side of a cut."""
        sides = [counts.get((bad, held)) for bad in (True, False)]
        return tuple((r[feature][at] if above else r.n - r[feature][at]) if r else 0 for r in sides)

    bad, good = (counts[side, False].n for side in (True, False))
    before, tests = math.log2(bad / (bad + good)), []
    for feature in FEATURES:
        for above in (True, False):
            best, most = None, 1e-6 * bad
            for at, cut in enumerate(cuts[feature]):
                p, q = covers(feature, at, above, False)
                if p and p + q < bad + good and (gain := p * (math.log2(p / (p + q)) - before)) > most:
                    best, most = (Test(feature, above, cut), covers(feature, at, above, True)), gain
            if best:
                tests.append((most, best))
    return [best for _, best in sorted(tests, key=lambda found: -found[0])]


def verdict(rules: list[list[Test]]) -> Column:
    """True for texts to keep: those that no rule of the list marks."""
    if not rules:
        return F.lit(True)
    listed = F.when(_all(rules[0]), False)
    for rule in rules[1:]:
        listed = listed.when(_all(rule), False)
    return listed.otherwise(True)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from all its labels.

    Texts of fewer than 50 words, or mostly made of repeated three-word windows, fail
    whatever the rules say.
    """
    stats = stored(text_statistics(table(spark, folder, "documents")), "text-statistics")
    labels = table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(stats.join(labels, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )
