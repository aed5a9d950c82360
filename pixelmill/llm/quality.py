"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when a share, such as symbols per character, exceeds a cutoff. Labelled
documents decide the cutoffs: within each language, an exact binomial bound must show that the
rule rejects no more than a stated share of good documents. Cutoffs are tested from the mildest to
the strictest and the first failure ends the test, so the number of cutoffs needs no correction;
the number of rules and languages does, and the allowed error is divided by it.

Everything is DataFrame functions; texts are read once and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_path
from ..sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Good documents that a rule may reject in a language, and the chance that any bound is wrong.
MAX_FALSE_REJECTION = 0.01
ERROR = 0.05

# The counts whose ratio each rule limits, and the cutoffs to test from the mildest to the strictest.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)


def _removed(text: str, pattern: str) -> Column:
    """How many characters of a text match a pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty.

    ``n_repeat_words`` counts the words in runs of three words that stand in the text at least
    twice. Runs are hashed to 64 bits, and sorting the hashes with their places brings equal runs
    together.
    """
    no_runs = F.array().cast("array<bigint>")
    no_places = F.array().cast("array<struct<run:bigint,at:int>>")
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def run(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", i + k) for k in range(3)])

    def repeats(place: Column, i: Column) -> Column:
        return F.coalesce(place["run"] == F.get("ordered", i - 1)["run"], F.lit(False)) | F.coalesce(
            place["run"] == F.get("ordered", i + 1)["run"], F.lit(False))

    def places(ahead: int) -> Column:
        return F.transform("found", lambda x: x["at"] + ahead)

    return (
        docs.withColumn("body", F.coalesce(F.col(text), F.lit("")))
        .withColumn("words", F.array_remove(F.split("body", WHITE_SPACE), ""))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", _removed("body", SYMBOLS).cast("long"))
        .withColumn("n_capitals", _removed("body", r"\p{Lu}+").cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines")))
        .withColumn("runs", F.when(F.col("n_words") > 3, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3), run)).otherwise(no_runs))
        .withColumn("ordered", F.when(
            F.size(F.array_distinct("runs")) < F.size("runs"),
            F.sort_array(F.transform("runs", lambda x, i: F.struct(
                x.alias("run"), i.alias("at"))))).otherwise(no_places))
        .withColumn("found", F.filter("ordered", repeats))
        .withColumn("n_repeat_words", F.size(F.array_distinct(
            F.concat(places(0), places(1), places(2)))).cast("long"))
        .drop("body", "words", "lines", "runs", "ordered", "found"))


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(whole, F.lit(1))


def rejection_is_rare(rejected: Column, good: Column, share: float, error: float) -> Column:
    """Whether ``rejected`` of ``good`` documents proves a true rejection rate below ``share``:
    the exact binomial chance of so few rejections at that rate must not exceed ``error``.

    The chances of 0 to ``rejected`` rejections are added up as logarithms.
    """
    odds = F.lit(share / (1 - share))
    first = good * F.log1p(F.lit(-share))
    more = F.aggregate(
        F.sequence(F.lit(1).cast("long"), rejected),
        F.struct(first.alias("last"), first.alias("total")),
        lambda so_far, i: F.struct(
            (so_far["last"] + F.log((good - i + 1) / i * odds)).alias("last"),
            (so_far["total"] + F.log1p(F.exp(
                so_far["last"] + F.log((good - i + 1) / i * odds) - so_far["total"]))
             ).alias("total")))["total"]
    # At the allowed share itself or above it nothing can be proven, so nothing is added up.
    return F.when(rejected >= good * share, False).when(
        rejected == 0, first <= math.log(error)).otherwise(more <= math.log(error))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: Column,
                   max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR
                   ) -> DataFrame:
    """One row per stratum: the cutoff of each rule, null where no cutoff could be proven.

    Among the proven cutoffs of a rule, the one that best separates bad from good labelled
    documents is taken, the mildest of equals. A document labelled twice counts by its worst label.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    counts = [F.count(F.when((F.col("quality") == q) & (_share(name) > cutoff), 1)).alias(
        f"{name}_{q}_{i}") for name in RULES for i, cutoff in enumerate(CUTOFFS) for q in (0, 1)]
    table = measured.join(known, "doc_id").groupBy(stratum.alias("stratum")).agg(
        F.count(F.when(F.col("quality") == 1, 1)).alias("good"),
        F.count(F.when(F.col("quality") == 0, 1)).alias("bad"), *counts)
    trials = table.select("stratum", "good", "bad", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(i).alias("step"), F.lit(cutoff).alias("cutoff"),
                 F.col(f"{name}_0_{i}").alias("bad_hit"), F.col(f"{name}_1_{i}").alias("good_hit"))
        for name in RULES for i, cutoff in enumerate(CUTOFFS)])).alias("trial"))
    tests = max(1, measured.select(stratum).distinct().count()) * len(RULES)
    proven = trials.select("stratum", "good", "bad", "trial.*").withColumn(
        "proven", rejection_is_rare(F.col("good_hit"), F.col("good"), max_false_rejection,
                                    error / tests))
    gain = (F.col("bad_hit") / F.greatest("bad", F.lit(1))
            - F.col("good_hit") / F.greatest("good", F.lit(1)))
    first_failure = proven.groupBy("stratum", "rule").agg(
        F.min(F.when(~F.col("proven"), F.col("step"))).alias("failed"))
    return (proven.join(first_failure, ["stratum", "rule"])
            .filter((F.col("step") < F.coalesce("failed", F.lit(len(CUTOFFS)))) & (gain > 0))
            .groupBy("stratum")
            .pivot("rule", list(RULES))
            .agg(F.max_by("cutoff", F.struct(F.round(gain, 3), -F.col("step")))))


def _with_verdicts(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that have their measures; see ``judge_documents``."""
    stratum = F.coalesce("lang", F.lit(""))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # The rules only decide about texts that pass the base checks, so only those are labelled cases.
    cutoffs = choose_cutoffs(measured.filter(~base_failed), labels, stratum)
    broken = [F.coalesce(_share(name) > F.col(name), F.lit(False)) for name in RULES]
    rejected = broken[0]
    for rule in broken[1:]:
        rejected = rejected | rule
    # One row per language, so the measured rows stay where they are.
    return measured.join(F.broadcast(cutoffs), stratum == F.col("stratum"), "left").withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~rejected})


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every document, and whether it is kept.

    ``base_failed`` marks texts with fewer than 50 words or with more than half of their words in
    repeated runs. Other texts are kept unless a rule of their language rejects them. Null and
    empty texts fail. Documents without a language form a stratum of their own. Where there are
    too few labels to prove a cutoff, the rule rejects nothing. Repeated rows are judged alike,
    and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    # Measured once: the cutoffs and the verdicts both read these narrow rows.
    measured = text_measures(docs.select("doc_id", "lang", "text")).drop("text").checkpoint()
    return _with_verdicts(measured, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def without_poor_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that ``judge_documents`` keeps. Each row is judged by itself, so its id may be null
    or shared with other rows."""
    path = scratch_path(docs.sparkSession, "measured")
    text_measures(docs.select(F.struct(*docs.columns).alias("whole"), "doc_id", "lang", "text")).drop(
        "text").write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return _with_verdicts(measured, labels).filter("kept").select("whole.*")


def judge_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the ``documents`` table by cutoffs from the ``labels`` table."""
    return judge_documents(spark.read.parquet(table_path(root, "documents")),
                           spark.read.parquet(table_path(root, "labels")))
