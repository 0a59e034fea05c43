"""Quality rules whose cutoffs carry a guarantee on false rejections.

A rule rejects a document when a statistic of its text exceeds a cutoff.
Cutoffs are chosen per stratum (the document's language) on a holdout of
labelled documents so that, with confidence ``1 - DELTA`` over all strata
together, the rules reject at most a share ``ALPHA`` of a stratum's good
documents.

The cutoffs of all rules form one ladder, each step of which has a cutoff for every rule.
In every stratum its steps are tested from the most lenient to the strictest.  A
step is certified when the exact binomial probability of seeing as few false
rejections as the holdout shows, if the true share were ``ALPHA``, is at most
``DELTA / strata``, and every more lenient step is certified too.  Testing in a
fixed order needs no correction along the ladder; the division of ``DELTA``
(Bonferroni) covers the strata.  Among certified steps the one that best
separates bad from good labelled documents is used.  With five strata a
stratum needs about 460 good labels; one with fewer certifies nothing and keeps every
document that passes the base rules.  ``certified_cutoffs`` lists such strata too.

Null text counts as empty, which the base rules reject.  Languages that are
null or no code of two or three letters form the stratum ``other``.  Rows with
a null label are left out of the holdout; a key labelled twice counts twice.
Empty tables give an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.llm.scratch import materialise
from kinoflow.llm.text import text_or_empty, words
from kinoflow.sources.tables import read_table

ALPHA = 0.01
DELTA = 0.05

# Base rules: too short, or mostly repeated phrases.
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each rule's strictest cutoff and what every more lenient step adds.
LADDER = {"symbols_per_word": (0.02, 0.02), "mean_word_chars": (9.0, 0.5),
          "duplicate_lines_per_word": (0.004, 0.002), "repeated_word_share": (0.02, 0.01)}
STEPS = 50


def _with_repeated_words(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add the number of words inside any 3-word window that occurs at least twice.

    Each step is a column of its own, so that Spark evaluates it once a row."""
    hashes, placed, starts = "__hashes", "__placed", "__starts"
    last = F.size(tokens) - 2
    windows = F.transform(F.slice(tokens, 1, F.greatest(last, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get(F.col(tokens), i + 1), F.get(F.col(tokens), i + 2)))
    df = df.withColumn(hashes, windows)
    # equal windows become neighbours once sorted by hash, then by place
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    df = df.withColumn(placed, F.when(repeats, F.sort_array(F.transform(hashes, lambda h, i: F.struct(
        h.alias("hash"), i.alias("at"))))))
    same = lambda w, i: (w["hash"] == F.get(F.col(placed), i + 1)["hash"]) | (
        (i > 0) & (w["hash"] == F.get(F.col(placed), F.greatest(i - 1, F.lit(0)))["hash"]))
    df = df.withColumn(starts, F.sort_array(F.transform(F.filter(placed, same), lambda w: w["at"])))
    # a window adds up to three words, fewer when the next one starts inside it
    covered = F.aggregate(starts, F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")), lambda s, at: F.struct(
        at.alias("at"), (s["n"] + F.least(at - s["at"], F.lit(3))).alias("n")), lambda s: s["n"])
    return df.withColumn(out, F.coalesce(covered, F.lit(0)).cast("long")).drop(hashes, placed, starts)


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts named in ``STATISTICS`` and ``base_failed``."""
    content = text_or_empty(text)
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    tokens, rows = "__tokens", "__lines"
    counted = df.withColumn(tokens, words(text)).withColumn(rows, lines)
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.length(F.regexp_replace(content, "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(rows) - F.size(F.array_distinct(rows)),
    }
    for name, value in counts.items():
        counted = counted.withColumn(name, value.cast("long"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = _with_repeated_words(counted, tokens, "n_repeat_words")
    return counted.drop(tokens, rows).withColumn("base_failed", failed)


def rule_values() -> dict[str, Column]:
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols_per_word": per_word("n_symbols"), "mean_word_chars": per_word("word_chars"),
            "duplicate_lines_per_word": per_word("n_dup_lines"),
            "repeated_word_share": per_word("n_repeat_words")}


def stratum(lang: str = "lang") -> Column:
    """Language code, or ``other``: at most 26^2 + 26^3 + 1 strata."""
    return F.when(F.lower(lang).rlike("^[a-z]{2,3}$"), F.lower(lang)).otherwise(F.lit("other"))


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1: Stirling's series at x + 8."""
    y = x + 8
    series = ((y - 0.5) * F.ln(y) - y + 0.9189385332046727
              + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y))
    steps = F.lit(0.0)
    for i in range(8):
        steps = steps + F.ln(x + i)
    return series - steps


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for X binomial (n, p), summed from k downwards; 1 when k is
    at or above the mean, where no test of a small share can succeed."""
    log_top = (_log_gamma(n + 1.0) - _log_gamma(k + 1.0) - _log_gamma(n - k + 1.0)
               + k * F.ln(p) + (n - k) * F.ln(1 - p))
    # 12 standard deviations further down, terms no longer change the sum
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p) + 40)).cast("long")

    def add(state: Column, i: Column) -> Column:
        smaller = state["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return F.struct(smaller.alias("term"), (state["sum"] + state["term"]).alias("sum"))

    start = F.struct(F.exp(log_top).alias("term"), F.lit(0.0).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), terms), start, add, lambda s: s["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(total)


def certified_cutoffs(holdout: DataFrame, alpha: float = ALPHA, delta: float = DELTA,
                      ladder: dict[str, tuple[float, float]] | None = None, steps: int = STEPS) -> DataFrame:
    """One row per stratum: its good and bad labels, and a cutoff for every rule, null if no step is certified.

    ``holdout`` has ``stratum``, ``good`` (boolean) and a column per rule.
    Documents are counted per stratum and step; everything after that works on
    a table of at most strata x steps rows."""
    ladder = ladder or LADDER
    cutoff = lambda rule, step: F.lit(ladder[rule][0]) + step * F.lit(ladder[rule][1])
    # the strictest steps reject a document, up to the last one that any of its values exceeds
    rejecting = F.size(F.filter(F.sequence(F.lit(0), F.lit(steps - 1)), lambda step: reduce(
        or_, (F.col(rule) > cutoff(rule, step) for rule in ladder))))
    counted = (holdout.filter(F.col("good").isNotNull()).select("stratum", "good", rejecting.alias("rejecting"))
               .groupBy("stratum", "rejecting")
               .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    grouped = counted.groupBy("stratum").agg(F.collect_list(F.struct("rejecting", "good", "bad")).alias("counts"),
                                             F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
    rejected = lambda side: F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + F.when(
        c["rejecting"] > F.col("step"), c[side]).otherwise(0))
    # the strata are the rows of a bounded table, so one task may count them
    strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    tests = (grouped.withColumn("strata", strata)
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
             .withColumn("false", rejected("good")).withColumn("true", rejected("bad")))
    passed = binomial_tail(F.col("false"), F.col("n_good"), F.lit(alpha)) <= F.lit(delta) / F.col("strata")
    lenient_first = Window.partitionBy("stratum").orderBy(F.col("step").desc())
    gain = (F.col("true") / F.greatest("n_bad", F.lit(1)) - F.col("false") / F.greatest("n_good", F.lit(1)))
    certified = F.when(F.bool_and("passed").over(lenient_first), F.struct(gain.alias("gain"), "step"))
    best = tests.withColumn("passed", passed).withColumn("certified", certified).groupBy("stratum").agg(
        F.first("n_good").alias("n_good"), F.first("n_bad").alias("n_bad"), F.max("certified").alias("best"))
    return best.select("stratum", "n_good", "n_bad", *(cutoff(rule, F.col("best.step")).alias(rule) for rule in ladder))


def judge(df: DataFrame, labels: DataFrame, key: str = "doc_id", lang: str = "lang",
          quality: str = "quality", alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """Add ``kept`` to documents that carry the statistics.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad).  Documents that the
    base rules reject are neither kept nor part of the holdout."""
    values = rule_values()
    narrow = df.filter(~F.col("base_failed")).select(
        key, stratum(lang).alias("stratum"), *[v.alias(r) for r, v in values.items()])
    holdout = narrow.join(labels.select(key, (F.col(quality) == 1).alias("good")), key)
    cutoffs = certified_cutoffs(holdout, alpha, delta).select(
        F.col("stratum").alias("__stratum"), *[F.col(r).alias(f"__{r}") for r in values])
    # a row per language code, so the table is small whatever the corpus
    judged = df.withColumn("__lang", stratum(lang)).join(
        F.broadcast(cutoffs), F.col("__lang") == F.col("__stratum"), "left")
    rejected = F.lit(False)
    for rule, value in values.items():
        rejected = rejected | F.coalesce(value > F.col(f"__{rule}"), F.lit(False))
    return (judged.withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("__lang", "__stratum", *[f"__{r}" for r in values]))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = with_statistics(read_table(spark, folder, "documents").select("doc_id", "lang", "text"))
    # texts are read once; thresholds and verdicts both start from the counts
    counts = materialise(docs.select("doc_id", "lang", *STATISTICS, "base_failed"), "text-statistics")
    labels = read_table(spark, folder, "labels")
    return judge(counts, labels).select("doc_id", *STATISTICS, "base_failed", "kept", "lang")
