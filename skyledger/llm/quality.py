"""Quality filters with cutoffs calibrated to bound the false rejection rate in every stratum.

This follows "Learn then Test" (Angelopoulos et al., 2021). A third of the labelled documents is
used to fit candidate sets of cutoffs, from lenient to strict. The rest form a holdout, on which
each stratum tests the sets in that order with exact binomial bounds and selects the last to pass.
Fixed-sequence testing needs no multiple-testing correction; a Bonferroni correction is applied
across strata. Only native Spark expressions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.text_statistics import text_statistics
from skyledger.operators.joins import broadcast_if_small, join_null_safe
from skyledger.workspace import materialise

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Each signal ranges from 0 to 1. A document fails a rule when its signal exceeds the cutoff.
QUALITY_SIGNALS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}
# For each strictness level, the number of bad documents a cutoff must reject per good one rejected.
LOSS_WEIGHTS = (64, 16, 4)
_GRID_SIZE = 500


@dataclass(frozen=True)
class QualityRules:
    """Calibrated rules. `cutoffs[level - 1]` holds the cutoffs for a level; level 0 has none.

    For each value of the `stratum` column with enough labels, `strata` holds its certified `level`
    and its count of good `holdout` documents. All other values are pooled and use `pooled_level`.
    """

    stratum: str
    cutoffs: list[dict[str, float]]
    strata: DataFrame
    pooled_level: int


def _add_text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Add statistics via a generator, so the optimiser cannot inline the costly counts into filters."""
    stats = F.inline(F.array(text_statistics(F.col("text").cast("string"))))
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return docs.select(*passthrough_cols, stats).withColumn(
        "base_failed", too_short | too_repetitive
    )


def _first_failed_rule(cutoffs: dict[str, float]) -> Column:
    failures = [
        F.when(F.expr(QUALITY_SIGNALS[rule]) > cutoff, rule)
        for rule, cutoff in cutoffs.items()
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _propose_cutoffs(examples: DataFrame) -> list[dict[str, float]]:
    """Grid-search each level and rule for the highest positive gain, taking the median of tied cutoffs."""
    bins = F.array(
        *(F.ceil(F.expr(signal) * _GRID_SIZE) for signal in QUALITY_SIGNALS.values())
    )
    counts = (
        examples.select("good", F.posexplode(bins).alias("rule", "cell"))
        .groupBy("rule", "cell", "good")
        .count()
    )
    bin_gain = F.when(F.col("good"), -F.col("weight")).otherwise(1) * F.col("count")
    best_df = (
        counts.filter(F.col("cell") > 0)
        .withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.col("cell") - 1)))
        .withColumn("weight", F.explode(F.lit(list(LOSS_WEIGHTS))))
        .groupBy("weight", "rule", "cutoff")
        .agg(F.sum(bin_gain).alias("gain"))
        .withColumn("most", F.max("gain").over(Window.partitionBy("weight", "rule")))
        .filter((F.col("gain") == F.col("most")) & (F.col("gain") > 0))
        .groupBy("weight", "rule")
        .agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cutoff)").alias(
                "cutoff"
            )
        )
    )
    best_rows = sorted(best_df.collect())
    rule_names = list(QUALITY_SIGNALS)
    return [
        {
            rule_names[row.rule]: row.cutoff / _GRID_SIZE
            for row in best_rows
            if row.weight == weight
        }
        for weight in LOSS_WEIGHTS
    ]


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most `failures` in `trials`, summed in log space."""

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc.term + F.log((trials - count + 1) / count * (rate / (1 - rate)))
        log_total = F.greatest(acc.total, log_term) + F.log1p(
            F.exp(-F.abs(acc.total - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * math.log1p(-rate)
    counts = F.filter(F.sequence(F.lit(0), failures), lambda count: count > 0)
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return F.aggregate(counts, initial, add_term, lambda acc: F.exp(acc.total))


def _certified_level(risk: float, alpha: float) -> Column:
    """Return the highest level up to which every test rules out a false rejection rate over `risk`."""
    level = F.lit(len(LOSS_WEIGHTS))
    for lower_level in reversed(range(len(LOSS_WEIGHTS))):
        p_value = binomial_tail(F.col(f"lost_{lower_level}"), F.col("holdout"), risk)
        level = F.when(p_value <= alpha, level).otherwise(lower_level)
    return level


def calibrate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    risk: float = 0.05,
    confidence: float = 0.9,
) -> QualityRules:
    """Calibrate cutoffs from all `labels` (`doc_id`, and `quality` of 1 for good or 0 for bad).

    With probability `confidence`, in all strata simultaneously, the cutoffs reject at most a
    fraction `risk` of the good documents that pass the base rules. Null is treated as its own
    stratum. Strata with too few labels to certify are pooled, and the guarantee holds for the pool.
    If the pool is also too small, or there are no labels, only the base rules apply. Null labels are
    ignored, duplicate rows count once, and a document with conflicting labels counts as good.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = materialise(doc_labels.agg((F.max("quality") == 1).alias("good")))
    texts = docs.select("doc_id", "text", F.col(stratum).alias("stratum"))
    labelled_df = _add_text_statistics(
        texts.join(broadcast_if_small(doc_labels), "doc_id"),
        "doc_id",
        "stratum",
        "good",
    )
    examples = materialise(labelled_df.filter(~F.col("base_failed")).distinct())
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    cutoffs = _propose_cutoffs(examples.filter(is_train))

    rejection_counts = [
        F.count(_first_failed_rule(rules)).alias(f"lost_{n}")
        for n, rules in enumerate(cutoffs)
    ]
    holdout = examples.filter(~is_train & F.col("good")).groupBy("stratum")
    counts = materialise(holdout.agg(F.count("*").alias("holdout"), *rejection_counts))
    # Pooling never adds a test, because the pool is empty unless it replaces a stratum.
    alpha = (1 - confidence) / max(counts.count(), 1)
    has_enough_labels = F.col("holdout") >= math.log(alpha) / math.log1p(-risk)
    level = _certified_level(risk, alpha).alias("level")
    pooled_df = counts.filter(~has_enough_labels).agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    strata = counts.filter(has_enough_labels).select("stratum", level, "holdout")
    return QualityRules(stratum, cutoffs, strata, pooled_df.select(level).first().level)


def _apply_rules(
    docs: DataFrame, rules: QualityRules, passthrough_col: Column
) -> DataFrame:
    stats_df = _add_text_statistics(
        docs, passthrough_col, F.col(rules.stratum).alias("stratum")
    )
    levels_df = broadcast_if_small(rules.strata.select("stratum", "level"))
    failures_by_level = F.array(
        *(_first_failed_rule(cutoffs) for cutoffs in [{}, *rules.cutoffs])
    )
    failed_rule = F.get(
        failures_by_level, F.coalesce("level", F.lit(rules.pooled_level))
    )
    return (
        join_null_safe(stats_df, levels_df, ["stratum"], "left")
        .withColumn("kept", ~F.col("base_failed") & failed_rule.isNull())
        .withColumn(
            "failed_rule", F.when(F.col("base_failed"), "base").otherwise(failed_rule)
        )
        .drop("stratum", "level")
    )


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and `failed_rule` for each row of `docs`.

    The base rules reject texts with fewer than `MIN_WORDS` words, including null and empty texts,
    or with more than `MAX_REPEAT_PERCENT` percent repeated words. A signal equal to its cutoff
    passes. Duplicate rows and rows with a null id are evaluated like any other.
    """
    return _apply_rules(docs, rules, F.col("doc_id"))


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns."""
    return (
        _apply_rules(docs, rules, F.struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )
