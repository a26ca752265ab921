"""Quality filters with cutoffs calibrated on labelled documents to bound the false rejection rate.

All rules tighten together over a sequence of strictness levels that is fixed before any label is seen. In each
stratum, the levels are tested in order against a holdout of documents labelled good, using an exact binomial bound
on the false rejection rate and stopping at the first failure. Fixed-sequence testing needs no multiple-testing
correction across levels; the error probability is split equally across strata (Bonferroni).
This is the Learn then Test procedure of Angelopoulos et al., 2021.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.llm.batches import map_column, map_rows
from sensorweave.llm.binomial import at_most, clopper_pearson_upper_bound
from sensorweave.llm.joins import document_key, exclude_by_key
from sensorweave.llm.quality_signals import SIGNAL_FIELDS, count_signals
from sensorweave.operators.skew import join_summary
from sensorweave.workspace import materialize

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the ratio of two signals crosses a cutoff between ``lenient`` and ``strict``."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        """Linearly interpolate the cutoff for a strictness from 0 (lenient) to 1 (strict)."""
        return self.lenient * (1 - strictness) + self.strict * strictness

    def rejects(self, strictness: Column) -> Column:
        """Return whether the ratio violates the cutoff. A ratio equal to the cutoff passes."""
        ratio = F.try_divide(self.numerator, self.denominator)
        cutoff = self.cutoff(strictness)
        return ratio > cutoff if self.strict < self.lenient else ratio < cutoff


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.1),
    Rule("long_words", "word_chars", "n_words", lenient=19.0, strict=10.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.2, strict=3.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.85, strict=0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.32),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.85, strict=0.4),
)


@dataclass(frozen=True)
class RiskPolicy:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The guarantee covers good documents that pass the base rule, and assumes that labels were randomly sampled
    and not used to choose the ``rules``. ``stratum`` names the column to stratify by.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: Sequence[Rule] = RULES
    levels: int = 10

    def strictness(self, level: Column) -> Column:
        """Map a level to a strictness from 0 (level 1) to 1 (top level), or null at level 0, where no rule applies."""
        return F.when(level > 0, (level - 1) / max(1, self.levels - 1))

    def failed_rules(self, level: Column) -> Column:
        """Return the names of the rules that reject a document at the given level."""
        strictness = self.strictness(level)
        return F.array_compact(
            F.array(
                *(F.when(rule.rejects(strictness), rule.name) for rule in self.rules)
            )
        )


def compute_signals(docs: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Compute each row's ``key``, ``stratum``, quality signals and ``base_failed`` flag.

    The stratum is wrapped in an array to make it a null-safe join key.
    """
    stratum = F.array(F.col(policy.stratum).cast("string")).alias("stratum")
    texts = docs.select(document_key(policy.stratum), stratum, "text")
    return map_column(texts, "text", count_signals, SIGNAL_FIELDS).withColumn(
        "base_failed", F.expr(BASE_FAILED)
    )


def calibrate(
    signals: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Find each stratum's highest ``level`` that satisfies the policy, its ``risk_bound`` and per-rule ``cutoffs``.

    ``labels`` has ``doc_id`` and ``quality`` columns. A document is good if all its non-null labels are 1.
    A stratum with too few good documents to pass any test gets level 0, which rejects nothing.
    """
    good_docs = (
        labels.groupBy("doc_id").agg(F.expr("min(quality) = 1 AS good")).where("good")
    )
    holdout = signals.where("NOT base_failed").join(
        good_docs, F.expr("key.doc_id = doc_id"), "left_semi"
    )
    n_rejected = [
        F.count_if(F.size(policy.failed_rules(F.lit(level + 1))) > 0)
        for level in range(policy.levels)
    ]
    outcomes = holdout.groupBy("stratum").agg(
        F.count("*").alias("n_good"), F.array(*n_rejected).alias("rejected")
    )
    outcomes = materialize(outcomes, "holdout-outcomes")
    risk = policy.max_false_rejection
    error = (1 - policy.confidence) / max(1, outcomes.count())

    def select_levels(strata: Iterator[dict]) -> Iterator[dict]:
        for stratum in strata:
            level, risk_bound = highest_safe_level(
                stratum["rejected"], stratum["n_good"], risk, error
            )
            yield stratum | {"level": level, "risk_bound": risk_bound}

    calibrated = map_rows(
        outcomes,
        select_levels,
        "stratum array<string>, n_good long, level int, risk_bound double",
    )
    strictness = policy.strictness(F.col("level"))
    return (
        signals.groupBy("stratum")
        .agg(F.count("*").alias("n_documents"))
        .join(calibrated, "stratum", "left")
        .fillna(0)
        .withColumn(
            "cutoffs",
            F.struct(
                *(rule.cutoff(strictness).alias(rule.name) for rule in policy.rules)
            ),
        )
    )


def highest_safe_level(
    rejection_counts: Sequence[int], n_good: int, risk: float, error: float
) -> tuple[int, float]:
    """Return the last level before the first failed binomial test, and its upper bound on the false rejection rate.

    ``rejection_counts`` gives, for each level, how many of the ``n_good`` good documents it rejects.
    """
    passed = list(
        takewhile(lambda count: at_most(count, n_good, risk) <= error, rejection_counts)
    )
    return len(passed), (
        clopper_pearson_upper_bound(passed[-1], n_good, error) if passed else 0.0
    )


def assess_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return each row's ``compute_signals`` columns plus ``level``, ``risk_bound``, ``failed_rules`` and ``kept``.

    Null and empty texts have no words and so fail the base rule. A null stratum is calibrated like any other,
    and rows with a null id are unlabelled. Duplicate rows each get a result. Other columns are ignored.
    Without labels only the base rule applies. Empty input gives empty output.
    """
    signals = materialize(compute_signals(docs, policy), "quality-signals")
    strata = materialize(calibrate(signals, labels, policy), "quality-cutoffs")
    return (
        join_summary(signals, strata, ["stratum"], "n_documents")
        .select("key.doc_id", *signals.columns, "level", "risk_bound")
        .withColumn("failed_rules", policy.failed_rules(F.col("level")))
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    rejected_keys = (
        assess_quality(docs, labels, policy).where("NOT kept").select("key").distinct()
    )
    return exclude_by_key(
        docs, document_key(policy.stratum), materialize(rejected_keys, "rejected")
    )
