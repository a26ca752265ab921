"""Sample a weighted data mixture by allocating token budgets over a hierarchy such as domain, language, source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.llm.joins import unpack_row_struct
from sensorweave.llm.words import WORD_PATTERN
from sensorweave.operators.skew import join_summary
from sensorweave.workspace import materialize

# Weights are scaled to millionths so that budgets use integer arithmetic and sum exactly.
WEIGHT_UNITS = 1_000_000
DRAW_RANGE = 1 << 62


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column that names its nodes, and their weights relative to their siblings.

    Weights are keyed by node name or by full path from the root; a path takes precedence.
    Unlisted nodes, including the null node, get the ``default`` weight. A weight of zero excludes a node.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"a weight of {self.column} is negative")

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the node at ``path``, scaled by ``WEIGHT_UNITS``."""
        cases = []
        for node in sorted(self.weights, key=lambda node: isinstance(node, str)):
            matches = (
                F.element_at(path, -1) == node
                if isinstance(node, str)
                else path == F.lit(list(node))
            )
            cases.append(F.when(matches, round(self.weights[node] * WEIGHT_UNITS)))
        return F.coalesce(*cases, F.lit(round(self.default * WEIGHT_UNITS))).cast(
            "long"
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: sample ``total_tokens`` (if unset, ``share`` times the corpus) in up to ``max_epochs``."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, *, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, adding ``draw``, ``n_tokens`` and ``leaf_budget``.

    In each epoch, a leaf's documents are ordered by ``draw``, a hash of the seed, the epoch, ``doc_id`` and
    ``text``. The sample is the shortest prefix of whole documents, across epochs, that reaches the leaf's budget.
    Only the cutoff draw is computed, so the texts are never sorted. ``tokens`` gives a document's token count
    and defaults to its word count.

    Null level values form regular nodes. Documents with no tokens, such as null and empty texts, are never
    sampled. Duplicate rows all count towards the budget and are included or excluded together. Other columns pass
    through unless an added column has the same name. Empty input gives empty output.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    keyed_docs = docs.select(
        F.array(*(F.col(level.column).cast("string") for level in config.levels)).alias(
            "path"
        ),
        F.xxhash64("doc_id", "text").alias("identity"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize(keyed_docs.drop("row"), "document-sizes")
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    budgets = materialize(
        compute_leaf_budgets(materialize(leaves, "leaves"), config).where("budget > 0"),
        "leaf-budgets",
    )
    leaf_epochs = budgets.withColumn(
        "last_epoch", F.expr("int((budget - 1) div tokens)")
    )
    plan = materialize(
        leaf_epochs.join(
            _find_cutoff_draws(doc_sizes, leaf_epochs, config.seed), "path"
        ),
        "mixing-plan",
    )

    in_last_epoch = _random_draw(config.seed, "last_epoch") <= F.col("last_draw")
    n_repeats = F.when(
        F.col("n_tokens") > 0, F.col("last_epoch") + in_last_epoch.cast("int")
    )
    sampled = join_summary(keyed_docs, plan, ["path"], "documents").select(
        "*",
        F.posexplode(F.array_repeat(F.lit(True), n_repeats)).alias("epoch", "taken"),
    )
    return unpack_row_struct(
        sampled,
        epoch=F.col("epoch"),
        draw=_random_draw(config.seed, "epoch"),
        n_tokens=F.col("n_tokens"),
        leaf_budget=F.col("budget"),
    )


def compute_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` and available ``tokens``.

    Token supply is aggregated bottom-up, then budgets are allocated top-down. A node's shortfall is therefore
    redistributed to its siblings first, and to other branches only once the siblings are exhausted.
    Budgets sum to the configured total, capped at what the corpus can supply.
    """
    nodes = leaves.select(
        "path", "tokens", (F.col("tokens") * config.max_epochs).alias("supply")
    )
    nodes_by_level = []
    for depth, level in reversed(list(enumerate(config.levels))):
        level_nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight_of(F.col("path")),
            }
        )
        nodes_by_level.append(level_nodes.where("weight > 0"))
        nodes = level_nodes.groupBy(F.col("parent").alias("path")).agg(
            F.expr("sum(tokens) AS tokens"),
            F.expr("sum(if(weight > 0, supply, 0)) AS supply"),
        )
    target = (
        F.floor(F.col("tokens") * config.share)
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )
    budgets = nodes.select("path", F.least(target, F.col("supply")).alias("budget"))
    for level_nodes in reversed(nodes_by_level):
        budgets = _allocate_budget(
            level_nodes.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna({"budget": 0})


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``available`` budget among its children by weight, capped at each child's supply.

    Sorting by supply per unit of weight puts the capped children first, so a single pass finds them all.
    """
    by_parent = Window.partitionBy("parent")
    cumulative = by_parent.orderBy(F.expr("supply / weight"), "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    tokens_left = (
        F.col("available") - F.sum("supply").over(cumulative) + F.col("supply")
    )
    weight_left = (
        F.sum("weight").over(by_parent)
        - F.sum("weight").over(cumulative)
        + F.col("weight")
    )
    is_capped = F.col("supply").cast("decimal(19)") * weight_left <= tokens_left.cast(
        "decimal(19)"
    ) * F.col("weight")
    uncapped_weight = F.expr("sum(if(is_short, 0, weight))")
    allocation_columns = {
        "rest": (
            F.col("available") - F.expr("sum(if(is_short, supply, 0))").over(by_parent)
        ).cast("decimal(19)"),
        "upto": uncapped_weight.over(cumulative),
        "whole": uncapped_weight.over(by_parent),
    }
    budget_expr = "if(is_short, supply, (rest * upto) div whole - (rest * (upto - weight)) div whole) AS budget"
    return (
        children.withColumn("is_short", is_capped)
        .withColumns(allocation_columns)
        .selectExpr("path", budget_expr)
    )


def _random_draw(seed: int, epoch_col: str) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), epoch_col, "identity"), F.lit(DRAW_RANGE)
    )


def _find_cutoff_draws(
    doc_sizes: DataFrame, leaf_epochs: DataFrame, seed: int
) -> DataFrame:
    """Find ``last_draw``, the highest draw sampled in each leaf's final epoch.

    A leaf's n documents are bucketed into √n draw ranges. Per-range token totals identify the range where the
    budget runs out, and only that range is sorted, so no task sorts more than about √n rows of a leaf.
    """
    draws = (
        join_summary(doc_sizes, leaf_epochs, ["path"], "documents")
        .withColumns(
            {
                "draw": _random_draw(seed, "last_epoch"),
                "wanted": F.expr("budget - last_epoch * tokens"),
            }
        )
        .withColumn(
            "range", F.expr(f"draw div ({DRAW_RANGE} div ceil(sqrt(documents)))")
        )
    )
    cutoff_ranges = _find_budget_cutoff(draws, "range")
    cutoff_draws = _find_budget_cutoff(
        draws.drop("wanted").join(cutoff_ranges, ["path", "range"]), "draw"
    )
    return cutoff_draws.selectExpr("path", "draw AS last_draw")


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """For each leaf, find the ``order_col`` value at which the running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy("path", "wanted", order_col).agg(F.sum("n_tokens").alias("own"))
    prior_tokens = F.sum("own").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("own")
    return (
        totals.withColumn("wanted", F.col("wanted") - prior_tokens)
        .where("wanted BETWEEN 1 AND own")
        .drop("own")
    )
