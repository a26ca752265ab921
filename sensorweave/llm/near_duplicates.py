"""Cluster near-duplicate documents with MinHash LSH, at a cost that is linear in cluster size.

Exact duplicates are collapsed first. Each remaining text is hashed into one bucket per signature band. A bucket's
pivot is its member with the smallest id, and the other members of all buckets with that pivot form a candidate group.
Documents that share many buckets are therefore shuffled together only once.

Comparisons run in cells of bounded size. The first pass splits each group into blocks and compares documents within
each block and against the pivot. This resolves all small groups and connects a large near-duplicate cluster in linear
time. The second pass compares the pairs of a large group that are still in different components, so no candidate
is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.llm.batches import map_column, map_rows
from sensorweave.llm.joins import digest, split_by_bloom_filter, exclude_by_key
from sensorweave.llm.minhash import JaccardSimilarity
from sensorweave.operators.components import component_roots
from sensorweave.operators.skew import join_summary, salted_join
from sensorweave.workspace import materialize

# Approximate size limit for a block (one side of a cell), in shingles or documents, whichever is reached first.
BLOCK_SHINGLES = 256_000
BLOCK_DOCUMENTS = 256

_SKETCH_FIELDS = "n_shingles long, signature binary"


def find_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``, which is
    true for the document with that id. Every edge is verified on the full shingle sets.

    Null texts and texts without words have no edges. Neither do rows with a null id, which are kept and have a null
    component. Rows that share an id, such as duplicate rows, count as one document with the union of their edges.
    Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = map_column(
        texts.withColumn("digest", digest(F.col("text"))),
        "text",
        similarity.sketch,
        _SKETCH_FIELDS,
    )
    sketches = materialize(sketched, "signatures")
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    groups = _build_candidate_groups(valid_sketches, similarity)
    candidates = _materialize_candidates(texts, groups, similarity)
    members = _with_block_counts(groups, block_documents)

    intra_block_edges = _links(_intra_block_cells(members), candidates, similarity)
    roots = component_roots(
        intra_block_edges.union(_exact_duplicate_edges(valid_sketches))
    ).toDF("doc_id", "root")
    large_groups = _with_component(members.where("blocks > 1"), roots)
    merged = component_roots(
        _links(_cross_block_cells(large_groups), candidates, similarity)
    ).toDF("component", "root")

    labelled = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return (
        salted_join(
            labelled,
            merged,
            ["component"],
            "left",
            skewed_like=roots.toDF("doc_id", "component"),
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(root, component) AS component_id")
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows that ``find_components`` marks as ``kept``, preserving all columns."""
    duplicate_keys = (
        find_components(docs, similarity).where("NOT kept").selectExpr("doc_id AS key")
    )
    return exclude_by_key(
        docs,
        F.col("doc_id").cast("long"),
        materialize(duplicate_keys, "near-duplicates"),
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "doc_id", "left")
        .withColumn("component", F.coalesce("root", "doc_id"))
        .drop("root")
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to the smallest id with the same text."""
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("o"), F.count("*").alias("copies")
    )
    duplicates = materialize(digest_stats.where("copies > 1"), "copied-texts")
    return join_summary(
        sketches.selectExpr("digest", "doc_id AS s"), duplicates, ["digest"], "copies"
    ).select("s", "o")


def _build_candidate_groups(
    sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the members of each ``pivot``'s candidate group, with the LSH ``bands`` that assigned them to it."""
    deduplicated = sketches.groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    width = similarity.band_values
    banded = deduplicated.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, 1 + band * {width}, {width})) AS bucket",
        "band",
        "doc_id",
        "n_shingles",
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialize(bucket_stats.where("size > 1"), "shared-buckets")
    members = (
        join_summary(banded, shared_buckets, ["bucket"], "size")
        .where("doc_id <> pivot")
        .groupBy("pivot", "doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.collect_set("band").alias("bands"),
        )
    )
    return materialize(members, "crowds")


def _materialize_candidates(
    texts: DataFrame, groups: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Materialize the text and signature of documents that share a bucket, so the corpus is rescanned only once."""
    candidate_ids = groups.selectExpr("explode(array(doc_id, pivot)) AS doc_id")
    prefiltered, _ = split_by_bloom_filter(texts, candidate_ids, "doc_id")
    candidates = prefiltered.distinct().join(
        candidate_ids.distinct(), "doc_id", "left_semi"
    )
    sketched = map_column(
        candidates, "text", similarity.sketch, _SKETCH_FIELDS, keep=True
    )
    return materialize(sketched.where("n_shingles > 0"), "suspects")


def _with_block_counts(groups: DataFrame, block_documents: int) -> DataFrame:
    """Add each member's ``load`` (its clamped shingle count) and the number of ``blocks`` its group needs."""
    min_load = BLOCK_SHINGLES // block_documents
    members = groups.withColumn(
        "load", F.expr(f"least(greatest(n_shingles, {min_load}), {BLOCK_SHINGLES})")
    )
    block_counts = members.groupBy("pivot").agg(
        F.expr(f"ceil(sum(load) / {BLOCK_SHINGLES}) AS blocks")
    )
    large_groups = materialize(block_counts.where("blocks > 1"), "large-crowds")
    return salted_join(members, large_groups, ["pivot"], "left", repeats=False).fillna(
        {"blocks": 1}
    )


def _intra_block_cells(members: DataFrame) -> DataFrame:
    """Build one cell per block of a candidate group, containing the block's members and the group's pivot."""
    assigned = members.withColumn(
        "cell", F.expr("xxhash64(pivot, pmod(xxhash64(pivot, doc_id), blocks))")
    )
    pivots = assigned.selectExpr("cell", "pivot AS doc_id", "false AS left").distinct()
    return (
        assigned.selectExpr("cell", "doc_id", "bands", "true AS left")
        .unionByName(pivots, allowMissingColumns=True)
        .selectExpr("*", "true AS right", "doc_id AS component")
    )


def _cross_block_cells(members: DataFrame) -> DataFrame:
    """Build cells from pairs of blocks, covering every cross-component document pair in a candidate group.

    The group's largest component gets dedicated blocks, which need not be compared with each other.
    """
    loads = members.groupBy("pivot", "component").agg(
        F.sum("load").alias("load"), F.count("*").alias("members")
    )
    unresolved_groups = (
        loads.groupBy("pivot")
        .agg(
            F.expr("sum(members) AS members"),
            F.expr("sum(load) AS total"),
            F.expr("max(struct(load, component)) AS bulk"),
        )
        .where("total > bulk.load")
        .selectExpr(
            "pivot",
            "members",
            "bulk.component AS largest",
            f"ceil(bulk.load / {BLOCK_SHINGLES}) AS bulk_blocks",
            f"ceil((total - bulk.load) / {BLOCK_SHINGLES}) AS mixed_blocks",
        )
    )
    block_expr = """if(component = largest,
        mixed_blocks + pmod(xxhash64(doc_id), bulk_blocks), pmod(xxhash64(doc_id), mixed_blocks)) AS own"""
    paired_blocks_expr = "explode(sequence(0, mixed_blocks + if(component = largest, 0, bulk_blocks) - 1)) AS met"
    cell_expr = "xxhash64(pivot, least(own, met), greatest(own, met)) AS cell"
    return (
        join_summary(
            members,
            materialize(unresolved_groups, "divided-crowds"),
            ["pivot"],
            "members",
        )
        .selectExpr("*", block_expr, paired_blocks_expr)
        .selectExpr(
            cell_expr,
            "doc_id",
            "component",
            "bands",
            "own <= met AS left",
            "own >= met AS right",
        )
    )


def _links(
    cells: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find near-duplicate edges: filter pairs by signature, then join texts only for the remaining pairs to verify."""
    with_signatures = cells.join(candidates.drop("text"), "doc_id")
    pairs = _per_cell(
        with_signatures,
        similarity.screen,
        "cell long, doc_id long, component long, partners array<long>",
    )
    return _per_cell(
        pairs.join(candidates.select("doc_id", "text"), "doc_id"),
        similarity.confirm,
        "s long, o long",
    )


def _per_cell(
    members: DataFrame, function: Callable[[list[dict]], Iterable[dict]], fields: str
) -> DataFrame:
    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for _, cell in groupby(rows, itemgetter("cell")):
            yield from function(list(cell))

    return map_rows(
        members.repartition("cell").sortWithinPartitions("cell"),
        process_partition,
        fields,
    )
