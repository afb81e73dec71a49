"""Near-duplicate clustering with MinHash LSH, verifying every edge against the full shingle sets.

Buckets are never expanded into all pairs, and their size is not capped:

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is compared with the most central node of each of its buckets. This connects a cluster
   of near duplicates in time linear in its size.
3. A bucket that still spans several components may contain undiscovered edges. An exact prefix filter
   finds, for each of its nodes, the candidate blocks that may hold a match in another component. The
   node is then compared with each whole block (`set_tiles`), so candidate pairs are not materialized
   even when many texts fall just below the threshold, as templated texts do.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from adlantern.llm.frames import (
    MAX_BROADCAST_KEYS,
    row_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
    join_findings,
)
from adlantern.llm.minhash import CirculantMinHash, shingle_sets
from adlantern.llm.set_tiles import blocks_needed, links_in_tiles
from adlantern.llm.tasks import to_list_array, broadcast_per_worker, struct_array
from adlantern.llm.text_blocks import TextBlock, map_blocks
from adlantern.operators.graphs import connected_components
from adlantern.operators.joins import broadcast_if_small, lookup_join

# Components with more nodes than this get dedicated blocks, and a node is first checked against their union.
CROWD = 32


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    bands: int = 48,
    band_width: int = 5,
    versions: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard `similarity` and label the connected components.

    Adds `n_shingles`, `component_id` (the component's smallest `doc_id`) and `kept`, which is true only
    for that document. With the default bands, the LSH false negative rate is about 2e-6 for a pair
    with similarity 0.75 and 5e-9 for a pair with similarity 0.8.

    Set `versions` if rows sharing an id are versions of one document. Buckets containing a single id are
    then skipped, so two versions may end up in different components, but no edge between different ids
    is lost.

    Null texts and texts without words match nothing. Duplicate rows are all returned, with identical
    results. Null ids sort last, so they only label components with no other id. Long texts are not
    truncated, and empty input yields empty output. Other columns pass through unless an output column
    of the same name overwrites them.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    sketches = checkpoint_and_release_shuffles(
        _compute_sketches(docs, shingle_words, CirculantMinHash(bands, band_width))
    )
    nodes = checkpoint_and_release_shuffles(
        sketches.groupBy("set_digest", "size")
        .agg(F.min("doc_id"), F.min("key"), first("buckets"))
        .toDF("set_digest", "size", "first_id", "key", "buckets")
        .withColumn("node", monotonically_increasing_id())
    )
    members = checkpoint_and_release_shuffles(
        _members_of_shared_buckets(nodes, versions)
    )
    sets = checkpoint_and_release_shuffles(
        _compute_shingle_sets(
            docs, nodes.join(members, "node", "left_semi"), shingle_words
        )
    )

    edges = _confirmed(_pairs_with_centres(members, threshold), sets, threshold)
    labels = connected_components(edges)
    unresolved = _find_unresolved_nodes(members, labels)
    if (
        not unresolved.isEmpty()
        and not (
            cross_edges := _find_cross_component_links(unresolved, sets, threshold)
        ).isEmpty()
    ):
        labels = connected_components(
            labels.toDF("source", "target").unionByName(cross_edges)
        )

    labelled = checkpoint_and_release_shuffles(
        _with_component(nodes.select("node", "set_digest", "first_id"), labels)
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    ids_by_digest = lookup_join(labelled, component_ids, "component", "inner").select(
        "set_digest", "component_id"
    )
    results = lookup_join(
        sketches.select("key", "set_digest", "size").distinct(),
        ids_by_digest,
        "set_digest",
        "inner",
    )
    return join_findings(docs, results.drop("set_digest"), _dedup_fields)


def _dedup_fields(found: Column) -> Column:
    component_id = coalesce(found.component_id, col("doc_id"))
    return struct(
        coalesce(found.size, lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets sharing `overlap` shingles meet the Jaccard threshold, using integer arithmetic."""
    overlap = overlap.cast("long")
    return threshold.denominator * overlap >= threshold.numerator * (
        size - overlap + other_size
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    get_minhash = broadcast_per_worker(docs.sparkSession, minhash)

    def sketch_block(block: TextBlock) -> pa.Array:
        sets = list(shingle_sets(block, shingle_words))
        return struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            set_digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=to_list_array(list(map(get_minhash().buckets, sets))),
        )

    sketch_col = map_blocks(
        text_or_empty(),
        sketch_block,
        "size long, set_digest binary, buckets array<long>",
    )
    sketches = docs.select(row_key(), "doc_id", sketch_col.alias("sketch"))
    return sketches.select("key", "doc_id", "sketch.*").filter("size > 0")


def _members_of_shared_buckets(nodes: DataFrame, versions: bool) -> DataFrame:
    """Return the members of each multi-node bucket. A node's `centrality` sums the sizes of its shared buckets."""
    memberships = nodes.select(
        "node", "size", "first_id", explode("buckets").alias("bucket")
    )
    has_multiple_ids = (
        "min(first_id) < max(first_id) OR count(first_id) < count(*)"
        if versions
        else "true"
    )
    bucket_stats = memberships.groupBy("bucket").agg(
        count("*").alias("bucket_size"), expr(f"{has_multiple_ids} AS mixed")
    )
    shared_buckets = checkpoint_and_release_shuffles(
        bucket_stats.filter("bucket_size > 1 AND mixed").drop("mixed")
    )
    centrality = F.sum("bucket_size").over(Window.partitionBy("node"))
    return lookup_join(
        memberships.drop("first_id"), shared_buckets, "bucket", "inner"
    ).withColumn("centrality", centrality)


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute shingles for the given nodes only. Storing them for every document would take twice the corpus size."""

    def shingle_block(block: TextBlock) -> pa.Array:
        return to_list_array(
            [hashes.view(np.int64) for hashes in shingle_sets(block, shingle_words)]
        )

    texts = docs.select(row_key(), text_or_empty().alias("text"))
    node_keys = broadcast_if_small(
        checkpoint_and_release_shuffles(nodes.select("key", "node")), MAX_BROADCAST_KEYS
    )
    return (
        lookup_join(texts, node_keys, "key", "inner")
        .dropDuplicates(["node"])
        .select(
            "node",
            map_blocks(col("text"), shingle_block, "array<long>").alias("shingles"),
        )
    )


def _pairs_with_centres(members: DataFrame, threshold: Fraction) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "size", "node")).alias("centre")
    )
    sizes = col("size"), col("centre.size")
    return (
        lookup_join(members, centres, "bucket", "inner")
        .filter(
            (col("node") != col("centre.node"))
            & _meets_similarity_threshold(least(*sizes), *sizes, threshold)
        )
        .selectExpr("node AS source", "centre.node AS target")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose full sets meet the threshold. `target` can be heavily skewed, so it is joined last."""
    pairs = lookup_join(
        pairs.distinct(), sets.toDF("source", "ours"), "source", "inner"
    )
    pairs = lookup_join(pairs, sets.toDF("target", "theirs"), "target", "inner")
    overlap = F.size(array_intersect("ours", "theirs"))
    is_similar = _meets_similarity_threshold(
        overlap, F.size("ours"), F.size("theirs"), threshold
    )
    return checkpoint_and_release_shuffles(
        pairs.filter(is_similar).select("source", "target")
    )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_nodes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes in buckets spanning several components, with each node's largest such bucket as `home`.

    Buckets of size two are skipped because their only pair has already been compared.
    """
    labelled = _with_component(members.filter("bucket_size > 2"), labels)
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return checkpoint_and_release_shuffles(
        lookup_join(labelled, bucket_flags.filter("mixed"), "bucket", "inner")
        .groupBy("node", "component", "size")
        .agg(max_by("bucket", struct("bucket_size", "bucket")).alias("home"))
    )


def _find_cross_component_links(
    unresolved: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between unresolved nodes in different components."""
    sets = sets.join(
        checkpoint_and_release_shuffles(_assign_blocks(unresolved)), "node"
    )
    return checkpoint_and_release_shuffles(
        links_in_tiles(
            checkpoint_and_release_shuffles(_find_candidate_blocks(sets, threshold)),
            sets,
            threshold,
        )
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Assign each node a blocking group (`party`) and a `block` within that group.

    Each large (`crowded`) component is its own group. The remaining components are grouped by `home` bucket.
    """
    is_large = (count("*") > CROWD).alias("crowded")
    components = nodes.groupBy("component").agg(F.min("home").alias("home"), is_large)
    nodes = lookup_join(nodes.drop("home"), components, "component", "inner")
    nodes = nodes.withColumn("party", expr("IF(crowded, component, home)"))
    block_counts = nodes.groupBy("party").agg(blocks_needed("size").alias("n_blocks"))
    return lookup_join(nodes, block_counts, "party", "inner").selectExpr(
        *("node", "component", "size", "party", "crowded"),
        "xxhash64(party, pmod(xxhash64(node), n_blocks)) AS block",
    )


def _prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix: its rarest shingles, one of which any match in another component must share.

    Shingles confined to one component cannot contribute to such a match and are dropped. The others are
    ordered from rare to common, and `rest` counts the shingles from each position onward. It bounds the
    overlap of two nodes whose rarest shared shingle is at that position. Documents that share only
    boilerplate get an empty prefix.
    """
    node_shingles = sets.withColumn("shingle", explode("shingles")).drop("shingles")
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return (
        lookup_join(node_shingles, shingle_stats.filter("mixed"), "shingle", "inner")
        .select(
            *node_shingles.columns, row_number().over(frequency_window).alias("rest")
        )
        .filter(
            _meets_similarity_threshold(
                col("rest"), col("size"), col("rest"), threshold
            )
        )
    )


def _find_candidate_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate blocks for each node.

    A block qualifies if it holds a set of equal or smaller size, from another component, that passes
    the prefix filter. Nodes are first joined to one summary per shingle and blocking group (`party`),
    and to that group's blocks only if its similarity upper bound meets the threshold. This avoids
    comparisons within a large component, and between large components whose combined shingles
    overlap too little.
    """
    prefixes = checkpoint_and_release_shuffles(_prefixes(sets, threshold))
    index_prefixes = prefixes.filter(
        _meets_similarity_threshold(col("rest"), col("size"), col("size"), threshold)
    )
    bound_aggs = (
        F.min("size").alias("other_size"),
        F.max("rest").alias("other_rest"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        ),
    )
    is_candidate = (
        ~col("component").eqNullSafe(col("only_component"))
        & (col("other_size") <= col("size"))
        & _meets_similarity_threshold(
            least("rest", "other_rest"), col("size"), col("other_size"), threshold
        )
    )
    probe_cols = ["shingle", "node", "component", "size", "rest"]
    group_bounds = index_prefixes.groupBy("shingle", "party", "crowded").agg(
        *bound_aggs
    )
    candidates = lookup_join(
        prefixes.select(probe_cols), group_bounds, "shingle", "inner"
    ).filter(is_candidate)
    large_candidates = checkpoint_and_release_shuffles(candidates.filter("crowded"))
    candidates = candidates.filter("NOT crowded").select(*probe_cols, "party")
    if not large_candidates.isEmpty():
        bounded = lookup_join(
            large_candidates,
            _overlap_upper_bounds(large_candidates, sets),
            ["node", "party"],
        )
        bounded = bounded.withColumn("rest", least("rest", "overlap")).filter(
            is_candidate
        )
        candidates = candidates.union(bounded.select(*probe_cols, "party"))
    block_bounds = index_prefixes.groupBy("shingle", "party", "block").agg(*bound_aggs)
    candidate_blocks = lookup_join(
        candidates, block_bounds, ["shingle", "party"], "inner"
    ).filter(is_candidate)
    return candidate_blocks.select("node", "size", "block").distinct()


def _overlap_upper_bounds(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each `node`'s shingles that occur in a candidate `party`, which bounds its overlap with any member."""
    candidates = candidates.select("node", "party").distinct()
    explode_expr = "explode(shingles) AS shingle"
    group_shingles = lookup_join(
        sets, candidates.select("party").distinct(), "party", "inner"
    ).selectExpr("party", explode_expr)
    probe_sets = lookup_join(
        candidates, sets.select("node", "shingles"), "node", "inner"
    )
    node_shingles = probe_sets.selectExpr("node", "party", explode_expr)
    shared_shingles = lookup_join(
        node_shingles, group_shingles.distinct(), ["party", "shingle"], "inner"
    )
    return shared_shingles.groupBy("node", "party").agg(count("*").alias("overlap"))
