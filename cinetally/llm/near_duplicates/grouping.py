"""Group near-duplicates as the connected components of a document similarity graph.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no work.
2. Nodes whose sketches match in a band share an LSH *bucket*. Only such nodes are ever compared.
3. Each node is assigned to the *block* of its *anchor*, the smallest node in any of its buckets,
   and each block is verified in one task. A large block is split, with the anchor replicated to
   every slice.
4. Most buckets now fall within one component. The rest mostly hold texts that only share a passage
   or boilerplate. Counting the shingles that each shares with other components prunes these in
   linear time.
5. Among a bucket's remaining nodes, those outside its largest component are compared with the rest
   in *tiles* of two blocks.

Every pair that shares a bucket is either connected or ruled out based on its full shingle sets.
Candidate pairs are never materialized, bucket sizes are not capped, and no task holds more than two
blocks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from cinetally.llm.common.batches import map_text_batches, limit_arrow_batch_size
from cinetally.llm.common.documents import document_key, to_keyed_rows, whole_text
from cinetally.llm.near_duplicates import kernels
from cinetally.llm.near_duplicates.kernels import DedupSettings
from cinetally.operators.graph.components import connected_components
from cinetally.operators.partitioning import (
    broadcast_if_small,
    join_dimension,
    sized_for_join,
    repartition_if_small,
)
from cinetally.storage.scratch import Workspace, store

BLOCK_BYTES = 4 * 2**20

# Fixed per-document overhead that bounds the number of short documents in a block.
_BYTES_PER_DOCUMENT = 2_048

# Bit flags. Two nodes in a bucket only need comparing if each flag is set on at least one of them.
_STRAY, _CENTRAL = 1, 2


def find_duplicate_groups(
    documents: DataFrame,
    settings: DedupSettings = DedupSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, component_size`` for each input row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle counts as a single shingle. A null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest id in the row's group, and ``kept`` is true if the row has that
    id. Duplicate rows get identical results. A null id is chosen only if the group has no other id.
    """
    return _compute_groups(documents, settings, block_bytes).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: DedupSettings = DedupSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Only one copy is kept if that row is duplicated. Rows without words belong to no group and are
    all retained.
    """
    duplicate_keys = sized_for_join(
        _compute_groups(documents, settings, block_bytes)
        .filter("component_size > 1")
        .selectExpr("key", "key = keeper AS stays")
        .distinct()
    )
    keyed_rows = to_keyed_rows(documents)
    canonical_rows = keyed_rows.join(
        duplicate_keys.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        keyed_rows.join(duplicate_keys, "key", "left_anti")
        .unionByName(canonical_rows)
        .select("row.*")
    )


def _compute_groups(
    documents: DataFrame, settings: DedupSettings, block_bytes: int
) -> DataFrame:
    """Return ``key, n_shingles, keeper, component_size`` for each row."""
    signature = map_text_batches(
        "text", partial(kernels.signatures, settings), kernels.SIGNATURE_SCHEMA
    )
    with Workspace(documents.sparkSession) as workspace, limit_arrow_batch_size(
        documents.sparkSession
    ):
        signature_df = workspace.store(
            repartition_if_small(documents.select(document_key(), "text"))
            .select("key", signature.alias("signature"))
            .select("key", "signature.*", monotonically_increasing_id().alias("row_no"))
        )
        digest_nodes = (
            signature_df.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row_no").alias("node"))
        )
        row_nodes = workspace.store(
            join_dimension(
                signature_df.drop("bands"), digest_nodes, "digest"
            ).selectExpr(
                "key", "n_shingles", "row_no", "coalesce(node, row_no) AS node"
            )
        )
        exact_duplicates = sized_for_join(
            row_nodes.filter("row_no != node").select("row_no")
        )
        nodes = signature_df.filter("n_shingles > 0").join(
            exact_duplicates, "row_no", "left_anti"
        )
        nodes = nodes.selectExpr("row_no AS node", "key", "bands")
        components = _cluster_nodes(workspace, documents, nodes, settings, block_bytes)

        labeled_rows = _with_group(row_nodes, components)
        canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
        group_stats = labeled_rows.groupBy("group").agg(
            canonical_key.alias("keeper"), F.count("*").alias("component_size")
        )
        return store(
            join_dimension(
                labeled_rows.select("key", "n_shingles", "group"), group_stats, "group"
            )
        )


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s component id as ``group``; an isolated node uses its own id."""
    labels = components.selectExpr("node_id AS node", "component_id AS group")
    return join_dimension(df, labels, "node").withColumn(
        "group", coalesce("group", "node")
    )


def _cluster_nodes(
    workspace: Workspace,
    documents: DataFrame,
    nodes: DataFrame,
    settings: DedupSettings,
    block_bytes: int,
) -> DataFrame:
    """Return ``node_id, component_id`` for the nodes with at least one edge."""
    members = workspace.store(_find_colliding_buckets(workspace, nodes))
    anchors = members.groupBy("node").agg(F.min("smallest").alias("anchor"))
    colliding_nodes = sized_for_join(nodes.join(sized_for_join(anchors), "node"))
    node_texts = documents.select(document_key(), whole_text().alias("text")).join(
        colliding_nodes, "key"
    )
    candidates = workspace.store(node_texts.drop("key").dropDuplicates(["node"]))
    blocks = workspace.store(_blocks(candidates, block_bytes))

    def verify_tiles(tile_assignments: DataFrame) -> tuple[DataFrame, int]:
        return workspace.store_counted(
            join_dimension(tile_assignments, candidates.drop("anchor"), "node", "inner")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: kernels.verify_candidate_pairs(settings, tile),
                kernels.EDGE_SCHEMA,
            )
        )

    block_assignments = (
        blocks.select("node", "block")
        .union(blocks.select("anchor", "block"))
        .distinct()
    )
    edges, _ = verify_tiles(
        block_assignments.selectExpr("node", "node AS group", "block AS tile")
    )
    components = workspace.store(connected_components(edges))

    labeled_blocks = sized_for_join(_with_group(blocks.drop("anchor"), components))
    members, count = workspace.store_counted(
        _filter_unresolved_members(members.join(labeled_blocks, "node"))
    )
    if count:
        groups = sized_for_join(members.select("node", "group").distinct())
        remaining_nodes = sized_for_join(
            _find_candidate_nodes(workspace, candidates.join(groups, "node"), settings)
        )
        members, count = workspace.store_counted(
            _filter_unresolved_members(members.join(remaining_nodes, "node"))
        )
    if count:
        cross_block_edges, count = verify_tiles(_visits(members))
    return connected_components(edges.union(cross_block_edges)) if count else components


def _find_colliding_buckets(workspace: Workspace, nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, smallest`` for the buckets with at least two nodes."""
    bucket_entries = nodes.select("node", explode("bands").alias("bucket"))
    colliding_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("smallest"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return bucket_entries.join(
        broadcast_if_small(*workspace.store_counted(colliding_buckets)), "bucket"
    )


def _blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``node, anchor, block``, hash-partitioning each anchor's nodes based on total size."""
    node_sizes = candidates.select(
        "node", "anchor", (octet_length("text") + _BYTES_PER_DOCUMENT).alias("bytes")
    )
    slice_counts = node_sizes.groupBy("anchor").agg(
        ceil(F.sum("bytes") / block_bytes).alias("slices")
    )
    block_id = xxhash64("anchor", pmod(xxhash64("node"), "slices"))
    return join_dimension(node_sizes, slice_counts, "anchor").select(
        "node", "anchor", block_id.alias("block")
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple groups and multiple blocks.

    Adds ``is_stray``, which is true for members outside the bucket's largest group.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "group")
        .agg(
            F.count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "group"))["group"].alias("largest"),
            expr("count(*) > 1 AND min(low) < max(high) AS is_undecided"),
        )
        .filter("is_undecided")
    )
    return (
        join_dimension(members, unresolved_buckets, "bucket", "inner")
        .withColumn("is_stray", col("group") != col("largest"))
        .drop("smallest", "largest", "is_undecided")
    )


def _find_candidate_nodes(
    workspace: Workspace, node_texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return ``node, is_central`` for the nodes that could still have an edge to another ``group``.

    A shingle is *common* if it occurs in multiple groups, and *private* otherwise. The similarity
    of A to a node B in another group is at most common(A) / (size(A) + private(B)), so both
    endpoints of an edge meet the threshold with private(B) set to 0. The endpoint with fewer
    private shingles is *central*: it still meets the threshold with private(B) set to private(A).
    """
    shingle_array = map_text_batches(
        "text", partial(kernels.shingle_lists, settings), "array<bigint>"
    )
    shingles = node_texts.select(
        "node", "group", explode_outer(shingle_array).alias("shingle")
    )
    is_common = expr("min(group) < max(group) AS is_common")
    common_with_count = workspace.store_counted(
        shingles.groupBy("shingle").agg(is_common).filter("is_common")
    )

    def meets_threshold(union_size_expr: str) -> Column:
        return 100 * col("common") >= settings.percent * expr(union_size_expr)

    return (
        shingles.join(broadcast_if_small(*common_with_count), "shingle", "left")
        .groupBy("node")
        .agg(F.count("*").alias("size"), F.count("is_common").alias("common"))
        .filter(meets_threshold("size"))
        .select("node", meets_threshold("size + (size - common)").alias("is_central"))
    )


def _visits(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles for cross-block comparison, returning ``node, group, tile``.

    Two nodes in the same bucket but different blocks share a tile if at least one has ``is_stray``
    set and at least one has ``is_central`` set.

    Blocks are paired first to avoid shuffling a node once per bucket. The collected bucket lists
    are bounded: a node has one bucket per band, and a block has a bounded number of nodes.
    """
    flags = expr(f"if(is_stray, {_STRAY}, 0) | if(is_central, {_CENTRAL}, 0)")
    all_flags = _STRAY | _CENTRAL
    flagged_members = members.withColumn("lacking", flags.bitwiseXOR(all_flags))
    satisfied_masks = [
        F.max(when(flags.bitwiseAND(mask) == mask, mask))
        for mask in range(all_flags + 1)
    ]
    target_blocks = (
        members.groupBy("bucket", col("block").alias("other"))
        .agg(array_compact(array(*satisfied_masks)).alias("offers"))
        .select("bucket", "other", explode("offers").alias("lacking"))
    )
    source_blocks = flagged_members.select("bucket", "block", "lacking").distinct()
    block_pairs = (
        join_dimension(source_blocks, target_blocks, ["bucket", "lacking"], "inner")
        .filter("block != other")
        .groupBy("block", "lacking", "other")
        .agg(collect_list("bucket").alias("shared"))
    )
    node_buckets = flagged_members.groupBy("node", "group", "block", "lacking").agg(
        collect_list("bucket").alias("buckets")
    )
    tile_id = xxhash64(least("block", "other"), greatest("block", "other"))
    return (
        join_dimension(block_pairs, node_buckets, ["block", "lacking"], "inner")
        .filter(arrays_overlap("buckets", "shared"))
        .select("node", "group", tile_id.alias("tile"))
        .distinct()
    )
