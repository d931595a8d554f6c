"""Exact n-gram Jaccard similarity join, using a blocked sparse product of the document-by-shingle incidence matrix.

The intersection size of two documents is an entry of A @ A.T. For a threshold t, bounds derived from the set sizes
alone prune nearly all of that product:

1. A row with n shingles must share at least t * n of its columns with other rows. The matrix is transposed once to
   find the shared columns and assign them IDs from rare to frequent. Rows with too few are filtered out.
2. Rows with the same size and shared columns, such as duplicates or instances of one template, are collapsed into one
   weighted row. The remaining rows are partitioned into blocks of bounded size, with similar rows grouped together.
3. Two linked rows share one of their n - t * n + 1 rarest columns (prefix filter), and their sizes differ by at most
   a factor of t (length filter). Only tiles, i.e. pairs of blocks, that pass both filters are multiplied.

Each tile accumulates overlap counts one column panel at a time. It emits a spanning forest of its links and a link
count per row, never the pairs themselves. Shingles are compared by their 64-bit hashes.

Counting the links in a large cluster of near-duplicates requires all of its tiles. When only connected components are
needed, a tree of tiles first connects most of the cluster, and the remaining tiles within that part are skipped.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    mode,
    size,
    xxhash64,
)

from railclock.functions.expressions import let_sql
from railclock.llm.arrays import (
    find_in_sorted,
    list_lengths,
    mix64,
    concat_ranges,
    runs,
    sort_within_groups,
    rebatch_by_text_bytes,
)
from railclock.llm.corpus import Workspace, keyed, select_text_bytes
from railclock.llm.shards import (
    SHARD_ENTRIES,
    Entries,
    scatter_gather,
    choose_shard_count,
    hash_to_shard,
)
from railclock.llm.words import Words
from railclock.operators.graph import connected_components
from railclock.operators.joins import null_safe_join

_BATCH_BYTES = 4 << 20
# Sample 1 in N entries to detect columns too large for one task. This affects work distribution, not the result.
_SAMPLE_INTERVAL = 256
_COMMON_SAMPLE_THRESHOLD = 4
# A common column must also account for at least 1 in N samples, which caps the broadcast list at 16 MB.
_MAX_COMMON_COLUMNS = 1 << 20
# Each row counts as at least _MIN_ROW_ENTRIES entries, which limits a block to 512 rows.
BLOCK_ENTRIES = 1 << 18
_MIN_ROW_ENTRIES = 512
# A column ID stores log2 of the column's document frequency from this bit upward.
_LENGTH_SHIFT = 56
_PANEL_COLUMNS = 4096
# Dense multiplication is cheaper for columns that contribute to more than 1 in N cells of a tile.
_DENSE_THRESHOLD = 1024
# Number of children per block in the tree built over a skewed anchor.
_TREE_FAN_OUT = 16


def _build_incidence_entries(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and shingle hash of each entry in the texts' incidence matrix."""
    shingles, counts = Words(texts, fold_case=True).windows(width, keep_short=True)
    sort_within_groups(shingles, counts)
    rows = np.repeat(np.arange(len(texts)), counts)
    distinct_indices, _ = runs(rows, shingles)
    return rows[distinct_indices], shingles[distinct_indices]


def _count_and_sample_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        rows, shingles = _build_incidence_entries(batch["text"], width)
        is_sampled = (shingles + mix64(batch["key"].to_numpy())[rows]) & (
            _SAMPLE_INTERVAL - 1
        ) == 0
        offsets = np.searchsorted(rows[is_sampled], np.arange(len(batch) + 1))
        samples = pa.ListArray.from_arrays(offsets, shingles[is_sampled].view(np.int64))
        sizes = pa.array(np.bincount(rows, minlength=len(batch)))
        yield batch.drop_columns("text").append_column("n", sizes).append_column(
            "probes", samples
        )


def _find_common_columns(
    shingle_stats: DataFrame, n_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent columns and their ranks by ascending sample frequency."""
    sample_counts = (
        shingle_stats.select(explode("probes").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    frequent = sample_counts.filter(
        col("count") >= max(_COMMON_SAMPLE_THRESHOLD, n_samples / _MAX_COMMON_COLUMNS)
    ).toArrow()
    shingles = (
        frequent.sort_by([("count", "ascending"), ("shingle", "ascending")])["shingle"]
        .to_numpy()
        .view(np.uint64)
    )
    ranks = np.argsort(shingles)
    return shingles[ranks], ranks


def _partition_entries(
    width: int, n_shards: int, common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    """Shard entries by column. Common columns need no counting, so their entries are sharded by row instead."""
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        rows, shingles = _build_incidence_entries(batch["text"], width)
        keys = batch["key"].to_numpy()
        shard_hashes = np.where(
            find_in_sorted(common.value[0], shingles) < 0, shingles, mix64(keys)[rows]
        )
        yield {
            "shard": hash_to_shard(shard_hashes, n_shards),
            "shingle": shingles,
            "key": keys[rows],
        }


def _find_shared_columns(
    common: Broadcast, shard: int, entries: Entries
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row key and column ID of each entry in a shared column. More frequent columns get higher IDs."""
    order = np.argsort(entries["shingle"])
    shingles = entries["shingle"][order]
    starts, lengths = runs(shingles)
    column_ids = (
        np.log2(lengths).astype(np.int64) << _LENGTH_SHIFT
        | shard << 28
        | np.cumsum(lengths > 1)
    )
    hashes, ranks = common.value
    common_indices = find_in_sorted(hashes, shingles[starts])
    column_ids[common_indices >= 0] = (
        63 << _LENGTH_SHIFT | ranks[common_indices[common_indices >= 0]]
    )
    is_shared = (lengths > 1) | (common_indices >= 0)
    keys = entries["key"][order[concat_ranges(starts[is_shared], lengths[is_shared])]]
    return keys, np.repeat(column_ids[is_shared], lengths[is_shared])


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""

    def group_by_column(block: pa.ListArray) -> tuple[np.ndarray, ...]:
        columns = block.flatten().to_numpy()
        order = np.argsort(columns, kind="stable")
        starts, lengths = runs(columns[order])
        return (
            columns[order[starts]],
            starts,
            lengths,
            np.repeat(np.arange(len(block)), list_lengths(block))[order],
        )

    def build_dense_panel(
        n_rows: int, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        panel = np.zeros((n_rows, len(starts)), np.float32)
        panel[
            rows[concat_ranges(starts, lengths)],
            np.repeat(np.arange(len(starts)), lengths),
        ] = 1
        return panel

    a_columns, a_starts, a_lengths, a_rows = group_by_column(left)
    b_columns, b_starts, b_lengths, b_rows = group_by_column(right)
    a_to_b = find_in_sorted(b_columns, a_columns)
    shared_indices = np.flatnonzero(a_to_b >= 0)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_indices), _PANEL_COLUMNS):
        panel = shared_indices[start : start + _PANEL_COLUMNS]
        is_dense = (
            a_lengths[panel] * b_lengths[a_to_b[panel]] * _DENSE_THRESHOLD > counts.size
        )
        a, b = panel[is_dense], a_to_b[panel[is_dense]]
        a_panel = build_dense_panel(len(left), a_rows, a_starts[a], a_lengths[a])
        counts += (
            a_panel @ build_dense_panel(len(right), b_rows, b_starts[b], b_lengths[b]).T
        ).astype(np.int64)
        if len(a := panel[~is_dense]):
            b = np.repeat(a_to_b[a], a_lengths[a])
            row_offsets = np.repeat(
                a_rows[concat_ranges(a_starts[a], a_lengths[a])] * len(right),
                b_lengths[b],
            )
            np.add.at(
                counts.reshape(-1),
                row_offsets + b_rows[concat_ranges(b_starts[b], b_lengths[b])],
                1,
            )
    return counts


def _label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in a tile with the smallest node in its component, given edge endpoints ``a`` and ``b``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _link_tile_rows(
    threshold: Fraction, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    """Return each linked row's key, root and linked document count. If ``right`` is empty, self-join ``left``."""
    is_diagonal = not len(right)
    right = left if is_diagonal else right
    (a_keys, a_sizes, a_copies), (b_keys, b_sizes, b_copies) = (
        [side.field(name).to_numpy() for name in ("key", "n", "copies")]
        for side in (left, right)
    )
    overlaps = _count_overlaps(left.field("columns"), right.field("columns"))
    is_linked = (
        overlaps * threshold.denominator
        >= (a_sizes[:, None] + b_sizes - overlaps) * threshold.numerator
    )
    a, b = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
    keys, nodes = np.unique(np.concatenate((a_keys, b_keys)), return_inverse=True)
    a_nodes, b_nodes = nodes[a], nodes[len(left) + b]
    link_counts = np.zeros(len(keys), np.int64)
    np.add.at(link_counts, a_nodes, b_copies[b])
    np.add.at(link_counts, b_nodes, a_copies[a])
    return np.stack(
        (keys, keys[_label_local_components(len(keys), a_nodes, b_nodes)], link_counts)
    )[:, link_counts > 0]


def _process_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    rows = tile.to_struct_array().combine_chunks()
    is_left = tile["block"].to_numpy() == tile["a"].to_numpy()
    result = _link_tile_rows(threshold, rows.filter(is_left), rows.filter(~is_left))
    return pa.table(list(result), names=["key", "root", "links"])


def _prefix_length_sql(threshold: Fraction) -> str:
    """Return SQL for the prefix length: how many of a row's rarest shared ``columns`` are needed to find every link."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"int(size(columns) - (n * {numerator} + {denominator - 1}) DIV {denominator} + 1)"


def _find_candidate_rows(
    texts: DataFrame,
    shingle_stats: DataFrame,
    width: int,
    threshold: Fraction,
    shard_entries: int,
) -> DataFrame:
    """Return rows with enough shared ``columns``, adding an ``anchor`` and a ``digest`` of the columns and row size."""
    spark = texts.sparkSession
    n_entries, n_samples = shingle_stats.agg(F.sum("n"), F.sum(size("probes"))).first()
    n_shards = choose_shard_count(spark, n_entries or 0, shard_entries)
    common = spark.sparkContext.broadcast(
        _find_common_columns(shingle_stats, n_samples or 0)
    )
    shared_columns = scatter_gather(
        texts.select("key", "text"),
        partial(_partition_entries, width, n_shards, common),
        {"shingle": np.uint64, "key": np.int64},
        n_shards,
        partial(_find_shared_columns, common),
        np.int64,
    )
    # The anchor is a MinHash over columns near the row's median document frequency. Near-duplicates share these
    # columns, whereas rarer ones come from their edits and more frequent ones from boilerplate.
    anchor_bound_sql = f"element_at(columns, -int(least((n + 1) DIV 2, size(columns)))) | {(1 << _LENGTH_SHIFT) - 1}"
    return (
        shared_columns.withColumnRenamed("answers", "columns")
        .join(shingle_stats.select("key", "doc_id", "n"), "key")
        .filter(
            size("columns").cast("long") * threshold.denominator
            >= col("n") * threshold.numerator
        )
        .selectExpr(
            "*",
            "struct(xxhash64(columns) AS a, xxhash64(n, columns) AS b, n, size(columns) AS n_shared) AS digest",
            let_sql(
                "bound",
                anchor_bound_sql,
                "array_max(filter(columns, column -> column <= bound))",
            )
            + " AS anchor",
        )
    )


def _find_skewed_keys(
    classes: DataFrame, key_column: str, block_entries: int
) -> DataFrame:
    """Return the values of ``key_column`` whose rows need more than one block, with their ``n_blocks``."""
    n_blocks = ceil(F.sum(greatest("n", lit(_MIN_ROW_ENTRIES))) / block_entries).alias(
        "n_blocks"
    )
    return classes.groupBy(key_column).agg(n_blocks).filter("n_blocks > 1")


def _assign_blocks(classes: DataFrame, block_entries: int) -> DataFrame:
    """Assign each row a ``block`` by ``anchor``. Skewed anchors are salted with ``part``, which is otherwise null."""
    with_block_counts = null_safe_join(
        classes, _find_skewed_keys(classes, "anchor", block_entries), ["anchor"]
    )
    salted = with_block_counts.selectExpr(
        "* EXCEPT (n_blocks)", "pmod(xxhash64(key), n_blocks) AS part"
    )
    return salted.withColumn("block", xxhash64("anchor", "part"))


def _build_equivalence_classes(rows: DataFrame, block_entries: int) -> DataFrame:
    """Deduplicate by ``digest``, keeping the minimum ``key`` and the number of ``copies``, then assign blocks."""
    classes = rows.groupBy("digest", "anchor").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    return _assign_blocks(classes.withColumn("n", col("digest.n")), block_entries)


def _find_candidate_tiles(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return block pairs (``a``, ``b``) that may contain a link, skipping those within a known cluster (``crowd``)."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    has_clusters = "crowd" in blocks.columns
    group_columns = ["block", "crowd"] if has_clusters else ["block"]
    prefix_sql = (
        f"explode(slice(columns, 1, {_prefix_length_sql(threshold)})) AS column"
    )
    prefix_index = blocks.selectExpr(*group_columns, "n", prefix_sql).groupBy(
        "column", *group_columns
    )
    prefix_index = prefix_index.agg(F.min("n").alias("least"), F.max("n").alias("most"))
    probe_side = prefix_index
    pair_filter = "a.block < b.block"
    unclustered = blocks
    if has_clusters:
        # Exclude each column's largest cluster from the probe side so the join never pairs its blocks with each other.
        clusters_by_column = prefix_index.filter("crowd IS NOT NULL").groupBy("column")
        largest_clusters = clusters_by_column.agg(
            mode("crowd", deterministic=True).alias("crowd")
        )
        probe_side = prefix_index.join(
            largest_clusters, ["column", "crowd"], "left_anti"
        )
        unclustered = blocks.filter("crowd IS NULL")
        pair_filter = "if(b.crowd IS NULL, a.crowd IS NULL AND a.block < b.block, NOT a.crowd <=> b.crowd)"
    length_filter = f"a.least * {numerator} <= b.most * {denominator} AND b.least * {numerator} <= a.most * {denominator}"
    block_pairs = (
        probe_side.alias("a")
        .join(prefix_index.alias("b"), "column")
        .filter(f"{pair_filter} AND {length_filter}")
    )
    block_pairs = block_pairs.selectExpr(
        "least(a.block, b.block) AS a", "greatest(a.block, b.block) AS b"
    ).distinct()
    return block_pairs.union(
        unclustered.groupBy("block")
        .count()
        .filter("count > 1")
        .select("block", "block")
    )


def _forest(tiles: DataFrame, blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Multiply the tiles and return each linked ``key`` with its per-tile ``root`` and ``links`` count."""
    # With applyInArrow, a task holds one tile at a time. An aggregation would keep over a hundred on the heap.
    return (
        tiles.selectExpr("a", "b", "explode(array_distinct(array(a, b))) AS block")
        .join(blocks.select("block", "key", "n", "copies", "columns"), "block")
        .groupBy("a", "b")
        .applyInArrow(
            lambda tile: _process_tile(threshold, tile),
            "key long, root long, links long",
        )
    )


def _resolve_forest_components(forest: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``key`` in a forest, omitting each component's minimum key."""
    return connected_components(
        forest.selectExpr("key AS a", "root AS b")
    ).withColumnRenamed("node", "key")


def _build_spanning_forest(
    workspace: Workspace, blocks: DataFrame, threshold: Fraction, block_entries: int
) -> DataFrame:
    """Build a forest with the same components as the full join, using a number of tiles linear in cluster size.

    Blocks of each skewed anchor are compared along a tree, and anchors are compared through their first blocks. Each
    large resulting component becomes a cluster (``crowd``) with its own blocks, which are then compared only with
    blocks outside that cluster.
    """
    skewed_rows = blocks.filter("part IS NOT NULL")
    if skewed_rows.isEmpty():
        return workspace.store(
            _forest(_find_candidate_tiles(blocks, threshold), blocks, threshold)
        )
    parent_sql = f"xxhash64(anchor, (part - 1) DIV {_TREE_FAN_OUT}) AS a"
    tree_tiles = (
        skewed_rows.filter("part > 0").selectExpr(parent_sql, "block AS b").distinct()
    )
    initial_forest = workspace.store(
        _forest(
            tree_tiles.union(
                _find_candidate_tiles(skewed_rows.filter("part = 0"), threshold)
            ),
            skewed_rows,
            threshold,
        )
    )

    members = skewed_rows.select("key", "n", "anchor").join(
        _resolve_forest_components(initial_forest), "key", "left"
    )
    members = members.withColumn("component", coalesce("component", "key"))
    clusters = _find_skewed_keys(members, "component", block_entries).selectExpr(
        "component", "component AS crowd"
    )
    members = null_safe_join(members, clusters, ["component"]).selectExpr(
        "key", "n", "crowd", "struct(crowd, anchor) AS anchor"
    )
    assignments = _assign_blocks(workspace.store(members), block_entries).select(
        "key", "block", "crowd"
    )
    regrouped = workspace.store(skewed_rows.drop("block").join(assignments, "key"))
    blocks = blocks.filter("part IS NULL").unionByName(
        regrouped, allowMissingColumns=True
    )
    return initial_forest.union(
        workspace.store(
            _forest(_find_candidate_tiles(blocks, threshold), blocks, threshold)
        )
    )


def _find_similarity_components(
    docs: DataFrame,
    threshold: float,
    width: int,
    count_links: bool,
    block_entries: int = BLOCK_ENTRIES,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Compute the ``jaccard_join`` result for keyed rows, retaining the ``key`` column."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_text_bytes(docs)
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        schema = f"{texts.drop('text').schema.toNullable().toDDL()}, n long, probes array<long>"
        shingle_stats = workspace.store(
            texts.mapInArrow(partial(_count_and_sample_shingles, width), schema)
        )
        candidates = workspace.store(
            _find_candidate_rows(texts, shingle_stats, width, ratio, shard_entries)
        )
        classes = workspace.store(_build_equivalence_classes(candidates, block_entries))
        blocks = workspace.store(
            candidates.select("key", "columns").join(classes.drop("digest"), "key")
        )
        if count_links:
            forest = workspace.store(
                _forest(_find_candidate_tiles(blocks, ratio), blocks, ratio)
            )
        else:
            forest = _build_spanning_forest(workspace, blocks, ratio, block_entries)

        link_counts = forest.groupBy("key").agg(F.sum("links").alias("links"))
        classes = classes.join(_resolve_forest_components(forest), "key", "left").join(
            link_counts, "key", "left"
        )
        # Rows in a class have identical external links. They overlap with each other only in their shared columns.
        intra_class_match_sql = f"digest.n_shared * {ratio.denominator}L >= (2 * digest.n - digest.n_shared) * {ratio.numerator}"
        n_links_sql = f"coalesce(links, 0) + if({intra_class_match_sql}, copies - 1, 0) AS n_links"
        classes = classes.selectExpr(
            "digest", "coalesce(component, key) AS root", n_links_sql
        ).filter("n_links > 0")
        linked_docs = workspace.store(
            candidates.select("key", "doc_id", "digest")
            .join(classes, "digest")
            .drop("digest")
        )
        representatives = linked_docs.groupBy("root").agg(
            expr("min(struct(doc_id IS NULL, doc_id, key)) AS first")
        )
        result = shingle_stats.join(
            null_safe_join(linked_docs.drop("doc_id"), representatives, ["root"]),
            "key",
            "left",
        ).selectExpr(
            "key",
            "doc_id",
            "n AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first.key = key, true) AS is_representative",
        )
        return workspace.finish(result if count_links else result.drop("n_links"))


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    **size_options: int,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its connected component),
    ``n_links`` (the number of linked documents, including duplicates) and ``is_representative`` (true for one row per
    component, the one with the minimum ID). Setting ``count_links=False`` omits ``n_links`` and is much cheaper for
    large near-duplicate clusters. ``block_entries`` and ``shard_entries`` control task size without affecting results.

    Matching is ASCII case-insensitive. A text with fewer than ``width`` words has one shingle; a null or blank text
    has none and matches nothing. Rows with a duplicate or null ``doc_id`` are treated as separate documents, and a
    component's ID is null only if all its rows have null IDs. Texts are never truncated. Other columns are ignored.
    """
    return _find_similarity_components(
        keyed(docs), threshold, width, count_links, **size_options
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep only the representative row of each ``jaccard_join`` component, preserving all columns."""
    keyed_docs = keyed(docs)
    duplicates = _find_similarity_components(
        keyed_docs, threshold, width, count_links=False
    ).filter("NOT is_representative")
    return keyed_docs.join(duplicates, "key", "left_anti").select("doc.*")
