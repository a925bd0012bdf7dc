"""Group near duplicates by an exact Jaccard self-join on word shingles.

1. ``shingle_index`` prunes documents that cannot be similar to any other, and assigns the rest to
   candidate groups such that every similar pair shares one. Identical sets are deduplicated.
2. Each candidate group is split into blocks, and a T-occurrence search (``divide_skip``) links the
   documents within each block. The group's most typical document, the pivot, is replicated to
   every block to connect them.
3. Unmatched documents (``stray``), which are not connected to the pivot, may still be similar to
   one that is. By the triangle inequality, only documents at about the same distance from the
   pivot need to be searched.
4. The unmatched documents are then regrouped around a new pivot, so a huge group of near
   duplicates costs a few searches per member. If a pivot matches less than a full block, or the
   round limit is reached, they are searched against all blocks instead. No link is missed either
   way.
5. The output groups are the connected components of the links.

This finds only enough links to connect each group. Counting all links is an optional pass that
compares every pair of blocks in a candidate group, so it is quadratic in the group's distinct sets.
"""

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from closecall.llm.components import find_component_roots
from closecall.llm.divide_skip import jaccard_distances, merge_similar, count_overlaps
from closecall.llm.documents import (
    document_sort_key,
    select_documents_by_key,
    get_shuffle_partitions,
)
from closecall.llm.hot_keys import balanced_join
from closecall.llm.packed import Packed, run_start_mask
from closecall.llm.shingle_index import index_shingles
from closecall.storage.scratch import Materializer, materialize, scratch_tables

_BLOCK_SHINGLES = 1 << 20
# Blocks are sent to the Python workers in bundles of about this many shingles.
_BUNDLE_SHINGLES = 1 << 17
_MAX_DENOMINATOR = 1_000_000
_PIVOT_ROUNDS = 8
# Well above the floating-point error of a distance.
_DISTANCE_TOLERANCE = 1e-9
_CANDIDATE_COLUMNS = (
    "leader",
    "node",
    "size",
    "shared",
    "commonness",
    "representative_id",
)
_LINK_COLUMNS = ("node", "label", "linked_id")
_TILE_KEY = ("leader", "block", "batch")

_join_nodes = partial(balanced_join, spread_by=["node"])


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    show_links: bool = False,
    count_links: bool = False,
    block_documents: int = 256,
    chunk_bytes: int = 1 << 22,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size, kept, key`` for each row.

    A text's shingle set is its distinct n-grams of ``shingle_words`` words after lower-casing A to
    Z, identified by 64-bit hashes; a shorter text yields one shingle. Two rows are linked if the
    Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id
    in a row's connected component, or null if all are null, and one row with that id is ``kept``.

    ``show_links`` explains why a row is in its group. It adds ``representative_id``, the smallest
    id with the same set, and ``linked_id``, the representative of another set that the search found
    similar. ``linked_id`` is null only if there is no such set or it has no id; which match is
    reported may depend on partitioning. ``count_links`` adds ``n_links``, the number of other rows
    linked to a row, at a cost quadratic in a group's distinct sets.

    A text that is null or has no words is never linked. Repeated rows are treated like any other
    duplicates, and extra columns are ignored. ``block_documents`` and ``chunk_bytes`` bound memory
    use and do not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "need at least one word to a shingle, and a threshold above 0 and up to 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(_MAX_DENOMINATOR)
    with scratch_tables(docs.sparkSession) as store:
        sets = index_shingles(docs, shingle_words, min_similarity, chunk_bytes, store)
        candidates = sets.filter(col("digest").isNotNull())
        links = _find_links(candidates, min_similarity, block_documents, store)
        roots = find_component_roots(links.select("node", "label"), store)
        members = store(
            sets.join(roots, "node", "left").select(
                "key",
                "size",
                coalesce("root", "node").alias("root"),
                struct(document_sort_key(col("key")).alias("order"), "node").alias(
                    "place"
                ),
            )
        ).withColumn("node", col("place.node"))
        component_aggs = (
            F.min("place").alias("first"),
            count("*").alias("component_size"),
        )
        components = store(members.groupBy("root").agg(*component_aggs))
        extra_cols = []
        if show_links:
            members = members.join(
                _build_output_links(candidates, links, store), "node", "left"
            )
            representative = coalesce("representative_id", "key.doc_id")
            extra_cols += [representative.alias("representative_id"), "linked_id"]
        if count_links:
            counts = _count_links(candidates, min_similarity, block_documents, store)
            members = members.join(counts, "node", "left")
            extra_cols += [coalesce("n_links", lit(0)).alias("n_links")]
        return materialize(
            _join_nodes(members, components, ["root"], weight="component_size").select(
                col("key.doc_id").alias("doc_id"),
                col("size").alias("n_shingles"),
                col("first.order.key.doc_id").alias("component_id"),
                "component_size",
                (col("node") == col("first.node")).alias("kept"),
                "key",
                *extra_cols,
            )
        )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and with all their columns.

    Rows without words are retained, but deduplicated by id and text.
    """
    return select_documents_by_key(
        docs, group_near_duplicates(docs, **kwargs).filter("kept")
    )


def _deduplicate_sets(sets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per distinct set, identified by its smallest ``node``."""
    set_aggs = [
        first(name).alias(name) for name in ("size", "shared", "leaders", "commonness")
    ]
    id_aggs = (
        F.min("node").alias("node"),
        F.min("key.doc_id").alias("representative_id"),
    )
    return sets.groupBy("digest").agg(*id_aggs, *set_aggs, *extra_aggs)


def _explode_candidates(distinct_sets: DataFrame) -> DataFrame:
    return distinct_sets.withColumn("leader", explode("leaders"))


def _build_candidate_groups(
    candidates: DataFrame, block_documents: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate groups of two or more sets, and their members with a ``block`` id."""
    groups = store(
        candidates.groupBy("leader")
        .agg(
            count("*").alias("members"),
            F.sum("size").alias("shingles"),
            _num_blocks(block_documents, lit(True)).alias("blocks"),
            max_by("node", "commonness").alias("pivot"),
        )
        .filter("members > 1")
    )
    members = _join_nodes(candidates, groups, ["leader"], weight="shingles")
    return groups, members.withColumn("block", _hash_block_id("blocks"))


def _find_links(
    sets: DataFrame, min_similarity: Fraction, block_documents: int, store: Materializer
) -> DataFrame:
    """Return enough ``node, label`` edges to connect all similar sets, with their ``linked_id``."""
    links = [_link_duplicate_sets(sets).withColumn("linked_id", lit(None).cast("long"))]
    candidates = _explode_candidates(store(_deduplicate_sets(sets))).select(
        *_CANDIDATE_COLUMNS
    )
    for rounds_left in reversed(range(_PIVOT_ROUNDS)):
        groups, members = _build_candidate_groups(candidates, block_documents, store)
        block_results = store(_search_blocks(groups, members, min_similarity))
        links.append(block_results.select(*_LINK_COLUMNS))
        multi_block = block_results.filter("blocks > 1").withColumn(
            "stray", col("label") != col("pivot")
        )
        if multi_block.filter("stray").isEmpty():
            break
        should_regroup = (count_if(~col("stray")) >= block_documents) & lit(
            rounds_left > 0
        )
        roles = store(
            _assign_search_roles(multi_block, min_similarity, should_regroup, store)
        )
        member_sets = members.select(*_CANDIDATE_COLUMNS, "pivot")
        if not roles.filter("asks").isEmpty():
            links.append(
                _search_across_blocks(
                    member_sets, roles, min_similarity, block_documents, store
                )
            )
        if roles.filter("meets_again").isEmpty():
            break
        next_candidates = member_sets.join(
            roles.filter("meets_again"), ["leader", "node"], "left_semi"
        )
        candidates = store(next_candidates.select(*_CANDIDATE_COLUMNS))
    return reduce(DataFrame.union, links)


def _search_blocks(
    groups: DataFrame, members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Search each block independently, replicating the group's pivot to every block."""
    block_ids = when(col("node") == col("pivot"), _all_block_ids("blocks")).otherwise(
        array("block")
    )
    tiles = members.withColumn("block", explode(block_ids)).withColumns(
        {"batch": lit(0), "label": col("node"), "query": lit(True)}
    )
    (n_shingles,) = groups.agg(F.sum("shingles")).first()
    return _search_tiles(tiles, min_similarity, n_shingles or 0)


def _assign_search_roles(
    multi_block: DataFrame,
    min_similarity: Fraction,
    should_regroup: Column,
    store: Materializer,
) -> DataFrame:
    """Flag members as cross-block queries (``asks``), ``indexed`` or regrouped (``meets_again``).

    Jaccard distance is a metric, so two sets' distances from the pivot differ by at most the
    distance between them. ``should_regroup`` is the aggregate that decides whether a group's
    unmatched members go on to another round.
    """
    is_unmatched = col("stray")
    distance = col("distance")
    members = multi_block.select(
        "leader", "node", "size", "label", "stray", "distance"
    ).distinct()
    group_bounds = members.groupBy("leader").agg(
        count("*").alias("members"),
        F.max(when(~is_unmatched, distance)).alias("farthest_settled"),
        F.min(when(is_unmatched, distance)).alias("nearest_stray"),
        should_regroup.alias("regroups"),
    )
    max_distance = float(1 - min_similarity) + _DISTANCE_TOLERANCE
    is_final_round = ~col("regroups")
    near_matched = distance <= col("farthest_settled") + max_distance
    near_unmatched = distance >= col("nearest_stray") - max_distance
    return _join_nodes(
        members, store(group_bounds), ["leader"], weight="members"
    ).select(
        *("leader", "node", "size", "label"),
        (is_unmatched & (is_final_round | near_matched)).alias("asks"),
        when(is_unmatched, is_final_round).otherwise(near_unmatched).alias("indexed"),
        (is_unmatched & ~is_final_round).alias("meets_again"),
    )


def _search_across_blocks(
    member_sets: DataFrame,
    roles: DataFrame,
    min_similarity: Fraction,
    block_documents: int,
    store: Materializer,
) -> DataFrame:
    """Search every batch of queries against every block of indexed sets and return the links."""
    roles = roles.filter("asks OR indexed")
    grids = store(
        roles.groupBy("leader").agg(
            F.sum("size").alias("shingles"),
            _num_blocks(block_documents, col("indexed")).alias("blocks"),
            _num_blocks(block_documents, col("asks")).alias("batches"),
        )
    ).filter("blocks > 0 AND batches > 0")

    def assign_tile(block: Column, batch: Column, is_query: bool) -> Column:
        return struct(
            block.alias("block"), batch.alias("batch"), lit(is_query).alias("query")
        )

    index_tiles = transform(
        _all_block_ids("batches"),
        lambda batch: assign_tile(_hash_block_id("blocks"), batch, False),
    )
    query_tiles = transform(
        _all_block_ids("blocks"),
        lambda block: assign_tile(block, _hash_block_id("batches"), True),
    )
    tiles_by_role = array(
        when(col("indexed"), index_tiles), when(col("asks"), query_tiles)
    )
    assignments = flatten(array_compact(tiles_by_role))
    roles_with_grid = store(_join_nodes(roles, grids, ["leader"], weight="shingles"))
    (n_shingles,) = roles_with_grid.agg(F.sum(col("size") * size(assignments))).first()
    tiles = member_sets.join(roles_with_grid.drop("size"), ["leader", "node"]).select(
        "*", inline(assignments)
    )
    return store(
        _search_tiles(tiles, min_similarity, n_shingles or 0).select(*_LINK_COLUMNS)
    )


def _build_output_links(
    sets: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Return ``node, representative_id, linked_id``. Identical sets share the same link."""
    links_by_node = links.filter("linked_id IS NOT NULL").groupBy("node")
    set_links = (
        _deduplicate_sets(sets, count("*").alias("copies"))
        .join(links_by_node.agg(F.min("linked_id").alias("linked_id")), "node", "left")
        .select("digest", "copies", "representative_id", "linked_id")
    )
    joined = _join_nodes(sets, store(set_links), ["digest"], weight="copies")
    return joined.select("node", "representative_id", "linked_id")


def _link_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Link identical sets to the smallest node per salt, and those to the smallest overall."""
    salt = pmod(xxhash64("node"), lit(get_shuffle_partitions(sets)))
    min_per_salt = F.min("node").over(Window.partitionBy("digest", salt))
    salted = sets.select("node", "digest", min_per_salt.alias("label"))
    min_per_digest = F.min("node").over(Window.partitionBy("digest"))
    return salted.drop("digest").union(
        salted.filter("node = label").select("node", min_per_digest)
    )


def _num_blocks(block_documents: int, counted: Column) -> Column:
    """Return the number of blocks needed for a group's sets that satisfy ``counted``."""
    n_shingles = F.sum(when(counted, col("size")))
    return ceil(
        greatest(count_if(counted) / block_documents, n_shingles / _BLOCK_SHINGLES)
    )


def _hash_block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _search_tiles(
    tiles: DataFrame, min_similarity: Fraction, n_shingles: int
) -> DataFrame:
    """Search each tile and update ``label``. Rows connected to the pivot are labeled with it.

    In multi-block groups, rows in the same tile as the pivot also get their ``distance`` from it.
    """
    passthrough_cols = ["leader", "node", "size", "blocks", "pivot"]

    def search_bundle(bundle: pa.Table) -> pa.Table:
        rows = bundle.sort_by(
            [(name, "ascending") for name in (*_TILE_KEY, "query", "node")]
        )
        sets = Packed.of_lists(rows["shared"])
        labels = rows["label"].to_numpy().copy()
        nodes, sizes, pivots, is_query = (
            rows[name].to_numpy() for name in ("node", "size", "pivot", "query")
        )
        distances = np.zeros(len(rows))
        is_multi_block = rows["blocks"].to_numpy() > 1
        match_indices = np.full(len(rows), -1)
        for start, end in _tile_bounds(rows):
            tile = slice(start, end)
            tile_sets = sets.between(start, end)
            first_query = int((~is_query[tile]).sum())
            merged, matched = merge_similar(
                tile_sets, sizes[tile], labels[tile], first_query, min_similarity
            )
            match_indices[tile] = np.where(matched < 0, -1, start + matched)
            for pivot_index in np.flatnonzero(nodes[tile] == pivots[start]):
                merged[merged == merged[pivot_index]] = pivots[start]
                if is_multi_block[start]:
                    distances[tile] = jaccard_distances(
                        pivot_index, tile_sets, sizes[tile]
                    )
            labels[tile] = merged
        linked_ids = rows["representative_id"].take(
            pa.array(match_indices, mask=match_indices < 0)
        )
        result_cols = {"label": labels, "linked_id": linked_ids, "distance": distances}
        return pa.table({name: rows[name] for name in passthrough_cols} | result_cols)

    input_cols = ("block", "batch", "label", "query", "shared", "representative_id")
    bundled = tiles.select(
        *passthrough_cols, *input_cols, _bundle_id(tiles, n_shingles)
    )
    long_fields = ", ".join(
        f"{name} long" for name in (*passthrough_cols, "label", "linked_id")
    )
    schema = f"{long_fields}, distance double"
    return bundled.groupBy("bundle").applyInArrow(search_bundle, schema)


def _count_links(
    sets: DataFrame, min_similarity: Fraction, block_documents: int, store: Materializer
) -> DataFrame:
    """Materialize ``node, n_links``. Identical sets are compared once and weighted by count."""
    with scratch_tables(sets.sparkSession) as store_temp:
        distinct_sets = store_temp(_deduplicate_sets(sets, count("*").alias("copies")))
        groups, members = _build_candidate_groups(
            _explode_candidates(distinct_sets), block_documents, store_temp
        )
        (n_shingles,) = groups.agg(F.sum(col("shingles") * col("blocks"))).first()
        tile_counts = _count_tile_matches(
            _build_all_tiles(members), min_similarity, n_shingles or 0
        )
        match_counts = tile_counts.groupBy("node").agg(
            F.sum("similar").alias("similar")
        )
        n_links = (col("copies") - 1 + coalesce("similar", lit(0))).alias("n_links")
        link_counts = distinct_sets.join(match_counts, "node", "left").select(
            "digest", "copies", n_links
        )
        joined = _join_nodes(sets, store_temp(link_counts), ["digest"], weight="copies")
        return store(joined.select("node", "n_links"))


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Build a tile per block and per pair of blocks in a group, with the later block as queries."""
    return members.withColumn("other", explode(_all_block_ids("blocks"))).withColumns(
        {
            "block": least("block", "other"),
            "batch": greatest("block", "other"),
            "query": col("block") > col("other"),
            "earlier": F.filter("leaders", lambda leader: leader < col("leader")),
        }
    )


def _count_tile_matches(
    tiles: DataFrame, min_similarity: Fraction, n_shingles: int
) -> DataFrame:
    """Count the ``similar`` rows for each ``node`` in each tile, omitting nodes with no matches.

    Two sets may share several candidate groups. To avoid double counting, a pair is counted only
    where it shares no ``earlier`` leader.
    """

    def count_bundle(bundle: pa.Table) -> pa.Table:
        rows = bundle.sort_by([(name, "ascending") for name in (*_TILE_KEY, "query")])
        sets = Packed.of_lists(rows["shared"])
        earlier_leaders = Packed.of_lists(rows["earlier"])
        sizes, copies, is_query = (
            rows[name].to_numpy() for name in ("size", "copies", "query")
        )
        match_counts = np.zeros(len(rows), np.int64)
        for start, end in _tile_bounds(rows):
            tile = np.arange(start, end)
            first_query = int((~is_query[tile]).sum())
            left = slice(first_query)
            right = left if first_query == len(tile) else slice(first_query, None)
            left_rows, right_rows = tile[left], tile[right]
            overlaps = count_overlaps(sets.between(start, end), left, right)
            union_sizes = sizes[left_rows, None] + sizes[right_rows] - overlaps
            linked = (
                overlaps * min_similarity.denominator
                >= union_sizes * min_similarity.numerator
            )
            linked &= left_rows[:, None] < right_rows
            if linked.any():
                linked &= (
                    count_overlaps(earlier_leaders.between(start, end), left, right)
                    == 0
                )
                match_counts[left_rows] += linked @ copies[right_rows]
                match_counts[right_rows] += copies[left_rows] @ linked
        return pa.table({"node": rows["node"], "similar": match_counts}).filter(
            match_counts > 0
        )

    input_cols = ("query", "node", "size", "copies", "shared", "earlier")
    bundled = tiles.select(*_TILE_KEY, *input_cols, _bundle_id(tiles, n_shingles))
    return bundled.groupBy("bundle").applyInArrow(
        count_bundle, "node long, similar long"
    )


def _bundle_id(tiles: DataFrame, n_shingles: int) -> Column:
    n_bundles = max(n_shingles // _BUNDLE_SHINGLES, get_shuffle_partitions(tiles))
    return pmod(xxhash64(*_TILE_KEY), lit(n_bundles)).alias("bundle")


def _tile_bounds(rows: pa.Table) -> list[tuple[int, int]]:
    """Return the start and end offsets of each tile in a sorted bundle."""
    starts = np.flatnonzero(
        np.any([run_start_mask(rows[name].to_numpy()) for name in _TILE_KEY], 0)
    )
    return list(zip(starts, [*starts[1:], len(rows)]))
