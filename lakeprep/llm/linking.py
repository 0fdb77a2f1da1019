"""Link similar members within arbitrarily large groups, without materializing all pairs.

Each group is split into blocks of bounded size, and one member, the pivot, is replicated to every
block. A task compares the members of one block and emits a spanning forest. Members connected to
the pivot are thereby connected across all blocks, so a group of near duplicates takes linear work.
The remaining, unresolved members are then compared with every block of their group, so no link is
missed. In either pass, the rows that are compared together form a tile.

If the pivot is an outlier, all other members stay unresolved. A group with more than one block of
unresolved members is therefore first retried with several pivots, and the pivot connected to the
most members is used.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakeprep.llm.batches import (
    arrow_schema,
    iter_rows,
    limit_batch_bytes,
    releases_memory,
)
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.storage import stage

# Takes a list of payloads and returns a function from a payload's index to a mask of its matches.
Matcher = Callable[[list], Callable[[int], np.ndarray]]

_TILE_KEY_COLUMNS = ["group", "block", "stray_block"]
_FOREST_SCHEMA = "group bigint, id bigint, root bigint, pivots array<bigint>"
# A retry samples about _PIVOTS pivots, or fewer if they would exceed _PIVOT_LOAD of a block.
_PIVOTS, _PIVOT_LOAD = 8, 0.25


def link_within_groups(
    memberships: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as all matching pairs in a group.

    ``memberships`` has ``group``, ``id`` and ``load``, the fraction of a block the member occupies.
    ``payloads`` has ``id`` and the text or binary ``payload`` that ``matcher`` compares.
    """
    group_stats = memberships.groupBy("group").agg(
        F.min("id").alias("lowest"),
        _n_blocks().alias("n_blocks"),
        count("*").alias("n_members"),
    )
    groups = stage(group_stats.filter(col("n_members") > 1), "shared_groups")
    block_assignments = memberships.join(
        broadcast_if_small(groups), "group"
    ).withColumns(
        {
            "block": _assign_block("n_blocks"),
            "is_pivot": _has_multiple_blocks() & (col("id") == col("lowest")),
        }
    )
    members = stage(block_assignments.drop("lowest"), "group_members")
    build_forest = partial(_build_spanning_forest, payloads=payloads, matcher=matcher)

    forest = build_forest(_build_initial_tiles(members))
    multi_block_members = members.filter(_has_multiple_blocks())
    if not multi_block_members.isEmpty():
        unresolved = _find_unresolved_members(multi_block_members, forest)
        retry_groups = _count_unresolved_blocks(unresolved).filter(
            col("n_stray_blocks") > 1
        )
        if not retry_groups.isEmpty():
            retry_members = _sample_pivots(
                multi_block_members.join(retry_groups, "group", "semi")
            )
            retry_forest = build_forest(_build_initial_tiles(retry_members))
            unresolved = unresolved.join(retry_groups, "group", "anti").unionByName(
                _find_unresolved_members(retry_members, retry_forest)
            )
            forest = forest.union(retry_forest)
        if not unresolved.isEmpty():
            forest = forest.union(
                build_forest(_build_unresolved_tiles(multi_block_members, unresolved))
            )
    return forest.select(col("id").alias("src"), col("root").alias("dst")).distinct()


def _has_multiple_blocks() -> Column:
    return col("n_blocks") > 1


def _n_blocks() -> Column:
    return ceil(F.sum(least("load", lit(0.5))))


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("id", "group"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _sample_pivots(members: DataFrame) -> DataFrame:
    n_pivots = least(lit(_PIVOTS), ceil(_PIVOT_LOAD / col("load")))
    is_sampled = pmod(xxhash64("group", "id"), col("n_members")) < n_pivots
    return members.withColumn("is_pivot", col("is_pivot") | is_sampled)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Keep each member in its assigned block and replicate pivots to all blocks of their group."""
    blocks = when(col("is_pivot"), _all_block_ids("n_blocks")).otherwise(array("block"))
    return members.withColumn("block", explode(blocks)).withColumns(
        {"stray_block": lit(0), "probes": lit(True)}
    )


def _find_unresolved_members(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the non-pivot members that are not linked to their group's most connected pivot."""
    by_pivot = forest.select("group", explode("pivots").alias("pivot")).groupBy(
        "group", "pivot"
    )
    most_connected = max_by("pivot", struct("count", "pivot")).alias("leader")
    best_pivots = stage(
        by_pivot.count().groupBy("group").agg(most_connected), "group_leaders"
    )
    with_best_pivot = forest.join(broadcast_if_small(best_pivots), "group")
    resolved = with_best_pivot.filter(array_contains("pivots", col("leader")))
    unresolved = members.filter(~col("is_pivot")).join(
        resolved, ["group", "id"], "anti"
    )
    return stage(unresolved, "group_strays")


def _count_unresolved_blocks(unresolved: DataFrame) -> DataFrame:
    block_counts = unresolved.groupBy("group").agg(_n_blocks().alias("n_stray_blocks"))
    return broadcast_if_small(stage(block_counts, "stray_blocks"))


def _build_unresolved_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Pair each block of unresolved members with every member block of the same group."""
    block_counts = _count_unresolved_blocks(unresolved)
    probe_side = (
        unresolved.join(block_counts, "group")
        .withColumn("block", explode(_all_block_ids("n_blocks")))
        .withColumns(
            {"stray_block": _assign_block("n_stray_blocks"), "probes": lit(True)}
        )
    )
    build_side = (
        members.join(block_counts, "group")
        .withColumn("stray_block", explode(_all_block_ids("n_stray_blocks")))
        .withColumn("probes", lit(False))
    )
    return probe_side.unionByName(build_side)


def _build_spanning_forest(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Within each tile, link members to their component's root and list the component's pivots.

    The root is the component's first member. Pivots sort first, so every non-pivot member
    connected to a pivot gets a row.
    """
    limit_batch_bytes(tiles.sparkSession)
    schema = arrow_schema(_FOREST_SCHEMA)

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (group, *_), rows in groupby(
            iter_rows(batches, "payload"), itemgetter(*_TILE_KEY_COLUMNS)
        ):
            tile, components = list(rows), defaultdict(list)
            for member, root in zip(
                tile, _find_component_roots(tile, matcher), strict=True
            ):
                components[tile[root]["id"]].append(member)
            for root, component in components.items():
                pivots = [member["id"] for member in component if member["is_pivot"]]
                for member_id in {member["id"] for member in component} - {root}:
                    yield {
                        "group": group,
                        "id": member_id,
                        "root": root,
                        "pivots": pivots,
                    }

    @releases_memory
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(edges, schema)
            for edges in batched(iter_edges(batches), 10_000)
        )

    with_payloads = tiles.select(*_TILE_KEY_COLUMNS, "id", "is_pivot", "probes").join(
        payloads, "id"
    )
    sorted_tiles = with_payloads.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, desc("is_pivot"), "id"
    )
    return stage(
        sorted_tiles.mapInArrow(match_partition, _FOREST_SCHEMA), "group_forest"
    )


def _find_component_roots(tile: list[dict], matcher: Matcher) -> list[int]:
    """Label each member with the lowest index in its connected component."""
    get_match_mask = matcher([member["payload"] for member in tile])
    labels = np.arange(len(tile))
    for i, member in enumerate(tile):
        if member["probes"]:
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[labels[get_match_mask(i)]] = merge_mask[labels[i]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
            if not labels.any():
                break
    return labels.tolist()
