"""Link similar documents within each group without materialising all pairs.

The output edges form the same connected components as the full set of similar pairs, but each task
emits fewer edges than it has input documents and skips pairs that it has already connected.

A group that is too large for one task is first compared row by row with a pivot, its most typical
member. Matching members are linked to the pivot and need no comparison with each other. Unmatched
members are compared with the matched ones in size-bounded cells, and then form a smaller group.
The cost of a large group of near-duplicates is therefore linear in its size.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import positions_by_value
from offerlens.llm.corpus import CELL_KEYS, partition_into_cells
from offerlens.llm.tasks import Columns, map_groups, row_function
from offerlens.operators.skew import join_dimension
from offerlens.sources.scratch import Workspace

# Takes payloads and returns a predicate that compares one of them with several others, by index.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_LINKS_SCHEMA = "a bigint, b bigint"
_PIVOT_ROUNDS = 3
_MEMBER_BYTES = 2048


def link_small_groups(members: DataFrame, comparison: Comparison) -> DataFrame:
    """Like :func:`link_groups`, for groups that are known to fit in a single task."""
    return map_groups(
        _groups_as_cells(members),
        ["group"],
        partial(_link_cells, comparison),
        _LINKS_SCHEMA,
    )


def link_groups(
    members: DataFrame, comparison: Comparison, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ids of similar documents in each group.

    ``members`` is a materialised table of ``group``, ``doc_id``, ``payload`` and ``typicality``.
    ``typicality`` estimates how likely a member is to match many others and only affects
    performance.

    Each task holds at most about two blocks. A block has ``block_size`` members, or proportionally
    fewer if their payloads exceed 2 KiB.
    """
    weight = F.greatest(F.octet_length("payload") / _MEMBER_BYTES, F.lit(1.0))
    matches_pivot = row_function(
        members.sparkSession, partial(_match_pivots, comparison), "matches boolean"
    )
    pivot_id = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("pivot_id")
    cell_dfs, link_dfs = [], []
    for _ in range(_PIVOT_ROUNDS):
        group_stats = members.groupBy("group").agg(
            F.sum(weight).alias("weight"), pivot_id
        )
        oversized_groups = group_stats.where(F.col("weight") > block_size).drop(
            "weight"
        )
        if not oversized_groups.count():
            cell_dfs.append(_groups_as_cells(members))
            break
        with_pivot_id = join_dimension(
            members, workspace.store(oversized_groups), ["group"]
        )
        cell_dfs.append(
            _groups_as_cells(with_pivot_id.where(F.col("pivot_id").isNull()))
        )
        pivots = with_pivot_id.where(F.col("doc_id") == F.col("pivot_id")).select(
            "group", "pivot_id", F.col("payload").alias("pivot")
        )
        pivot_pairs = join_dimension(
            members, workspace.store(pivots), ["group"]
        ).dropna(subset="pivot_id")
        is_unmatched = ~matches_pivot("pivot_id", "pivot", "payload")["matches"]
        compared = workspace.store(
            pivot_pairs.withColumn("is_left", is_unmatched).drop("pivot")
        )
        link_dfs.append(compared.where(~F.col("is_left")).select("doc_id", "pivot_id"))
        cell_dfs.append(
            _with_side_flags(
                partition_into_cells(compared, "group", weight, block_size, workspace)
            )
        )
        members = compared.where("is_left").select(
            "group", "doc_id", "payload", "typicality"
        )
    else:
        replicated = members.withColumn(
            "is_left", F.explode(F.array(F.lit(True), F.lit(False)))
        )
        grid = partition_into_cells(replicated, "group", weight, block_size, workspace)
        cell_dfs.append(_with_side_flags(grid))
    cells_by_round = [df.withColumn("round", F.lit(i)) for i, df in enumerate(cell_dfs)]
    cell_links = map_groups(
        reduce(DataFrame.unionByName, cells_by_round),
        ["group", "round", *CELL_KEYS],
        partial(_link_cells, comparison),
        _LINKS_SCHEMA,
    )
    return reduce(DataFrame.union, link_dfs, cell_links)


def _groups_as_cells(members: DataFrame) -> DataFrame:
    """Assign each group to a single cell, with every member on both sides of the comparison."""
    return members.select("group", "doc_id", "payload").withColumns(
        dict.fromkeys(CELL_KEYS, F.lit(0))
        | dict.fromkeys(("is_left", "is_right"), F.lit(True))
    )


def _with_side_flags(cells: DataFrame) -> DataFrame:
    is_right = (~F.col("is_left")).alias("is_right")
    return cells.select("group", "doc_id", "payload", *CELL_KEYS, "is_left", is_right)


def _match_pivots(
    comparison: Comparison, pivot_ids: pa.Array, pivots: pa.Array, payloads: pa.Array
) -> Columns:
    matches = np.zeros(len(payloads), bool)
    for _, indices in positions_by_value(
        pivot_ids.dictionary_encode().indices.to_numpy()
    ):
        is_similar = comparison(
            pa.concat_arrays([payloads.take(indices), pivots.take(indices[:1])])
        )
        matches[indices] = is_similar(len(indices), np.arange(len(indices)))
    return [matches]


def _link_cells(
    comparison: Comparison, cells: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    doc_ids = cells["doc_id"].to_numpy()
    is_left = cells["is_left"].to_numpy(zero_copy_only=False)
    is_pending = cells["is_right"].to_numpy(zero_copy_only=False, writable=True)
    roots = doc_ids.copy()
    for start, end in zip(offsets[:-1], offsets[1:]):
        is_similar = comparison(cells["payload"][start:end])
        cell_roots = roots[start:end]
        cell_pending = is_pending[start:end]
        for member in np.flatnonzero(is_left[start:end]):
            cell_pending[member] = False
            candidates = np.flatnonzero(
                cell_pending & (cell_roots != cell_roots[member])
            )
            if len(candidates) and (matches := is_similar(member, candidates)).any():
                roots_to_merge = np.append(
                    cell_roots[candidates[matches]], cell_roots[member]
                )
                cell_roots[np.isin(cell_roots, roots_to_merge)] = roots_to_merge.min()
    is_non_root = roots != doc_ids
    return doc_ids[is_non_root], roots[is_non_root]
