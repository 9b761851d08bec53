"""Hamming-distance self-join of 64-bit fingerprints using a segment-popcount embedding.

Each fingerprint is split into 32 two-bit segments whose popcounts are its coordinates. A differing
bit changes one coordinate by at most one, so the Manhattan distance between two points is a lower
bound on their Hamming distance. Longer segments would also give a bound, but their popcounts
concentrate around the mean, which would put most of the corpus in a few cells.

Points within distance ``d`` differ on at most ``d`` axes. If the axes are split into ``d + k``
groups, such points match on at least ``k`` whole groups. They therefore share a cell in one of the
unit grids built from ``k`` groups each, and the range join reduces to a group-by on cell. Spark
partitions by cell, with ``k`` chosen to keep cells small; tasks subdivide any oversized cells with
finer grids over the remaining axes. Within a cell, candidate pairs are prefiltered by Manhattan
distance and verified by Hamming distance.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from footfall.llm.blocks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
)
from footfall.operators.joins import join_lookup
from footfall.workspace import checkpoint

# A task compares at most about twice this many points from one cell at a time.
MAX_CELL_POINTS = 2**18

# Points use the same bit layout as fingerprints, with popcounts 0, 1 and 2 encoded as 00, 01 and
# 11. The Manhattan distance between two points is then the popcount of their XOR.
_AXES = [0b11 << shift for shift in range(0, 64, 2)]
_LOW_BITS = 0x5555555555555555

# More shared groups mean more grids with smaller cells. Use the fewest that meet the target cell
# size, given the probability that two unrelated points match on an axis.
_SHARED_GROUPS = (2, 3, 4)
_USUAL_CELL_POINTS = 2**14
_AGREEMENT = 3 / 8

# Assigning a point to a cell in a finer grid costs about this many comparisons.
_CELL_ASSIGNMENT_COST = 48
_FIRST_COMPARISONS = 32


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return edges (``one``, ``other``) that span each connected component of near-duplicates.

    The components are exactly those formed by all pairs within ``max_distance``. The input must be
    a materialized table of distinct ``fingerprint`` values. A cluster of similar values yields
    about one edge per member and grid, rather than one per pair. Cells with more than
    ``max_cell_points`` are split into parts, and each pair of parts forms a tile that can be
    processed by a separate task.
    """
    if not 0 <= max_distance <= len(_AXES) // 2:
        raise ValueError(f"max_distance must be from 0 to {len(_AXES) // 2}")
    num_fingerprints = fingerprints.count()
    for shared_groups in _SHARED_GROUPS:
        shared_axes = len(_AXES) * shared_groups / (max_distance + shared_groups)
        if num_fingerprints * _AGREEMENT**shared_axes <= _USUAL_CELL_POINTS:
            break
    grid_masks = _build_grid_masks(_AXES, max_distance, shared_groups)
    signed_masks = np.array(grid_masks, np.uint64).view(np.int64).tolist()
    assignments_df = fingerprints.select(
        "fingerprint",
        explode(array(*(lit(mask).cast("long") for mask in signed_masks))).alias(
            "grid"
        ),
    ).withColumn("cell", _embedding(col("fingerprint")).bitwiseAND(col("grid")))

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grid_mask, tile_offsets, values in _iter_tile_chunks(
            batches, max_cell_points
        ):
            free_axes = [axis for axis in _AXES if not axis & grid_mask]
            yield _CellJoin(values, max_distance).links(tile_offsets, free_axes)
        release_memory()

    tile_keys = ["grid", "cell", "tile"]
    return (
        _with_tiles(assignments_df, max_cell_points)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "fingerprint")
        .select(*tile_keys, "fingerprint")
        .mapInArrow(find_tile_edges, "one long, other long")
    )


def embed(fingerprints: np.ndarray) -> np.ndarray:
    """Return the bit-packed popcount embedding of each unsigned fingerprint."""
    low = fingerprints & _LOW_BITS
    high = fingerprints >> 1 & _LOW_BITS
    return (low & high) << 1 | low | high


def _embedding(fingerprint: Column) -> Column:
    low, high = (
        shiftrightunsigned(fingerprint, shift).bitwiseAND(_LOW_BITS) for shift in (0, 1)
    )
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low).bitwiseOR(high)


def _build_grid_masks(
    axes: list[int], max_distance: int, shared_groups: int
) -> list[int]:
    """Build grid bit masks so any two points within ``max_distance`` share a cell in some grid."""
    num_groups = max_distance + shared_groups
    group_masks = [sum(axes[start::num_groups]) for start in range(num_groups)]
    return [
        sum(subset) for subset in itertools.combinations(group_masks, shared_groups)
    ]


def _with_tiles(assignments_df: DataFrame, max_cell_points: int) -> DataFrame:
    oversized_cells_df = checkpoint(
        assignments_df.groupBy("grid", "cell")
        .agg(ceil(count("*") / max_cell_points).alias("parts"))
        .filter(col("parts") > 1)
    )
    if oversized_cells_df.isEmpty():
        return assignments_df.withColumn("tile", lit(0).cast("long"))
    num_parts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_parts)
    return (
        join_lookup(
            assignments_df, oversized_cells_df, ["grid", "cell"], "left", is_stored=True
        )
        .withColumn("met", explode(sequence(lit(0), num_parts - 1)))
        .withColumn("tile", least(salt, "met") * num_parts + greatest(salt, "met"))
    )


def _iter_tile_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (grid mask, tile offsets, fingerprints) chunks of sorted rows, never splitting a tile."""
    buffer, rows_since_flush = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            buffer.append(np.stack([values.to_numpy() for values in batch.columns]))
            rows_since_flush += batch.num_rows
        if buffer and (batch is None or rows_since_flush >= chunk_size):
            rows = np.concatenate(buffer, axis=1).view(np.uint64)
            flush_end = _run_offsets(*rows[:3])[-1 if batch is None else -2]
            for start, stop in itertools.pairwise(_run_offsets(rows[0, :flush_end])):
                _, cell_ids, tile_ids, values = rows[:, start:stop]
                yield int(rows[0, start]), _run_offsets(cell_ids, tile_ids), values
            buffer = [rows[:, flush_end:].view(np.int64)]
            rows_since_flush = 0


def _run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def _filter_cells(
    members: np.ndarray, cell_offsets: np.ndarray, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members and offsets of the selected cells."""
    return members[
        is_selected[offsets_to_segment_ids(cell_offsets)]
    ], lengths_to_offsets(np.diff(cell_offsets)[is_selected])


def _group_within_cells(
    members: np.ndarray, cell_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort members by key within each cell and return them with the group offsets."""
    order = np.lexsort((members, keys, cell_ids))
    return members[order], _run_offsets(cell_ids, keys[order])


class _CellJoin:
    """Range join within cells that tracks components with union-find instead of storing pairs."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self._fingerprints = fingerprints
        self._points = embed(fingerprints)
        self._max_distance = max_distance
        self._parents = np.arange(len(fingerprints))

    def links(self, cell_offsets: np.ndarray, free_axes: list[int]) -> pa.RecordBatch:
        members = np.arange(len(self._points), dtype=np.int32)
        self._join(members, cell_offsets, free_axes)
        roots = self._roots(members)
        non_roots = np.flatnonzero(roots != members)
        signed = self._fingerprints.view(np.int64)
        return pa.record_batch(
            {"one": signed[non_roots], "other": signed[roots[non_roots]]}
        )

    def _join(
        self, members: np.ndarray, cell_offsets: np.ndarray, free_axes: list[int]
    ) -> None:
        """Self-join each cell, recursing into finer grids if cheaper than comparing all pairs."""
        # A few comparisons per member cover every pair in the small cells.
        self._compare(
            members, np.arange(len(members)) + 1, cell_offsets, _FIRST_COMPARISONS
        )
        members, cell_offsets = _filter_cells(
            members, cell_offsets, np.diff(cell_offsets) > _FIRST_COMPARISONS + 1
        )
        cell_sizes = np.diff(cell_offsets)
        cell_ids = offsets_to_segment_ids(cell_offsets)

        def estimate_pairs(offsets: np.ndarray) -> np.ndarray:
            return np.bincount(
                cell_ids[offsets[:-1]], np.diff(offsets) ** 2 / 2, len(cell_sizes)
            )

        # Members of the same component need not be compared. In a cluster of near-duplicates, a few
        # comparisons merge each component with the next, until almost no pairs remain.
        min_skipped_pairs = _FIRST_COMPARISONS * len(members)
        while True:
            members, component_offsets = _group_within_cells(
                members, cell_ids, self._roots(members)
            )
            if estimate_pairs(component_offsets).sum() <= min_skipped_pairs:
                break
            min_skipped_pairs = estimate_pairs(
                component_offsets
            ).sum() + _FIRST_COMPARISONS * len(members)
            self._compare(
                members,
                component_offsets[1:][offsets_to_segment_ids(component_offsets)],
                cell_offsets,
                _FIRST_COMPARISONS,
            )
        grid_masks = _build_grid_masks(free_axes, self._max_distance, 1)
        savings = (
            cell_sizes**2 / 2
            - estimate_pairs(component_offsets)
            - cell_sizes * _CELL_ASSIGNMENT_COST * len(grid_masks)
        )
        should_refine = (savings > 0) & all(grid_masks)
        if should_refine.any():
            groupings = [
                _group_within_cells(members, cell_ids, self._points[members] & mask)
                for mask in grid_masks
            ]
            should_refine &= savings > sum(
                estimate_pairs(subcell_offsets) for _, subcell_offsets in groupings
            )
            for mask, (sorted_members, subcell_offsets) in zip(grid_masks, groupings):
                subcells = _filter_cells(
                    sorted_members,
                    subcell_offsets,
                    should_refine[cell_ids[subcell_offsets[:-1]]],
                )
                self._join(*subcells, [axis for axis in free_axes if not axis & mask])
        candidates = np.where(
            should_refine[cell_ids],
            len(members),
            component_offsets[1:][offsets_to_segment_ids(component_offsets)],
        )
        self._compare(members, candidates, cell_offsets, len(members))

    def _compare(
        self,
        members: np.ndarray,
        candidates: np.ndarray,
        cell_offsets: np.ndarray,
        max_comparisons: int,
    ) -> None:
        """Compare each member with up to ``max_comparisons`` others in its cell and merge matches.

        ``candidates`` holds the position in ``members`` at which each member's scan starts.
        """
        points = self._points[members]
        active = np.arange(len(members))
        cell_ends = cell_offsets[1:][offsets_to_segment_ids(cell_offsets)]
        for _ in range(max_comparisons):
            in_bounds = candidates < cell_ends
            active = active[in_bounds]
            candidates = candidates[in_bounds]
            cell_ends = cell_ends[in_bounds]
            if not len(active):
                return
            is_near = (
                np.bitwise_count(points[active] ^ points[candidates])
                <= self._max_distance
            )
            left = members[active[is_near]]
            right = members[candidates[is_near]]
            hamming = np.bitwise_count(
                self._fingerprints[left] ^ self._fingerprints[right]
            )
            self._unite(
                left[hamming <= self._max_distance],
                right[hamming <= self._max_distance],
            )
            candidates += 1

    def _unite(self, one: np.ndarray, other: np.ndarray) -> None:
        while len(one):
            one, other = self._roots(one), self._roots(other)
            one, other = one[one != other], other[one != other]
            np.minimum.at(self._parents, np.maximum(one, other), np.minimum(one, other))

    def _roots(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while not np.array_equal(roots, ancestors := self._parents[roots]):
            self._parents[members] = roots = ancestors
        return roots
