"""Prefix-filter signatures: any two similar sets share at least one (after Wang et al., 2016).

Tokens are sorted by ascending frequency. Classic prefix filtering indexes one more token than a
similar set can be missing, which prunes poorly when even those tokens are frequent. Here tokens are
grouped into frequency classes, and a class of arity ``k`` is indexed by combinations of ``k``
tokens, which are far more selective.

To share no combination of ``n`` such tokens, another set must be missing ``n - k + 1`` of them. The
prefix is extended until these counts sum to more than a similar set can be missing. Frequent
classes are hash-partitioned into cells, with more cells for larger sets. Combinations are formed
only within a cell, which keeps the signature count linear in the set size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.ragged import (
    RaggedArray,
    combine_hashes,
    position_in_run,
    ranges,
    run_starts,
)

# Tokens in up to 16 sets are indexed individually, in up to 1,024 as pairs, the rest as triples.
CLASS_LIMITS = (16, 1_024)

_PREFIX_TOKENS_PER_CELL = 3


def prefix_signatures(
    sets: RaggedArray,
    frequencies: np.ndarray,
    percent: int,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each signature's row, hash and overlap bound, given sorted sets and token frequencies.

    The bound is the maximum overlap with any set for which this is the first shared signature.
    Tokens unique to one set produce no signatures, so a set with enough of them has none at all.
    """
    sizes = sets.lengths
    min_overlap = -(-sizes * percent // 100)
    is_shared = frequencies > 1
    is_shared &= np.repeat(sets.sums(is_shared) >= min_overlap, sizes)
    rows = sets.owners[is_shared]
    tokens = sets.values[is_shared]
    frequencies = frequencies[is_shared]
    order = np.lexsort((frequencies, rows))
    rows, tokens = rows[order], tokens[order]
    arities = np.searchsorted(class_limits, frequencies[order]) + 1

    signatures = [(rows[:0], tokens[:0], sizes[:0])]
    # A pair uses its smaller set's cell count, so generate signatures for each candidate size.
    for level in range(int(sizes.max(initial=0)).bit_length()):
        min_size = 1 << level
        in_level = ((sizes >= min_size) & (min_overlap < 2 * min_size))[rows]
        num_cells = _cell_count(min_size, percent, len(class_limits))
        level_arities = (
            arities[in_level] if num_cells else np.ones(in_level.sum(), np.int64)
        )
        signatures += _generate_signatures(
            rows[in_level], tokens[in_level], level_arities, num_cells, min_overlap
        )
    rows, hashes, max_overlap = map(np.concatenate, zip(*signatures))
    order = np.lexsort((-max_overlap, hashes, rows))
    order = order[run_starts(rows[order]) | run_starts(hashes[order])]
    return rows[order], hashes[order], max_overlap[order]


def _cell_count(size: int, percent: int, num_frequent_classes: int) -> int:
    """Return the cell count per class, capped so that the prefix fits in a set of ``size``."""
    overhead_per_cell = max(num_frequent_classes * (num_frequent_classes + 1) // 2, 1)
    min_overlap = -(-size * percent // 100)
    target_cells = (size - min_overlap) // _PREFIX_TOKENS_PER_CELL + 1
    return min(target_cells, (min_overlap - 1) // overhead_per_cell)


def _generate_signatures(
    rows: np.ndarray,
    tokens: np.ndarray,
    arities: np.ndarray,
    num_cells: int,
    min_overlap: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the signatures for each arity. Tokens must be sorted by row, then frequency."""
    num_cells = max(num_cells, 1)
    max_arity = arities.max(initial=1)
    cell_ids = (rows.astype(np.int64) * max_arity + arities - 1) * num_cells
    cell_ids += (tokens % num_cells).astype(np.int64)
    cell_order = np.argsort(cell_ids, kind="stable")
    rank_in_cell = position_in_run(run_starts(cell_ids[cell_order]))

    ends_combination = np.empty(len(rows), bool)
    ends_combination[cell_order] = rank_in_cell >= arities[cell_order] - 1
    preceding_ends = np.cumsum(ends_combination) - ends_combination
    min_missing = (
        preceding_ends
        - preceding_ends[np.arange(len(rows)) - position_in_run(run_starts(rows))]
    )
    max_overlap = np.bincount(rows)[rows] - min_missing
    in_prefix = ends_combination & (max_overlap >= min_overlap[rows])

    for arity in range(1, max_arity + 1):
        positions = np.flatnonzero((in_prefix & (arities == arity))[cell_order])
        end_indices = cell_order[positions]
        hashes = tokens[end_indices]
        for _ in range(arity - 1):
            num_choices = rank_in_cell[positions]
            positions = ranges(positions - num_choices, num_choices)
            end_indices = np.repeat(end_indices, num_choices)
            hashes = combine_hashes(
                np.repeat(hashes, num_choices), tokens[cell_order[positions]]
            )
        yield rows[end_indices], hashes, max_overlap[end_indices]
