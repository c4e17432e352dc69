"""Non-recursive suffix array construction by grouping (GSACA).

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction", 2016.
The first phase groups suffixes by their longest Lyndon prefix, and the second sorts within each
group. Both phases are sequential within a string, so the work is vectorized across strings: each
NumPy step advances every string by one group or one suffix.

All strings are concatenated into one array, each preceded by a sentinel smaller than any byte and
terminated by the next string's sentinel. A group is identified by its starting rank.
"""

from __future__ import annotations

import numpy as np

from pressbox.llm.arrays import sizes_to_offsets, changes, concat_ranges


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all strings, as positions in ``data``."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    symbol_offsets = offsets + np.arange(len(offsets))
    order = _sort_within_groups(
        *_build_lyndon_groups(symbols, symbol_offsets), symbol_offsets
    )
    preceding_sentinels = np.arange(1, len(offsets)).repeat(np.diff(offsets))
    return np.delete(order, symbol_offsets[:-1]) - preceding_sentinels


def _build_lyndon_groups(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group and the end of its Lyndon prefix (its next smaller suffix).

    Groups are processed in descending order. ``prev_pos`` and ``next_pos`` form a doubly linked
    list of positions in unprocessed groups, so a member of the highest group is preceded either by
    its previous smaller suffix (its parent) or by another member. The parent appends the members'
    prefixes to its own and moves to a new group just above its old one. Longer extensions rank
    higher.
    """
    num_symbols = len(symbols)
    positions = np.arange(num_symbols + 1)
    first_symbol = (np.arange(len(offsets) - 1) << 9).repeat(np.diff(offsets)) | symbols
    order = first_symbol.argsort()
    rank = np.empty_like(order)
    group_size = np.zeros_like(order)
    group = np.full(num_symbols + 1, -1)
    starts, counts = _find_runs(first_symbol[order])
    rank[order], group_size[starts], group[order] = (
        positions[:-1],
        counts,
        starts.repeat(counts),
    )
    prev_pos, next_pos = positions - 1, positions + 1

    lower, upper = offsets[:-1], offsets[1:]
    while True:
        is_active = upper > lower + 1
        lower, upper = lower[is_active], upper[is_active]
        if not len(upper):
            return group[:-1], next_pos[:-1]
        upper = group[order[upper - 1]]
        sizes = group_size[upper]
        members = order[concat_ranges(upper, sizes)]
        member_groups = upper.repeat(sizes)

        chained = members[group[prev_pos[members]] == member_groups]
        while len(chained):
            prev_pos[chained] = prev_pos[prev_pos[chained]]
            chained = chained[group[prev_pos[chained]] == group[chained]]
        chain_tails = members[group[next_pos[members]] != member_groups]
        parents = prev_pos[chain_tails]
        ends = next_pos[chain_tails]
        sort_keys = group[parents] << 32 | ends - next_pos[parents]
        next_pos[parents], prev_pos[ends] = ends, parents

        key_order = sort_keys.argsort()
        parents = parents[key_order]
        sort_keys = sort_keys[key_order]
        starts, move_counts = _find_runs(sort_keys >> 32)
        old_groups = sort_keys[starts] >> 32
        group_size[old_groups] -= move_counts
        split_ranks = old_groups + group_size[old_groups]
        new_ranks = concat_ranges(split_ranks, move_counts)
        split_ranks = split_ranks.repeat(move_counts)
        starts, counts = _find_runs(sort_keys)
        new_groups = new_ranks[starts]
        group_size[new_groups], group[parents] = counts, new_groups.repeat(counts)

        displaced = order[new_ranks]
        vacated_ranks = rank[parents]
        displaced = displaced[group[displaced] < split_ranks]
        vacated_ranks = vacated_ranks[vacated_ranks < split_ranks]
        order[vacated_ranks], rank[displaced] = displaced, vacated_ranks
        order[new_ranks], rank[parents] = parents, new_ranks


def _sort_within_groups(
    group: np.ndarray, prefix_end: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sort each group by the suffix that follows its members' common prefix (induced sorting).

    That suffix is always smaller, so suffixes are visited in ascending order. Each visit assigns
    the suffixes whose prefix ends at that position the next free rank in their groups.
    """
    dependents = prefix_end.argsort(kind="stable")
    counts = np.bincount(prefix_end, minlength=len(group) + 1)
    dependent_offsets = sizes_to_offsets(counts)
    dependent_groups = group[dependents]
    order = np.empty_like(group)
    next_free_rank = np.arange(len(group))

    length_order = np.diff(offsets).argsort()
    string_starts = offsets[:-1][length_order]
    current = offsets[1:][length_order]
    lengths = current - string_starts
    for step, num_finished in enumerate(
        lengths.searchsorted(np.arange(lengths.max(initial=0)) + 2), 1
    ):
        induced = concat_ranges(dependent_offsets[current], counts[current])
        groups = dependent_groups[induced]
        ranks = next_free_rank[groups]
        order[ranks], next_free_rank[groups] = dependents[induced], ranks + 1
        current = order[string_starts[num_finished:] + step]
    return order


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = changes(values).nonzero()[0]
    return starts, np.concatenate([starts[1:], [len(values)]]) - starts
