"""Groups of similar sets and their token unions, which form the columns of a token-group matrix.

A set's overlap with a group's union is an upper bound on its overlap with any member of the group
(Li, Yu and Koudas, 2021), so most groups can be pruned without comparing their members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Reaching either limit starts a new group, which bounds the memory and cost of comparing two groups.
MAX_MEMBERS = 512
MAX_ENTRIES = 2**18

GROUP_SCHEMA = (
    "group_id BIGINT, crowd BIGINT, family BIGINT, probes ARRAY<BIGINT>, tokens ARRAY<BIGINT>, "
    "set_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, copies ARRAY<BIGINT>, lengths ARRAY<INT>, "
    "entries ARRAY<INT>"
)
LINK_SCHEMA = "set_id BIGINT, lowest_reached BIGINT, n_links BIGINT"

_TOKENS_PER_PRODUCT = 4096


def form_groups(sets: Iterable[dict]) -> Iterator[dict]:
    """Split sets into size-bounded groups that share the same ``crowd`` and ``family``.

    The input must be sorted by those two keys. A group stores the sorted unions of its members'
    ``tokens`` and ``probes``. ``entries`` concatenates each member's indices into the token union,
    and ``lengths`` gives the number of entries per member.
    """
    members = []
    n_entries = 0
    group_key = itemgetter("crowd", "family")
    for member in sets:
        is_full = (
            len(members) == MAX_MEMBERS
            or n_entries + len(member["tokens"]) > MAX_ENTRIES
        )
        if members and (is_full or group_key(member) != group_key(members[0])):
            yield _build_group(members)
            members, n_entries = [], 0
        members.append(member)
        n_entries += len(member["tokens"])
    if members:
        yield _build_group(members)


def _build_group(members: list[dict]) -> dict:
    token_lists = [member["tokens"] for member in members]
    union, entries = np.unique(np.concatenate(token_lists), return_inverse=True)
    probes = [member["tokens"][: member["n_probes"]] for member in members]
    return {
        "group_id": members[0]["set_id"],
        "crowd": members[0]["crowd"],
        "family": members[0]["family"],
        "probes": np.unique(np.concatenate(probes)),
        "tokens": union,
        "set_ids": [member["set_id"] for member in members],
        "sizes": [member["n_shingles"] for member in members],
        "copies": [member["copies"] for member in members],
        "lengths": [len(tokens) for tokens in token_lists],
        "entries": entries.astype(np.int32),
    }


class _Candidates(NamedTuple):
    """Group members that pass the overlap bound, as a sparse matrix over the common tokens."""

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def dense(self, start: int, end: int) -> np.ndarray:
        """Return columns ``[start, end)`` as a dense binary matrix."""
        in_range = (self.columns >= start) & (self.columns < end)
        matrix = np.zeros((len(self.set_ids), end - start), np.float32)
        matrix[self.rows[in_range], self.columns[in_range] - start] = 1
        return matrix


def link_groups(ratio: Fraction, pairs: Iterable[dict]) -> Iterator[dict]:
    """Link ``query`` and ``target`` group members whose Jaccard similarity is at least ``ratio``.

    Yields one row per linked member rather than per link, with the lowest set id in its connected
    component within the two groups and the number of documents it is linked to in that pair.
    """
    for pair in pairs:
        query, target = pair["query"], pair["target"]
        common_tokens, query_indices, target_indices = np.intersect1d(
            query["tokens"], target["tokens"], assume_unique=True, return_indices=True
        )
        queries = _select_candidates(query, query_indices, target["sizes"].min(), ratio)
        if len(queries.set_ids):
            targets = _select_candidates(
                target, target_indices, queries.sizes.min(), ratio
            )
            link_matrix = _compute_link_matrix(
                queries, targets, len(common_tokens), ratio
            )
            is_same_group = query["group_id"] == target["group_id"]
            yield from _summarize_links(link_matrix, queries, targets, is_same_group)


def _select_candidates(
    group: dict, common_indices: np.ndarray, min_size: int, ratio: Fraction
) -> _Candidates:
    """Select the members that overlap the other group's token union enough to reach ``ratio``.

    ``common_indices`` are the positions of the shared tokens in this group's union.
    """
    token_to_column = np.full(len(group["tokens"]), -1)
    token_to_column[common_indices] = np.arange(len(common_indices))
    columns = token_to_column[group["entries"]]
    rows = np.repeat(np.arange(len(group["lengths"])), group["lengths"])
    max_overlaps = np.bincount(rows[columns >= 0], minlength=len(group["lengths"]))
    min_union_sizes = np.maximum(group["sizes"], min_size)
    is_candidate = max_overlaps * ratio.denominator >= min_union_sizes * ratio.numerator
    entry_mask = is_candidate[rows] & (columns >= 0)
    member_fields = [
        group[name][is_candidate] for name in ("set_ids", "sizes", "copies")
    ]
    return _Candidates(
        *member_fields,
        (np.cumsum(is_candidate) - 1)[rows[entry_mask]],
        columns[entry_mask],
    )


def _compute_link_matrix(
    left: _Candidates, right: _Candidates, n_columns: int, ratio: Fraction
) -> np.ndarray:
    overlaps = np.zeros((len(left.set_ids), len(right.set_ids)), np.int64)
    for start in range(0, n_columns, _TOKENS_PER_PRODUCT):
        end = min(start + _TOKENS_PER_PRODUCT, n_columns)
        overlaps += (left.dense(start, end) @ right.dense(start, end).T).astype(
            np.int64
        )
    union_sizes = left.sizes[:, None] + right.sizes - overlaps
    is_different_set = left.set_ids[:, None] != right.set_ids
    return is_different_set & (
        overlaps * ratio.denominator >= union_sizes * ratio.numerator
    )


def _summarize_links(
    link_matrix: np.ndarray, left: _Candidates, right: _Candidates, is_same_group: bool
) -> Iterator[dict]:
    set_ids, nodes = np.unique(
        np.concatenate([left.set_ids, right.set_ids]), return_inverse=True
    )
    left_nodes, right_nodes = np.split(nodes, [len(left.set_ids)])
    link_counts = np.zeros(len(set_ids), np.int64)
    link_counts[left_nodes] = link_matrix @ right.copies
    if not is_same_group:
        link_counts[right_nodes] = left.copies @ link_matrix

    rows, columns = np.nonzero(link_matrix)
    components = np.arange(len(set_ids))
    src = left_nodes[rows]
    dst = right_nodes[columns]
    while (components[src] != components[dst]).any():
        np.minimum.at(components, src, components[dst])
        np.minimum.at(components, dst, components[src])
        components = components[components]
    for node in np.flatnonzero(link_counts):
        component_id = set_ids[components[node]]
        yield {
            "set_id": set_ids[node],
            "lowest_reached": component_id,
            "n_links": link_counts[node],
        }
