"""Brute-force reference implementations of connected components and frequent itemset mining."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable


def find_component_labels(groups: Iterable[Collection[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component. Nodes that share a group are connected."""
    groups = list(groups)
    labels = {node: node for group in groups for node in group}
    while unconverged_groups := [
        group for group in groups if len({labels[node] for node in group}) > 1
    ]:
        for group in unconverged_groups:
            labels.update(dict.fromkeys(group, min(labels[node] for node in group)))
    return labels


def count_frequent_sets(
    baskets: Collection[set[int]], min_support_count: int, prefix: tuple = ()
) -> dict[tuple, int]:
    """Count frequent itemsets of two or more items that extend ``prefix``. Every basket must contain ``prefix``."""
    itemset_counts = {}
    for item, count in Counter(item for basket in baskets for item in basket).items():
        if count >= min_support_count and (not prefix or item > prefix[-1]):
            if prefix:
                itemset_counts[(*prefix, item)] = count
            itemset_counts |= count_frequent_sets(
                [basket for basket in baskets if item in basket],
                min_support_count,
                (*prefix, item),
            )
    return itemset_counts
