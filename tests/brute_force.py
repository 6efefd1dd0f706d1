"""Brute-force reference implementations of the graph operators."""

from collections.abc import Hashable, Iterable


def connected_groups(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    group_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if group_by_node[src] is not group_by_node[dst]:
            merged = group_by_node[src] | group_by_node[dst]
            group_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(group)
        for group in {id(group): group for group in group_by_node.values()}.values()
    }


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions
