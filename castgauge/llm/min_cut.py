"""Optimal binary labelling of a graph via minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the total gain of the True nodes minus the total weight of the cut edges.

    A positive gain is a source-to-node capacity, a negative gain is a node-to-sink capacity, and an edge (a, b, weight)
    has capacity `weight` in both directions. After computing the maximum flow with Dinic's algorithm, nodes still
    reachable from the source are labelled True. Ties are broken in favour of the labelling with the fewest True nodes.
    """
    supply = list(gains)
    residual = [{} for _ in supply]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    while True:
        level = _levels(supply, residual)
        if not any(supply[node] < 0 for node in level):
            return [node in level for node in range(len(supply))]
        successors = {
            node: [
                other for other in residual[node] if level.get(other) == level[node] + 1
            ]
            for node in level
        }
        for source in level:
            _push_blocking_flow(source, supply, residual, successors)


def _levels(supply: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(supply) if amount > 0]
    level = dict.fromkeys(queue, 0)
    for node in queue:
        for other, capacity in residual[node].items():
            if capacity and other not in level:
                level[other] = level[node] + 1
                queue.append(other)
    return level


def _push_blocking_flow(
    source: int,
    supply: list[int],
    residual: list[dict[int, int]],
    successors: dict[int, list[int]],
) -> None:
    """Push a node's supply through the level graph until it is exhausted or blocked, pruning dead-end edges."""
    path = [source]
    while path and supply[source] > 0:
        node = path[-1]
        if supply[node] < 0:
            path_edges = list(zip(path, path[1:]))
            bottleneck = min(
                supply[source], -supply[node], *(residual[a][b] for a, b in path_edges)
            )
            supply[source] -= bottleneck
            supply[node] += bottleneck
            for a, b in path_edges:
                residual[a][b] -= bottleneck
                residual[b][a] += bottleneck
            path = [source]
        elif not successors[node]:
            path.pop()
            if path:
                successors[path[-1]].pop()
        elif residual[node][successors[node][-1]]:
            path.append(successors[node][-1])
        else:
            successors[node].pop()
