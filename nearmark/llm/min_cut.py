"""Optimal binary labelling of a graph's nodes, solved as a minimum cut using augmenting paths."""

from __future__ import annotations

from collections.abc import Iterable


def min_cut_source_side(
    gains: Iterable[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total ``gains`` minus the weights of the cut ``edges`` (a, b, weight).

    A positive gain is a capacity from the source, and a negative gain a capacity to the sink. Flow is pushed from each
    node in turn along shortest residual paths. When a search fails, the nodes it visited can never reach the sink, so
    they are assigned to the source side and skipped in later searches. On ties, the smallest selection is returned.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        parent, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((parent[node], node))
                    node = parent[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in parent
                    and not on_source_side[neighbour]
                ):
                    parent[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            on_source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
