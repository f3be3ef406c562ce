"""Minimum-cost binary labelling of the nodes of a small graph, using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the sink side.

    A positive terminal capacity connects the source to the node; a negative one connects the node to the sink.
    Cutting an edge ``(a, b, capacity)`` costs its capacity. Flow is pushed along shortest augmenting paths.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                # The sink is unreachable from every visited node, and later augmentations can't change that.
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
            excess[start] -= flow
            excess[end] += flow
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], on_source_side: list[bool]
) -> tuple[dict, int | None]:
    """Run a breadth-first search from ``start`` for the nearest node with residual capacity to the sink.

    Return the predecessor map of visited nodes and the node found, or ``None`` in its place if none is reachable.
    """
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
