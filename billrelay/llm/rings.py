"""Find cycles of document moves between shards that leave every shard's size unchanged."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

#: A directed edge: (source shard, target shard).
Route = tuple[int, int]


def find_cycles(
    pending_moves: Mapping[Route, int],
) -> Iterator[tuple[list[Route], int]]:
    """Yield each cycle's edges and bottleneck move count until the remaining ``pending_moves`` are acyclic.

    A depth-first search follows the highest-count edges, canceling a cycle when it revisits a shard on its path and
    backtracking at dead ends. Both cases remove an edge, so the running time does not depend on the move counts.
    """
    graph: dict[int, dict[int, int]] = defaultdict(dict)
    for count, (shard, target) in sorted(
        (count, route) for route, count in pending_moves.items() if count > 0
    ):
        graph[shard][target] = count
    for start in sorted(graph):
        path, positions = [start], {start: 0}
        while graph[start]:
            target = next(reversed(graph[path[-1]]), None)
            if target is None:
                dead_end = path.pop()
                del positions[dead_end], graph[path[-1]][dead_end]
            elif target not in positions:
                positions[target] = len(path)
                path.append(target)
            else:
                cycle = list(pairwise([*path[positions[target] :], target]))
                yield cycle, _cancel_cycle(cycle, graph)
                while path[-1] != target:
                    del positions[path.pop()]


def _cancel_cycle(cycle: list[Route], graph: dict[int, dict[int, int]]) -> int:
    count = min(graph[shard][target] for shard, target in cycle)
    for shard, target in cycle:
        graph[shard][target] -= count
        if not graph[shard][target]:
            del graph[shard][target]
    return count
