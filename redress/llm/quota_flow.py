"""Solvers for data mixing: per-source targets and the min-cost flow that meets them."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases during each pass over a pattern.
COST_STEPS_PER_PASS = 8


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, redistributing any excess over ``max_repeats`` * source size."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("a weight is negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, sizes), key=lambda s: sizes[s] / exact_weights[s]
    ):
        share = remaining_budget * exact_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_repeats * sizes[source]))
        remaining_budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def min_cost_max_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, dict[Pattern, int]]:
    """Solve a min-cost max-flow for the number of words each source takes from each pattern.

    A pattern supplies its words in steps of increasing cost, up to ``max_repeats`` times its
    capacity, and the edges to its sources have zero cost. The cheapest augmenting path therefore
    starts at the cheapest step with residual capacity, so successive shortest paths visit the steps
    in order.
    """
    flow: dict[Source, dict[Pattern, int]] = defaultdict(dict)
    unmet_quotas = defaultdict(int, quotas)
    supplied = dict.fromkeys(capacities, 0)
    # Sources with no path to an unmet quota. Adding more flow never creates such a path.
    blocked_sources: set[Source] = set()
    for step in range(1, max_repeats * COST_STEPS_PER_PASS + 1):
        for pattern, capacity in capacities.items():
            limit = capacity * step // COST_STEPS_PER_PASS
            while supplied[pattern] < limit and (
                path := _find_augmenting_path(
                    pattern, flow, unmet_quotas, blocked_sources
                )
            ):
                reverse_edges = [
                    (source, next_pattern)
                    for (_, source), (next_pattern, _) in zip(path, path[1:])
                ]
                last_source = path[-1][1]
                bottleneck = min(
                    limit - supplied[pattern],
                    unmet_quotas[last_source],
                    *(flow[s][p] for s, p in reverse_edges),
                )
                for edge_pattern, source in path:
                    flow[source][edge_pattern] = (
                        flow[source].get(edge_pattern, 0) + bottleneck
                    )
                for source, edge_pattern in reverse_edges:
                    flow[source][edge_pattern] -= bottleneck
                supplied[pattern] += bottleneck
                unmet_quotas[last_source] -= bottleneck
    return flow


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Mapping[Pattern, int]],
    unmet_quotas: Mapping[Source, int],
    blocked_sources: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find the shortest path of (pattern, source) edges to an unmet quota by breadth-first search.

    Each edge frees up words for the next. If no path exists, add the visited sources to
    ``blocked_sources`` and return an empty list.
    """
    paths: dict[Source, list[tuple[Pattern, Source]]] = {}
    queue = deque([(start, [])])
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source in paths or source in blocked_sources:
                continue
            paths[source] = [*path, (pattern, source)]
            if unmet_quotas[source]:
                return paths[source]
            queue.extend(
                (next_pattern, paths[source])
                for next_pattern, n in flow[source].items()
                if n
            )
    blocked_sources.update(paths)
    return []
