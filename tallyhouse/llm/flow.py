"""Allocate per-source word quotas and fill them from overlapping sources with min-cost flow.

These functions operate on one aggregate per membership pattern, not on individual documents.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping

Source = str | None
SourceSet = tuple[Source, ...]

# Width of a cost tier, in epochs. A pattern's marginal cost per word increases with each tier.
EPOCH_STEP = 0.125

_EPSILON = 1e-6


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap.

    Sources with a zero or missing weight get 0. If all others are capped, the rest is unallocated.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight is negative.")
    shares = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


def solve_min_cost_flow(
    supply: Mapping[SourceSet, float], quotas: Mapping[Source, float], max_epochs: float
) -> dict[tuple[SourceSet, Source], float]:
    """Return the word count for each (pattern, source) arc in a minimum-cost maximum flow.

    A pattern supplies its words up to `max_epochs` times, at a cost that is convex in the number
    of epochs. All other arcs have zero cost, so the successive shortest path algorithm reduces to
    visiting supply tiers in cost order and augmenting from each until no path remains.
    """
    remaining_quotas = dict(quotas)
    inflow: dict[Source, dict[SourceSet, float]] = {source: {} for source in quotas}
    used_supply = dict.fromkeys(supply, 0.0)
    for tier in range(1, math.ceil(max_epochs / EPOCH_STEP) + 1):
        epochs = min(tier * EPOCH_STEP, max_epochs)
        for pattern in list(used_supply):
            while (
                residual := epochs * supply[pattern] - used_supply[pattern]
            ) > _EPSILON:
                if not (
                    path := _find_augmenting_path(pattern, inflow, remaining_quotas)
                ):
                    del used_supply[pattern]
                    break
                reverse_arcs = [
                    (next_pattern, source)
                    for (_, source), (next_pattern, _) in zip(path, path[1:])
                ]
                target = path[-1][1]
                flow = min(
                    residual,
                    remaining_quotas[target],
                    *(inflow[dst][supplier] for supplier, dst in reverse_arcs),
                )
                for supplier, dst in path:
                    inflow[dst][supplier] = inflow[dst].get(supplier, 0.0) + flow
                for supplier, dst in reverse_arcs:
                    inflow[dst][supplier] -= flow
                used_supply[pattern] += flow
                remaining_quotas[target] -= flow
    return {
        (pattern, source): flow
        for source, flow_by_pattern in inflow.items()
        for pattern, flow in flow_by_pattern.items()
        if flow > _EPSILON
    }


def _find_augmenting_path(
    start: SourceSet,
    inflow: Mapping[Source, Mapping[SourceSet, float]],
    remaining_quotas: Mapping[Source, float],
) -> list[tuple[SourceSet, Source]]:
    """Find the shortest path to an unmet quota by BFS. Each arc frees supply for the next one."""
    queue = deque([(start, source)] for source in start)
    visited = set(start)
    while queue:
        path = queue.popleft()
        source = path[-1][1]
        if remaining_quotas[source] > _EPSILON:
            return path
        for supplier, flow in inflow[source].items():
            if flow > _EPSILON:
                queue.extend(
                    [*path, (supplier, dst)] for dst in supplier if dst not in visited
                )
                visited.update(supplier)
    return []
