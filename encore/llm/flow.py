"""Minimum-cost flow from sources to sinks, using successive shortest paths.

Shards with identical transfer costs are merged into one node before solving, and the resulting flow
is then distributed among them. Solver time scales with the number of sites rather than shards.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

import numpy as np

from encore.errors import InputError

Site = Callable[[int], Hashable]
Cost = Callable[[Hashable, Hashable], int]


class _Node(NamedTuple):
    """A site's supply or capacity: either the resident part (bytes that fit in place) or the rest."""

    site: Hashable
    is_resident: bool


def _shortest_augmenting_path(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray, flow: np.ndarray
):
    """Return the sources and sinks on the cheapest path to a sink with spare capacity, in reverse.

    The path adds flow from `sources[i]` to `sinks[i]` and cancels flow from `sources[i]` to
    `sinks[i + 1]`. Reverse arcs have negative cost, so distances are computed with Bellman-Ford.
    """
    source_dist = np.where(supply > 0, 0.0, np.inf)
    prev_sink = np.full(len(supply), -1)
    sink_dist = np.full(len(capacity), np.inf)
    prev_source = np.full(len(capacity), -1)
    while (
        improved := (forward := source_dist[:, None] + cost).min(axis=0) < sink_dist
    ).any():
        sink_dist, prev_source[improved] = (
            forward.min(axis=0),
            forward.argmin(axis=0)[improved],
        )
        backward = np.where(flow > 0, sink_dist - cost, np.inf)
        improved = backward.min(axis=1) < source_dist
        source_dist[improved], prev_sink[improved] = (
            backward.min(axis=1)[improved],
            backward.argmin(axis=1)[improved],
        )
    sources = []
    sinks = []
    sink = np.where(capacity > 0, sink_dist, np.inf).argmin()
    while sink >= 0:
        sources.append(prev_source[sink])
        sinks.append(sink)
        sink = prev_sink[sources[-1]]
    return sources, sinks


def min_cost_flow(supplies, capacities, unit_costs) -> np.ndarray:
    """Return the source (row) by sink (column) flow matrix that routes all supply at minimum cost.

    All values must be non-negative integers.
    """
    supply = np.array(supplies, np.int64)
    capacity = np.array(capacities, np.int64)
    cost = np.array(unit_costs, np.int64).reshape(len(supply), len(capacity))
    if (cost < 0).any() or (capacity < 0).any() or supply.sum() > capacity.sum():
        raise InputError(
            "capacities must hold all the supply, and no figure may be negative"
        )
    flow = np.zeros(cost.shape, np.int64)

    def augment(sources: list[int], sinks: list[int]) -> None:
        amount = min(
            supply[sources[-1]], capacity[sinks[0]], *flow[sources[:-1], sinks[1:]]
        )
        flow[sources, sinks] += amount
        flow[sources[:-1], sinks[1:]] -= amount
        supply[sources[-1]] -= amount
        capacity[sinks[0]] -= amount

    for source, sink in np.argwhere(cost == 0):
        augment([source], [sink])
    while supply.any():
        augment(*_shortest_augmenting_path(supply, capacity, cost, flow))
    return flow


def _group_shards_by_node(
    amounts: Mapping[int, int], opposite_amounts: Mapping[int, int], get_site: Site
) -> dict[_Node, deque[list[int]]]:
    """Group shards by node as [shard, share] pairs, in ascending shard order."""
    nodes = defaultdict(deque)
    for shard, amount in sorted(amounts.items()):
        resident = min(amount, opposite_amounts.get(shard, 0))
        for is_resident, share in ((True, resident), (False, amount - resident)):
            if share:
                nodes[_Node(get_site(shard), is_resident)].append([shard, share])
    return nodes


def min_cost_transfers(
    sizes: Mapping[int, int], capacities: Mapping[int, int], cost: Cost, get_site: Site
) -> dict[int, Counter]:
    """Return the bytes each source shard retains or sends to other shards in a minimum-cost flow.

    Retaining bytes is free. Moving a byte to another shard incurs the `cost` between their sites.
    """
    if min([*sizes.values(), *capacities.values()], default=0) < 0:
        raise InputError("sizes and capacities cannot be negative")
    sources = _group_shards_by_node(sizes, capacities, get_site)
    sinks = _group_shards_by_node(capacities, sizes, get_site)

    def is_in_place(source: _Node, sink: _Node) -> bool:
        return source == sink and source.is_resident

    def sum_by_node(nodes: Mapping[_Node, deque]) -> list[int]:
        return [sum(share for _, share in shards) for shards in nodes.values()]

    arcs = [(source, sink) for source in sources for sink in sinks]
    costs = [
        0 if is_in_place(source, sink) else cost(source.site, sink.site)
        for source, sink in arcs
    ]
    flow = (
        min_cost_flow(sum_by_node(sources), sum_by_node(sinks), costs).ravel().tolist()
    )
    transfers = {shard: Counter() for shard in sizes}
    # Allocate in-place flow first, while the source and sink shard queues are still aligned.
    for (source, sink), remaining in sorted(
        zip(arcs, flow), key=lambda arc_flow: not is_in_place(*arc_flow[0])
    ):
        source_shards = sources[source]
        sink_shards = sinks[sink]
        while remaining:
            amount = min(remaining, source_shards[0][1], sink_shards[0][1])
            transfers[source_shards[0][0]][sink_shards[0][0]] += amount
            remaining -= amount
            for shards in (source_shards, sink_shards):
                shards[0][1] -= amount
                if not shards[0][1]:
                    shards.popleft()
    return transfers
