"""Plan byte transfers between shards by solving a minimum-cost flow problem."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from tailwatch.errors import ConfigError


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. No data moves if the two are the same."""

    old_shard: int
    new_shard: int
    n_bytes: int


@dataclass(eq=False, repr=False, slots=True)
class _Arc:
    head: Hashable
    room: int
    cost: int
    reverse: "_Arc | None" = None

    @property
    def flow(self) -> int:
        return self.reverse.room


class _FlowNetwork:
    """Successive shortest paths solver. Each phase saturates all paths of equal cost and length."""

    def __init__(self):
        self._arcs = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> _Arc:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.reverse)
        return arc

    def send_all(self, source: Hashable, sink: Hashable) -> None:
        while sink in (distance := self._distances(source)):
            admissible_arcs = {
                node: [
                    a
                    for a in self._arcs[node]
                    if distance.get(a.head) == (c + a.cost, n + 1)
                ]
                for node, (c, n) in distance.items()
            }
            self._saturate(admissible_arcs, source, sink)

    def _distances(self, source: Hashable) -> dict:
        distance = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, n_arcs = distance[node]
            for arc in self._arcs[node]:
                new_distance = cost + arc.cost, n_arcs + 1
                if arc.room and (
                    arc.head not in distance or new_distance < distance[arc.head]
                ):
                    distance[arc.head] = new_distance
                    queue.append(arc.head)
        return distance

    @staticmethod
    def _saturate(admissible_arcs: dict, source: Hashable, sink: Hashable) -> None:
        path = []
        while admissible_arcs[source]:
            node = path[-1].head if path else source
            if node == sink:
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.reverse.room += bottleneck
                path = []
            elif not admissible_arcs[node]:
                admissible_arcs[path.pop().reverse.head].pop()
            elif admissible_arcs[node][-1].room:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()


def allocate_proportionally(total: int, capacities: Sequence[float]) -> list[int]:
    """Split `total` into integers in proportion to the capacities."""
    if not capacities or min(capacities) < 0 or not any(capacities):
        raise ConfigError("capacities must not be negative, and one must be positive")
    bounds = list(accumulate(map(Fraction, capacities), initial=0))
    return [
        high - low for low, high in pairwise(total * b // bounds[-1] for b in bounds)
    ]


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Assign old shards' bytes to new shards with the given capacities, minimising bytes moved.

    Ties are broken by minimising cross-zone traffic (a zone is a rack or region, for example).
    Transfers are routed through one hub per zone and one cross-zone hub, so the network has a few
    arcs per shard rather than one per pair of shards.
    """
    total, zones, network = sum(sizes.values()), zones or {}, _FlowNetwork()
    if total > sum(capacities):
        raise ConfigError(f"{total} bytes do not fit into {sum(capacities)}")
    in_place_arcs = {}
    outbound_arcs = defaultdict(dict)
    inbound_arcs = defaultdict(dict)

    def get_hub_costs(shard: int) -> dict:
        return {("zone", zones.get(shard)): 1, "between zones": 2}

    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size)
        if shard < len(capacities):
            in_place_arcs[shard] = network.add(("old", shard), ("new", shard), size)
        for hub, cost in get_hub_costs(shard).items():
            outbound_arcs[hub][shard] = network.add(("old", shard), hub, size, cost)
    for shard, capacity in enumerate(capacities):
        network.add(("new", shard), "sink", capacity)
        for hub in get_hub_costs(shard):
            inbound_arcs[hub][shard] = network.add(hub, ("new", shard), capacity)
    network.send_all("source", "sink")

    transfers = [
        Transfer(shard, shard, arc.flow)
        for shard, arc in in_place_arcs.items()
        if arc.flow
    ]
    for hub, sender_arcs in outbound_arcs.items():
        demands = deque(
            (shard, arc.flow) for shard, arc in inbound_arcs[hub].items() if arc.flow
        )
        for sender, arc in sender_arcs.items():
            supply = arc.flow
            while supply:
                receiver, demand = demands.popleft()
                transfers.append(Transfer(sender, receiver, min(supply, demand)))
                if demand > supply:
                    demands.appendleft((receiver, demand - supply))
                supply -= transfers[-1].n_bytes
    return transfers
