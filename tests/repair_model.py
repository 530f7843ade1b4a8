"""A small, independent pure-Python model of gap filling, repair and comparison of one set, for tests.

Primers are ``(target, direction, rank)``; ``energies`` maps a sorted pair of
them to its dg.
"""

from __future__ import annotations

from itertools import combinations


def known_energies(members, energies) -> list:
    """Energies between members, where known."""
    pairs = (tuple(sorted(pair)) for pair in combinations(members, 2))
    return [energies[pair] for pair in pairs if pair in energies]


def cost(slots: dict, energies) -> tuple:
    below = [-8 - dg for dg in known_energies([(*slot, rank) for slot, rank in slots.items()], energies) if dg < -8]
    return len(below), sum(below)


def fill(slots: dict, wanted, valid) -> dict:
    """The slots with each missing one of ``wanted`` given its lowest valid rank, if any."""
    ranks = {slot: [r for *s, r in valid if tuple(s) == slot] for slot in wanted if slot not in slots}
    return slots | {slot: min(own) for slot, own in ranks.items() if own}


def repair(slots: dict, energies, valid, swaps: int = 10) -> dict:
    """Try every replacement of a member in conflict, apply the best, and begin again."""
    for _ in range(swaps):
        trials = []
        for slot, rank in slots.items():
            others = [(*s, r) for s, r in slots.items() if s != slot]
            if any(energies.get(tuple(sorted([(*slot, rank), o])), 0) < -8 for o in others):
                trials += [(cost(slots | {slot: new}, energies), new, slot) for *s, new in valid if tuple(s) == slot and new != rank]
        if not trials or min(trials)[0] >= cost(slots, energies):
            break
        _, new, slot = min(trials)
        slots = slots | {slot: new}
    return slots


def verdict(slots: dict, wanted, energies, self_energies, bounds) -> tuple:
    """``(passed, n_conflicts, worst_dg)`` of a finished set."""
    members = [(*slot, rank) for slot, rank in slots.items()]
    dgs = known_energies(members, energies)

    def holds(kind: str, dg) -> bool:
        return dg is not None and kind in bounds and bounds[kind][0] <= dg <= bounds[kind][1]

    passed = set(wanted) <= slots.keys()
    for m in members:
        cross = [energies[pair] for o in members if o != m and (pair := tuple(sorted([m, o]))) in energies]
        passed = passed and holds("self", self_energies.get(m)) and holds("cross", min(cross, default=None))
    return passed, sum(dg < -8 for dg in dgs), min(dgs, default=None)


def ranking(result: tuple, name) -> tuple:
    """Sort key: passed sets first, then few conflicts, then a high lowest energy, then the name."""
    passed, conflicts, worst = result
    return not passed, conflicts, worst is None, -(worst or 0), name
