"""A small, independent pure-Python model of the pruning search, for tests.

It follows the written rules directly: full scans of the alive edges every
round, no bands and no degree shortcuts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict


def h32(*parts) -> int:
    text = "|".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def name(key) -> str:
    return f"{key[0]}|{key[1]}|{key[2]}"


def prune_panel_model(edges, panel_id, threshold, trial=1, seed=42, drop="coin", violating_only=False):
    """Prune one panel.

    ``edges`` maps (key_a, key_b) -> dg for both orientations, keys being
    (target, direction, rank).  Returns (survivors {key: n}, rounds).
    """
    alive = {a for a, _ in edges}
    rounds = 0
    r = 1
    while True:
        live = {(a, b): dg for (a, b), dg in edges.items() if a in alive and b in alive}
        if not live or min(live.values()) >= threshold:
            break
        by_slot = defaultdict(list)
        for (a, b), dg in live.items():
            by_slot[(a[0], a[1])].append((dg, h32(seed, panel_id, trial, r, "pick", name(a), name(b)), name(a), name(b), a, b))
        dropped = set()
        for slot, cands in by_slot.items():
            dg, _, na, nb, a, b = min(cands)
            if violating_only and not dg < threshold:
                continue
            coin_a = h32(seed, panel_id, trial, r, "coin", na, nb) % 2 == 0
            if drop == "rank" and a[2] != b[2]:
                take_a = a[2] > b[2]
            else:
                take_a = coin_a
            dropped.add(a if take_a else b)
        alive -= dropped
        rounds += 1
        r += 1
    live = {(a, b): dg for (a, b), dg in edges.items() if a in alive and b in alive}
    n = defaultdict(int)
    for a, _ in live:
        n[a] += 1
    return dict(n), rounds
