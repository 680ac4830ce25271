"""Plain-Python independent implementations used as independent checks."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict


def md5_hex(*parts) -> str:
    return hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()


def candidates(rows):
    return sorted({(min(a, b), max(a, b)) for a, b in rows if a != b})


def degrees(rows):
    deg = Counter()
    for a, b in rows:
        deg[a] += 1
        deg[b] += 1
    return deg


def greedy_sweep(rows, seed=42, bucketed=False):
    """Sequential greedy: scan candidates in degree order, take a pair when both ends are free."""
    import math

    deg = degrees(rows)

    def prio(u, v):
        p = min(deg[u], deg[v])
        return math.floor(math.log2(p)) if bucketed else p

    order = sorted(candidates(rows), key=lambda e: (prio(*e), md5_hex(seed, *e), e[0], e[1]))
    used, out = set(), []
    for u, v in order:
        if u not in used and v not in used:
            used |= {u, v}
            out.append((u, v))
    return sorted(out)


def luby_rounds(rows, seed=42, max_rounds=50):
    """Round-by-round Luby: every vertex picks its best live candidate; mutual picks match."""
    live = set(candidates(rows))
    out = []
    for r in range(max_rounds):
        if not live:
            break
        best = {}
        for u, v in live:
            key = (md5_hex(seed, r, u, v), u, v)
            for x in (u, v):
                if x not in best or key > best[x][0]:
                    best[x] = (key, (u, v))
        won = {e for x, (k, e) in best.items() if best[e[0]][1] == e and best[e[1]][1] == e}
        out += [(u, v, r + 1) for u, v in won]
        gone = {x for e in won for x in e}
        live = {(u, v) for u, v in live if u not in gone and v not in gone}
    return sorted(out)


def components(rows):
    adj = defaultdict(set)
    for a, b in rows:
        adj[a].add(b)
        adj[b].add(a)
    comp, side, odd = {}, {}, {}
    for s in sorted(adj):
        if s in comp:
            continue
        comp[s], side[s], stack, bad = s, 0, [s], False
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in comp:
                    comp[y], side[y] = s, 1 - side[x]
                    stack.append(y)
                elif side[y] == side[x]:
                    bad = True
        odd[s] = bad
    return {v: (comp[v], None if odd[comp[v]] else side[v]) for v in comp}


def is_valid_maximal(rows, pairs):
    used = Counter(x for p in pairs for x in p)
    if any(c > 1 for c in used.values()):
        return False
    cand = set(candidates(rows))
    if not set(pairs) <= cand:
        return False
    return all(u in used or v in used for u, v in cand)
