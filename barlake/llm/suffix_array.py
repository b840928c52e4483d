"""Suffix arrays by grouping, without recursion or renaming.

Suffixes are grouped by their longest Lyndon prefix. Groups are finished from
the highest down: each member points to the nearest earlier suffix in a lower
group, whose own prefix it thereby extends, so pointed-to suffixes move up to
new groups. Within a group, suffixes are ordered as the smaller suffixes that
follow their prefixes, which one pass from the smallest suffix up emits.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order; a prefix comes before what it begins."""
    n = len(text)
    members: dict[int, set[int]] = {}
    lower: dict[int, int] = {}  # the next group below, -1 below the lowest
    upper: dict[int, int] = {}
    group = [0] * n
    names = {c: k for k, c in enumerate(sorted(set(text)))}
    for i, c in enumerate(text):
        group[i] = names[c]
        members.setdefault(names[c], set()).add(i)
    for k in names.values():
        lower[k], upper[k] = k - 1, k + 1
    top, fresh = len(names), len(names) + 1
    lower[top] = top - 1
    previous, done = [-1] * n, [False] * n
    finished: list[list[int]] = []

    g = lower[top]
    while g >= 0:
        own = sorted(members[g])
        finished.append(own)
        extended: Counter[int] = Counter()
        for i in own:
            done[i] = True
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                extended[j] += 1
        moves = defaultdict(list)
        for j, times in extended.items():
            moves[times, group[j]].append(j)
        for (_, old), moved in sorted(moves.items(), reverse=True):  # each new group right above its old one
            if len(moved) == len(members[old]):
                # nothing stays behind, and what moved on earlier is already above
                continue
            members[old].difference_update(moved)
            members[fresh] = set(moved)
            for j in moved:
                group[j] = fresh
            above = upper[old]
            lower[fresh], upper[fresh], upper[old], lower[above] = old, above, fresh, fresh
            fresh += 1
        g = lower[g]

    place, at = [0] * n, 0  # where the next suffix of each group goes, kept at the group's first member
    head = [0] * n
    for own in reversed(finished):
        place[own[0]] = at
        for i in own:
            head[i] = own[0]
        at += len(own)
    order, put = [-1] * n, [False] * n

    def follow(j: int) -> None:
        """Place the suffixes whose next smaller one has just been read."""
        while j >= 0 and not put[j]:
            order[place[head[j]]] = j
            place[head[j]] += 1
            put[j] = True
            j = previous[j]

    follow(n - 1)
    for k in range(n):
        follow(order[k] - 1)
    return order
