"""Row-bag comparison with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict


def _is_float(v) -> bool:
    return isinstance(v, float)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_float(a) or _is_float(b):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _exact_key(row):
    return tuple(v for v in row if not _is_float(v))


def bag_diff(left: list[tuple], right: list[tuple], rel=1e-9, abs_=1e-9) -> tuple[list, list]:
    """Rows of ``left`` without a match in ``right`` and vice versa. Rows
    are grouped by their non-float values; within a group floats match with
    the tolerance."""
    groups = defaultdict(list)
    for r in right:
        groups[_exact_key(r)].append(r)
    missing = []
    for r in left:
        cands = groups.get(_exact_key(r), [])
        for i, c in enumerate(cands):
            if len(c) == len(r) and all(_close(a, b, rel, abs_) for a, b in zip(r, c)):
                cands.pop(i)
                break
        else:
            missing.append(r)
    extra = [r for g in groups.values() for r in g]
    return missing, extra


def assert_same_bag(left, right, rel=1e-9, abs_=1e-9, show=5):
    missing, extra = bag_diff(list(left), list(right), rel, abs_)
    assert not missing and not extra, (
        f"{len(missing)} rows only in first ({missing[:show]}), {len(extra)} only in second ({extra[:show]})"
    )
