"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(actual, expected, limit: int = 5) -> str:
    a, e = as_multiset(actual), as_multiset(expected)
    if a == e:
        return ""
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return f"{sum(a.values())} rows vs {sum(e.values())} expected; extra {extra}; missing {missing}"
