"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def rows_of(result) -> list[tuple]:
    return sorted([tuple(_norm(x) for x in r) for r in result], key=_key)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-9):
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    exact = {}
    for r in expected:
        k = tuple(x for x in r if not isinstance(x, float))
        exact.setdefault(k, []).append(r)
    for g in got:
        k = tuple(x for x in g if not isinstance(x, float))
        candidates = exact.get(k)
        assert candidates, f"unexpected row {g}"
        for i, e in enumerate(candidates):
            if all(close(x, y, rel, abs_) for x, y in zip(g, e)):
                candidates.pop(i)
                break
        else:
            raise AssertionError(f"row {g} differs from {candidates[:2]}")
