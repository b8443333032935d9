"""Row comparison helpers for tests: order-free, float- and JSON-tolerant."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        s = v.strip()
        if s[:1] in "{[" and s[-1:] in "}]":
            try:
                return json.dumps(json.loads(s), sort_keys=True)
            except ValueError:
                return v
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def same_rows(got, want) -> tuple[bool, str]:
    a, b = normalize(got), normalize(want)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for i, (p, q) in enumerate(zip(x, y)):
                if isinstance(p, float) and isinstance(q, (int, float)) and q is not None:
                    if math.isclose(p, q, rel_tol=1e-7, abs_tol=1e-9):
                        continue
                if p != q:
                    return False, f"first difference in column {i}: {x} vs {y}"
    return True, ""
