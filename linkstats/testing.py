"""Helpers to compare a job's result with rows computed another way."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def normalized_rows(rows: Iterable[Sequence], digits: int = 6) -> Counter:
    """Rows as a multiset of hashable, rounded tuples."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(result: DataFrame, expected_rows: Iterable[Sequence], expected_columns: Sequence[str], digits: int = 6) -> list[str]:
    """Differences between a DataFrame and expected rows (empty when equal as multisets)."""
    problems = []
    if list(result.columns) != list(expected_columns):
        problems.append(f"columns {result.columns} != {list(expected_columns)}")
        return problems
    got = normalized_rows(result.collect(), digits)
    want = normalized_rows(expected_rows, digits)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        problems.append(f"{sum(got.values())} rows vs {sum(want.values())} expected; missing {missing}; extra {extra}")
    return problems
