"""Helpers for composing Spark SQL expressions.

Wide projections are built as SQL strings: Spark receives each expression in a single call, whereas a
tree of ``Column`` objects would need a JVM round trip for every node.
"""

from __future__ import annotations

import math
import numbers
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .,:/()+=-]*")


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal.

    Floats become doubles rather than decimals. Strings with special characters are hex-encoded
    to prevent SQL injection through values derived from the data.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, numbers.Integral):
        text = str(value)
    elif math.isfinite(value):
        text = f"{float(value)!r}D"
    else:
        text = f"double('{float(value)}')"
    return f"({text})" if text.startswith("-") else text


def literals(values: Iterable[str | float | None]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def array(items: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(items)})"


def literal_at(values: Iterable[str | float | None], index: str) -> str:
    """Return the literal at a zero-based index, or null if the index is out of bounds."""
    return f"get(array({literals(values)}), {index})"


def position_in(value: str, candidates: Iterable[str]) -> str:
    """Return the one-based position of ``value`` in ``candidates``, or 0 if it is null or not found."""
    candidates = list(candidates)
    return (
        f"int(coalesce(array_position(array({literals(candidates)}), {value}), 0))"
        if candidates
        else "0"
    )


def lookup(
    key: str, mapping: Mapping[str, str | float], default: str | float | None = None
) -> str:
    """Look up ``key`` in a small constant mapping, returning ``default`` if it is null or not found."""
    return literal_at([default, *mapping.values()], position_in(key, mapping))


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs. The first match applies."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def total(terms: Iterable[str]) -> str:
    """Sum expressions, splitting long sums recursively to limit expression tree depth."""
    terms = list(terms)
    if len(terms) <= 16:
        return f"({' + '.join(terms) or '0D'})"
    midpoint = len(terms) // 2
    return f"({total(terms[:midpoint])} + {total(terms[midpoint:])})"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )
