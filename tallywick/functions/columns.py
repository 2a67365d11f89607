"""General column helpers for aliasing, map lookups and rounding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return named(**{column: f"sum(`{column}`)" for column in columns})


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup(key: str, mapping: Mapping[str, float]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    entries = (
        f"{text_literal(name)}, {float(value)}D" for name, value in mapping.items()
    )
    return F.expr(f"try_element_at(map({', '.join(entries)}), {key})")


def round_half_even(value: str, decimals: int) -> Column:
    """Round as NumPy does: scale the double, round half to even, then scale back.

    ``bround`` converts via a decimal string instead, so it rounds 0.5015 to 0.502, not 0.501.
    """
    return F.expr(f"rint(({value}) * 1e{decimals}) / 1e{decimals}")
