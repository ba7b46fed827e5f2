"""Rounding and NULL handling on exact decimals.

``Column.round`` on a decimal rounds half away from zero and ``bround`` half to even; both stay
exact, unlike rounding a double. Results are cast to ``decimal(38, places)`` so every output has
one stable type whatever the input precision.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

VAT = Decimal("1.2")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def r(col: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` and type as ``decimal(38, places)``."""
    return F.round(_c(col), places).cast(f"decimal(38,{places})")


def br(col: str | Column, places: int) -> Column:
    """Round half to even to ``places`` and type as ``decimal(38, places)``."""
    return F.bround(_c(col), places).cast(f"decimal(38,{places})")


def z(col: str | Column) -> Column:
    """NULL as zero."""
    return F.coalesce(_c(col), F.lit(0))


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is NULL or 0 (never raises under ANSI mode)."""
    return F.when(den != 0, num / den)
