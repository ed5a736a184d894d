"""Human-readable labels for row counts in exported reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit suffixes for successive powers of 1000.
SUFFIXES = ["", "K", "M", "G", "T", "P"]
_MAX_STEP = len(SUFFIXES) - 1
_MAX_CHARS = 4


def long_label(value: Column | str) -> Column:
    """``1,234 rows``; ``-`` for NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.isNull(), F.lit("-")).otherwise(
        F.concat(F.format_number(col, 0), F.lit(" rows"))
    )


def _step_of(magnitude: Column) -> Column:
    """How many times a magnitude divides by 1000 while staying at least 1000."""
    expr = F.lit(0)
    # Built from the smallest threshold up, so the largest one is tested first.
    for step in range(1, _MAX_STEP + 1):
        expr = F.when(magnitude >= F.lit(10 ** (3 * step)), F.lit(step)).otherwise(expr)
    return expr


def _scaled(magnitude: Column, step: Column, decimals: int) -> Column:
    """magnitude / 1000**step rounded half up to the given decimals, exactly."""
    divisor = F.pow(F.lit(10), step * 3).cast("decimal(20,0)")
    return F.round(magnitude / divisor, decimals)


def _text(number: Column) -> Column:
    """Decimal text without a trailing ``.0``."""
    return F.regexp_replace(number.cast("string"), r"\.0$", "")


def _suffix(step: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SUFFIXES]), step + 1)


def short_label(value: Column | str) -> Column:
    """Compact label of at most four characters plus sign: 1234 -> ``1.2K``.

    NULL counts as 0.  The magnitude is divided by 1000 while at least 1000,
    choosing the suffix; one decimal is tried, then none (halves round up), a
    trailing ``.0`` is dropped, and the first form of at most four characters
    wins.  A form that rounds up to 1000 moves to the next suffix instead, so
    999999 is ``1M``.
    """
    col = F.col(value) if isinstance(value, str) else value
    n = F.coalesce(col, F.lit(0)).cast("decimal(20,0)")
    magnitude = F.abs(n)
    step = _step_of(magnitude)
    candidates = []
    for bump in (0, 1):
        s = F.least(step + bump, F.lit(_MAX_STEP))
        for decimals in (1, 0):
            number = _scaled(magnitude, s, decimals)
            label = F.concat(_text(number), _suffix(s))
            fits = (F.length(label) <= _MAX_CHARS) & ((number < 1000) | (s == _MAX_STEP))
            candidates.append(F.when(fits, label))
    fallback = F.concat(_text(_scaled(magnitude, step, 0)), _suffix(step))
    body = F.coalesce(*candidates, fallback)
    return F.when(n < 0, F.concat(F.lit("-"), body)).otherwise(body)
