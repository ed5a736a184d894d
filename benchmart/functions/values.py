"""Typed readings of the text columns of result records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_NEGATIVE = 0x7FFFFFFFFFFFFFFF


def integer_value(text: Column | str) -> Column:
    """The whole number a measurement text stands for, or NULL.

    Surrounding spaces are ignored; the text is read as a decimal number (sign,
    fraction and exponent allowed) and rounded half away from zero.  Anything
    else (``n/a``, ``1,234``, ``1.3.2``, empty, out of 64-bit range) is NULL.
    Reading through ``decimal(38,0)`` gives the rounding; ``try_cast`` keeps
    dirty input from failing the job under ANSI mode.
    """
    col = F.col(text) if isinstance(text, str) else text
    # A cast also ignores tabs and line breaks around a number, which are not allowed here.
    digits = F.when(~F.trim(col).rlike(r"\s"), F.trim(col))
    return digits.try_cast("decimal(38,0)").try_cast("bigint")


def rounded_tens(value: Column | str) -> Column:
    """Round a whole number to the nearest ten, halves to the even ten.

    14 -> 10, 15 -> 20, 25 -> 20, 26 -> 30.  Computed on a decimal so values near
    the 64-bit limit cannot overflow.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.bround(col.cast("decimal(20,0)"), -1)


def slug(name: Column | str) -> Column:
    """URL slug of a name: lower case, spaces kept."""
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(col)


def surrogate_key(*parts: Column | str) -> Column:
    """Deterministic non-negative 64-bit key of one or more text parts.

    The key is order-sensitive ((a, b) differs from (b, a)), a NULL part differs
    from every text (each part's null flag is hashed too, since the hash skips
    NULL arguments), and it is NULL only when every part is NULL.  xxhash64 has a
    fixed seed, so keys agree across runs and clusters.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    hashed_args: list[Column] = []
    for c in cols:
        hashed_args.extend([c.isNull(), c])
    all_null = reduce(lambda a, b: a & b, [c.isNull() for c in cols])
    key = F.xxhash64(*hashed_args).bitwiseAND(F.lit(_NON_NEGATIVE))
    return F.when(all_null, F.lit(None).cast("bigint")).otherwise(key)
