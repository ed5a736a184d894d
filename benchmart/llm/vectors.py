"""Embeddings as whole numbers, so that distances and means are exact on every machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are held within plus and minus this number, so squared distances fit 64 bits.
LIMIT = 1 << 27


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def whole_numbers(embeddings: DataFrame, scale: int, size: int) -> DataFrame:
    """All columns of the rows with a usable vector, ``embedding`` replaced by ``floor(scale * x)`` for each component.

    Vectors that are null, hold a null or non-finite component, or do not have ``size``
    components are left out.  Components beyond ``LIMIT`` after scaling count as ``LIMIT``.
    """
    usable = (F.size("embedding") == size) & F.forall("embedding", _finite)

    def scaled(x: Column) -> Column:
        return F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int")

    return embeddings.where(usable).withColumn("embedding", F.transform("embedding", scaled))
