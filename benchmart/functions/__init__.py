"""Column expressions shared by the jobs; all are built-in Spark functions."""

from benchmart.functions.values import integer_value, rounded_tens, slug, surrogate_key
from benchmart.functions.labels import long_label, short_label

__all__ = [
    "integer_value",
    "rounded_tens",
    "slug",
    "surrogate_key",
    "long_label",
    "short_label",
]
