"""Dense vector expressions over ``array<double>`` columns.

Scores are rounded to :data:`SCORE_DECIMALS` places before any threshold or ranking, and
ties are broken by id, so every engine that follows the same rule returns the same rows.
Division by a zero norm is guarded (ANSI mode raises on it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def dot(a: Column, b: Column) -> Column:
    """Inner product; callers check that both arrays have the same length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sq_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(a: Column) -> Column:
    return F.sqrt(sq_norm(a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity, 0 when either vector is all zeros."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def sq_euclidean(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(sq_euclidean(a, b))


def unit(a: Column) -> Column:
    """Scale to unit length; a zero vector stays zero."""
    n = norm(a)
    return F.when(n == 0, F.transform(a, lambda x: x * 0.0)).otherwise(F.transform(a, lambda x: x / n))


def round_score(c: Column) -> Column:
    return F.round(c, SCORE_DECIMALS)


def as_double_array(c: Column) -> Column:
    return c.cast("array<double>")


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)
