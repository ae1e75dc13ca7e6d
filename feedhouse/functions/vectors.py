"""Double-precision vector operations for embeddings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    forall,
    get,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check whether ``vector`` has exactly ``size`` elements, all finite; false for null."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce((array_size(vector) == size) & all_finite, lit(False))


def is_zero(vector: Column) -> Column:
    """Check whether every element of ``vector`` is zero."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of equal size."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def unit(vector: Column) -> Column:
    """L2-normalize ``vector``; a zero vector is unchanged."""
    doubles = vector.cast("array<double>")

    def normalize(sum_of_squares: Column) -> Column:
        norm = when(sum_of_squares > 0, sqrt(sum_of_squares)).otherwise(1.0)
        return transform(doubles, lambda x: x / norm)

    return aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x, normalize)


def vector_sum(vector: Column | str, size: int) -> Column:
    """Aggregate the element-wise sum of a group's vectors, with map-side combining."""
    return array(*[F.sum(get(vector, index)) for index in range(size)])
