"""Column expressions for relative-error quantile sketches.

A value is mapped to a logarithmic bucket: bucket ``i`` holds the magnitudes
in ``(g**(i-1), g**i]`` with ``g = (1 + a) / (1 - a)``, and its representative
``2 * g**i / (g + 1)`` lies within relative error ``a`` of every value in it
(the bucket scheme of Masson et al., "DDSketch", VLDB 2019).  Counting rows
per bucket is an ordinary aggregation, so a quantile sketch is a groupBy with
map-side combining, and its size depends on the value range, not the row
count.  Zero and negative values get their own buckets so that bucket order
is value order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _gamma(relative_error: float) -> float:
    return (1 + relative_error) / (1 - relative_error)


def bucket_rank(value: Column, relative_error: float) -> Column:
    """A sortable bucket number: negative values first, then zero, then positive."""
    log_gamma = math.log(_gamma(relative_error))
    magnitude = F.ceil(F.log(F.abs(value.cast("double"))) / F.lit(log_gamma)).cast("long")
    # magnitudes stay far inside +-2**40 for any money or quantity column
    offset = F.lit(1 << 40)
    return (F.when(value > 0, offset + magnitude)
            .when(value < 0, -(offset + magnitude))
            .when(value == 0, F.lit(0)))


def bucket_value(rank: Column, relative_error: float) -> Column:
    """The representative value of a bucket number from :func:`bucket_rank`."""
    gamma = _gamma(relative_error)
    offset = F.lit(1 << 40)
    size = F.lit(2.0) * F.pow(F.lit(gamma), (F.abs(rank) - offset).cast("double")) / (gamma + 1)
    return F.when(rank > 0, size).when(rank < 0, -size).otherwise(F.lit(0.0))
