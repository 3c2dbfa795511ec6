"""Approximate quantiles from mergeable KLL sketches.

Each task builds a small sketch (about 50 KB at the size used here, several
times smaller than a ``percentile_approx`` buffer of similar accuracy) and
the sketches merge in the final aggregate, so a quantile over a very large
group moves kilobytes per task to the reducer, not the data.  The answer is
an input value whose rank is within about 0.01% of the exact rank, and exact
while a group holds fewer than a few thousand values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_SIZE = 4000


def long_sketch(values: Column) -> Column:
    """Aggregate: KLL sketch of integer values."""
    return F.kll_sketch_agg_bigint(values, SKETCH_SIZE)


def double_sketch(values: Column) -> Column:
    """Aggregate: KLL sketch of floating-point values."""
    return F.kll_sketch_agg_double(values, SKETCH_SIZE)


def long_quantile(sketch: Column, q: float) -> Column:
    """Value at quantile ``q`` of an integer sketch."""
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(q))


def double_quantile(sketch: Column, q: float) -> Column:
    """Value at quantile ``q`` of a floating-point sketch."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(q))
