"""Deterministic, hash-based random sampling.

Each draw depends only on the row key, the seed and a purpose label. Results are therefore independent of row order
and partitioning, and stable across task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    conv,
    lit,
    md5,
    size,
    substring,
    transform,
)

_RESOLUTION = 2**32


def uniform_draw(key: Column | str, purpose: str, seed: int) -> Column:
    """Draw a uniform value in [0, 1). ``purpose`` salts the hash, so draws for different purposes are independent."""
    digest = md5(concat_ws(":", lit(f"{purpose}:{seed}"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / _RESOLUTION


def poisson_draw(key: Column | str, mean: float, purpose: str, seed: int) -> Column:
    """Draw a Poisson-distributed count using inverse transform sampling."""
    if mean < 0:
        raise ValueError(f"the mean must not be negative, got {mean}")
    cdf = lit(_poisson_cumulative(mean)).cast("array<double>")
    draw = array(uniform_draw(key, purpose, seed))
    return transform(draw, lambda u: size(F.filter(cdf, lambda p: p <= u)))[0].cast(
        "long"
    )


def _poisson_cumulative(mean: float) -> list[float]:
    """Return the CDF, P(count <= k) for k = 0, 1, ..., until it is within the sampling resolution of 1."""
    cdf = [math.exp(-mean)]
    while cdf[-1] < 1 - 1 / _RESOLUTION:
        k = len(cdf)
        cdf.append(cdf[-1] + math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)))
    return cdf
