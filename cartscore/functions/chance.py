"""Deterministic, hash-based random values.

Each value is a hash of a row's key and a seed. Unlike `rand`, it doesn't depend on row order or
partitioning, so a task retried on another executor produces the same values.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, size, xxhash64

from cartscore.functions.columns import double_array_literal

RANDOM_HASH_BITS = 53


def random_hash(key_col: str, seed: str) -> Column:
    """Hash a key to a uniform integer in [0, 2**RANDOM_HASH_BITS), independent across seeds."""
    return shiftrightunsigned(xxhash64(lit(seed), key_col), 64 - RANDOM_HASH_BITS)


def uniform(key_col: str, seed: str) -> Column:
    """Return a deterministic uniform sample in [0, 1) for each key."""
    return random_hash(key_col, seed) / float(2**RANDOM_HASH_BITS)


def poisson(uniform_col: str, rate: float) -> Column:
    """Convert uniform samples to Poisson counts with mean `rate` by inverse transform sampling.

    The CDF is tabulated around the mean, omitting tails below the resolution of the samples.
    """
    if rate == 0:
        return lit(0).cast("bigint")
    half_width = 9 * math.sqrt(rate) + 12
    counts = range(max(math.floor(rate - half_width), 0), math.ceil(rate + half_width))
    pmf = [
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in counts
    ]
    total = math.fsum(pmf)
    cdf = double_array_literal(cumulative / total for cumulative in accumulate(pmf))
    return (
        size(F.filter(cdf, lambda p: p <= col(uniform_col))).cast("bigint")
        + counts.start
    )
