"""Deterministic, hash-based random sampling.

Each value is a hash of the row's key, so unlike ``rand()`` it is stable across task retries, file
layout changes and added rows. ``salt`` keeps samples for different uses independent.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def random_bits(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits per key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_index(salt: str, seed: int, size: int, *keys: Column | str) -> Column:
    """Return a pseudorandom integer from 0 to ``size - 1`` per key."""
    return F.pmod(random_bits(salt, seed, *keys), F.lit(size)).cast("int")


def random_fraction(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform sample in [0, 1) per key."""
    bits = F.shiftrightunsigned(random_bits(salt, seed, *keys), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def poisson_count(uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson sample with mean 1 using the inverse CDF."""
    count = F.when(uniform_sample < _POISSON_CDF[0], 0)
    for k, bound in enumerate(_POISSON_CDF[1:], start=1):
        count = count.when(uniform_sample < bound, k)
    return count.otherwise(len(_POISSON_CDF))
