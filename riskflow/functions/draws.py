"""Deterministic random sampling based on a hash of a seed and a key.

Unlike ``rand()``, results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42

_PROBABILITY_RESOLUTION = 2**53


def sample_uniform_int(
    upper_bound: int, key: Column | str, seed: int, salt: str
) -> Column:
    """Sample a uniform integer in ``[0, upper_bound)``. Distinct salts give independent samples."""
    return pmod(xxhash64(lit(f"{seed}:{salt}"), key), lit(upper_bound))


def sample_bernoulli(
    probability: float, key: Column | str, seed: int, salt: str
) -> Column:
    """Return 1 with the given probability, otherwise 0."""
    sample = sample_uniform_int(_PROBABILITY_RESOLUTION, key, seed, salt)
    return (sample < int(probability * _PROBABILITY_RESOLUTION)).cast("int")
