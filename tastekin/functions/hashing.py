"""Deterministic hash-based pseudo-random values that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def uniform(salt: str, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(*keys, lit(salt)), 11) / float(2**53)


def hash_bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Hash ``key`` to a bucket from 0 to ``n_buckets`` - 1."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")
