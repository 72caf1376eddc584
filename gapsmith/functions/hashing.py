"""Content hashes and deterministic pseudo-random values derived from the data.

Results are stable across task retries, row ordering and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)


def fingerprint(*columns: str) -> Column:
    """Hash the columns with SHA-256. A length prefix encodes column boundaries and distinguishes null from empty."""
    string_cols = [col(name).cast("string") for name in columns]
    lengths = array(*map(octet_length, string_cols)).cast("string")
    return unhex(sha2(concat_ws("", lengths, *string_cols), 256))


def uniform(key: Column | str, seed: int, salt: Column | str) -> Column:
    """Return a uniform value in [0, 1), independent for each key, seed and salt."""
    bits = xxhash64(lit(seed).cast("bigint"), lit(salt), key)
    return shiftrightunsigned(bits, 11) / float(2**53)


def integer_below(draw: Column, bound: Column) -> Column:
    """Scale a ``uniform`` draw to an integer in [0, ``bound``)."""
    return floor(draw * bound).cast("int")
