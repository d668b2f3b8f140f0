"""Deterministic sampling that is independent of file layout and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from rowpress.errors import InvalidOption


def deterministic_sample(
    df: DataFrame, key: str, share: float, seed: int = 0
) -> DataFrame:
    """Sample each row with probability ``share``, based on a hash of the seed and the row's key.

    ``DataFrame.sample`` depends on partition and row position, so its result changes with the file layout.
    """
    if not 0 <= share <= 1:
        raise InvalidOption("share", f"{share} must lie between 0 and 1")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11)
    return df.filter(key_hash < int(share * 2**53))
