"""Joins that stay parallel when one key holds much of the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAYS = 16


def spread_join(large: DataFrame, small: DataFrame, keys: list[str], by: list[str],
                ways: int = WAYS) -> DataFrame:
    """Inner join on ``keys`` (NULL equals NULL) with the rows of a key dealt to ``ways`` parts.

    A row of ``large`` goes to the part that the hash of its ``by`` columns names, so ``by``
    should tell the rows of a key apart. ``small`` is repeated once per part. Hashes rather
    than random numbers keep the parts equal when a lost task runs again.
    """
    other = small.withColumnsRenamed({k: f"_on_{k}" for k in keys})
    other = other.withColumn("_part_on", F.explode(F.array(*map(F.lit, range(ways)))))
    parted = large.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(ways)).cast("int"))
    same: Column = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_on_{k}")) for k in keys))
    return (parted.join(other, same & (F.col("_part") == F.col("_part_on")))
            .drop("_part", "_part_on", *(f"_on_{k}" for k in keys)))
