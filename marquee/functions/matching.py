"""Case-insensitive substring matching of list strings against a set of values, as an
equi-join instead of a nested loop.

Every value is keyed by its first up-to-three lower-case characters. Every distinct list
string emits each of its distinct substrings of one to three characters (plus the empty
key, which an empty value matches). Joining on that key yields exactly the candidate pairs
in which the value's prefix occurs in the string; a final ``contains`` test keeps the true
matches. No pair of string and value is formed unless the value's prefix occurs in the
string, no side is broadcast, and the work grows with the total text length rather than
with strings times values. The strings of a common key are dealt to several parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions.skew import spread_join

KEY_LENGTH = 3


def _grams(text, width: int):
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (width - 1), F.lit(1)))
    return F.transform(starts, lambda pos: F.substring(text, pos, width))


def _string_keys(strings: DataFrame, col: str) -> DataFrame:
    lowered = strings.select(F.col(col).alias("_s"), F.lower(F.col(col)).alias("_ls")).distinct()
    grams = F.flatten(F.array(*[_grams(F.col("_ls"), w) for w in range(1, KEY_LENGTH + 1)]))
    keys = F.array_distinct(F.concat(F.array(F.lit("")), grams))
    return lowered.select("_s", "_ls", F.explode(keys).alias("_key"))


def match_values(strings: DataFrame, string_col: str, values: DataFrame,
                 value_col: str, mode: str = "substring") -> DataFrame:
    """Pairs ``(string_col, value_col)`` where the string contains the value, ignoring case.

    ``mode="substring"`` matches anywhere in the string (so 'Niger' matches 'Nigeria');
    ``mode="token"`` matches only a whole part of the list string (split on ',' and
    trimmed), which an equi-join on the parts answers directly. Both inputs may hold
    repeats; each matching pair is returned once. NULL strings and NULL values match
    nothing.
    """
    if mode == "token":
        return _match_tokens(strings, string_col, values, value_col)
    if mode != "substring":
        raise ValueError(f"unknown match mode {mode!r}")
    keyed_values = (values.select(F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
                    .distinct()
                    .select("_v", F.lower("_v").alias("_lv"))
                    .withColumn("_key", F.substring("_lv", 1, KEY_LENGTH)))
    keyed_strings = _string_keys(strings.filter(F.col(string_col).isNotNull()), string_col)
    return (spread_join(keyed_strings, keyed_values, ["_key"], by=["_s"])
            .filter(F.col("_ls").contains(F.col("_lv")))
            .select(F.col("_s").alias(string_col), F.col("_v").alias(value_col))
            .distinct())


def _match_tokens(strings: DataFrame, string_col: str, values: DataFrame,
                  value_col: str) -> DataFrame:
    parts = (strings.select(F.col(string_col).alias("_s")).filter(F.col("_s").isNotNull())
             .distinct()
             .select("_s", F.explode(C.split_trimmed(F.col("_s"))).alias("_part"))
             .select("_s", F.lower("_part").alias("_key")))
    keyed_values = (values.select(F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
                    .distinct().select("_v", F.lower("_v").alias("_key")))
    return (keyed_values.join(parts, "_key")
            .select(F.col("_s").alias(string_col), F.col("_v").alias(value_col))
            .distinct())
