"""Training texts from logged conversations.

Chat services log a conversation again after every turn, so most logged conversations are the
beginning of a longer one. Each turn gets a hash of everything up to it; a conversation whose
last hash is an earlier hash of another one is contained in it and is left out. What remains is
rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import read_table

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one begins with: conv_id, n_turns and text.

    turns: conv_id, turn, role and text; other columns are ignored. Turns are compared by their
    order, role and text, not by their numbers. Of conversations with equal turns the lowest
    conv_id stays. Repeated rows count once; different rows of one turn number follow each other
    by role, then text. NULL roles and texts differ from empty ones but render as empty; turns
    of a NULL conv_id are a conversation of their own. An empty table gives no rows.

    A conversation is one row of the result, so its turns meet in one task; prefixes and copies
    that many conversations share are aggregated before they meet.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    own = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("position", F.row_number().over(own))

    def turn_hash(salt: int):
        return F.xxhash64(F.lit(salt), "position", F.isnull("role"), "role", F.isnull("text"), "text")

    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    hashed = (placed.withColumn("hash", F.struct(F.bit_xor(turn_hash(1)).over(so_far).alias("a"),
                                                 F.bit_xor(turn_hash(2)).over(so_far).alias("b")))
              .withColumn("last", F.lead("position").over(own).isNull())
              .select("conv_id", "position", "hash", "last"))
    continued = hashed.where(~F.col("last")).select("position", "hash").distinct()
    kept = (hashed.where("last").join(continued, ["position", "hash"], "left_anti")
            .groupBy("position", "hash").agg(F.min("conv_id").alias("kept_id")).select("kept_id"))
    rendered = F.format_string(TURN_FORMAT, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return (placed.join(kept, placed.conv_id.eqNullSafe(kept.kept_id), "left_semi")
            .groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("position", rendered.alias("text")))).alias("turns"))
            .select("conv_id", "n_turns", F.array_join(F.col("turns.text"), "").alias("text")))


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maximal logged conversations, rendered for training."""
    return maximal_conversations(read_table(spark, data_dir, "conversations"))
