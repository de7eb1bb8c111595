"""Logged conversations: only the longest log of each is kept, and rendered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch

#: Turn numbers that are gathered together; longer conversations have more parts.
PART_TURNS = 256


def _parts(turns: DataFrame) -> DataFrame:
    """(conv_id, part, messages): the turns of each part of each conversation."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.filter(F.col("conv_id").isNotNull()) \
        .select("conv_id", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).alias("part"), message.alias("message")) \
        .groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("message")).alias("messages"))


def _rolling(messages: Column) -> Column:
    """(n, hash) of each beginning of a part: the hash takes in one turn after the other."""
    step = lambda acc, m: F.struct(
        F.xxhash64(acc.hash, m.role, m.text).alias("hash"),
        F.concat(acc.all, F.array(F.xxhash64(acc.hash, m.role, m.text))).alias("all"))
    start = F.struct(F.lit(0).cast("bigint").alias("hash"), F.array().cast("array<bigint>").alias("all"))
    return F.aggregate(messages, start, step, lambda acc: acc.all)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): the conversations of ``turns`` (conv_id,
    turn, role, text) that are no beginning of a longer one, as chat text.

    A log that is written anew after each turn holds every beginning of a
    conversation. A rolling hash over the turns names each of them; a
    conversation whose whole hash is also the hash of a longer one's beginning
    is left out by an anti-join. Of equal conversations the smallest id stays.

    Turns without a conv_id belong to no conversation. Repeated rows count
    once; different rows of one turn follow each other by role and text, and
    turns without a number come last among the first part's. NULL roles and
    texts are empty. Other columns are ignored. A conversation of up to
    PART_TURNS turns is one row with part 0, a longer one has a row for each
    part, so that no conversation has to fit in one task.
    """
    scratch = Scratch(turns.sparkSession)
    parts = scratch.store(_parts(turns))
    hashed = parts.select("conv_id", "part", _rolling(F.col("messages")).alias("hashes"))
    # What went before a part: the hashes of the parts, and their number of turns.
    whole = hashed.select("conv_id", "part", F.size("hashes").alias("n"), F.element_at("hashes", -1).alias("hash"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id")
    placed = scratch.store(whole.select(
        "conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.bit_xor(F.xxhash64("part", "hash")).over(earlier), F.lit(0)).alias("so_far"),
        (F.max("part").over(later) == F.col("part")).alias("last")))
    beginnings = hashed.join(placed, ["conv_id", "part"]) \
        .select("conv_id", "before", "so_far", "last", F.size("hashes").alias("n"), F.posexplode("hashes").alias("at", "hash")) \
        .select("conv_id", (F.col("before") + F.col("at") + 1).alias("length"), F.xxhash64("so_far", "hash").alias("name"),
                (F.col("last") & (F.col("at") + 1 == F.col("n"))).alias("whole"))
    beginnings = scratch.store(beginnings)
    complete = beginnings.filter("whole").groupBy("length", "name").agg(F.min("conv_id").alias("conv_id"))
    continued = beginnings.filter("not whole").select("length", "name").distinct()
    kept = complete.join(continued, ["length", "name"], "left_anti").select("conv_id", F.col("length").alias("n_turns"))
    return parts.join(scratch.store(kept), "conv_id") \
        .select("conv_id", F.col("part").cast("int").alias("part"), "n_turns", render(F.col("messages")).alias("text"))


def render(messages: Column) -> Column:
    """Chat text: each turn between markers that name its role. A backslash is
    added to each ``<|`` and ``|>`` of roles and texts, also where some stand
    there already, so that none reads as a marker and all can be taken back."""
    plain = lambda value: F.regexp_replace(F.regexp_replace(value, r"<(\\*)\|", r"<$1\\|"), r"\|(\\*)>", r"|$1\\>")
    return F.array_join(F.transform(messages, lambda m: F.concat(
        F.lit("<|"), plain(m.role), F.lit("|>\n"), plain(m.text), F.lit("\n<|end|>\n"))), "")
