"""Benchmark passages in documents, found by their rarest words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch

#: Consecutive words of an item that count as a copy of it.
WINDOW = 13
#: What parts words: ASCII other than letters and digits.
PARTING = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, PARTING), lambda w: w != "")


def exact_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; NULL has none."""
    return _words(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER))


def _lower(text: Column) -> Column:
    """Unicode lower case, in which a letter doesn't depend on those around it:
    a capital sigma would become another letter at the end of a word."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def loose_words(text: Column) -> Column:
    """The same words in Unicode lower case, which is faster; equal exact words
    are equal here, and stand at the same places."""
    return _words(_lower(F.coalesce(text.cast("string"), F.lit(""))))


def _windows(items: DataFrame, item: str, window: int) -> DataFrame:
    """(item, words): each different window of each item."""
    split = items.select(F.col(item).alias("item"), exact_words(F.col("text")).alias("all"))
    last = F.greatest(F.size("all") - window, F.lit(0))
    return split.filter(F.size("all") > 0) \
        .select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("all", i + 1, window))).alias("words")) \
        .distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                  item: str = "item_id", window: int = WINDOW) -> DataFrame:
    """``keep`` columns of ``docs`` with n_words, n_hit (words inside any
    occurrence of an item's window) and items (ids of the items found, sorted
    as strings).

    ``benchmark`` has ``item`` and ``text``. An item of fewer words than a
    window is one window; one without words is none. Items without an id are
    searched, and count among the words hit but not among the items.

    A document holds a whole window only if it holds the window's rarest word,
    so that word alone is the prefix that has to be joined: words are ordered
    by how often the documents use them. The word's place gives where the
    window would begin, which must leave room for it on both sides; the
    window's words are compared there. Documents are joined by a hash of
    their text, so that copies are searched once, and only texts that may hold
    a window are moved for that.

    Each row gives one, repeated rows too, and an empty table an empty one. NULL
    and empty texts have no words. A kept column with the name of a new one is
    left out.
    """
    scratch = Scratch(docs.sparkSession)
    keep = [c for c in dict.fromkeys(keep) if c not in ("n_words", "n_hit", "items")]
    windows = scratch.store(_windows(benchmark, item, window).withColumn("window", F.xxhash64("words")))
    used = docs.select(F.explode(loose_words(F.col(text))).alias("word"))
    terms = scratch.store(windows.select(F.explode(F.transform("words", _lower)).alias("word")).distinct())
    counts = scratch.store(used.join(terms, "word").groupBy("word").count())
    placed = windows.select("window", "words", F.posexplode(F.transform("words", _lower)).alias("place", "word"))
    rarest = scratch.store(
        placed.join(counts, "word", "left").groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "word")).alias("r"), F.first("words").alias("words"))
        .filter("r.count > 0").select("window", "words", F.col("r.word").alias("word"), F.col("r.place").alias("place")))

    digest = F.xxhash64(F.col(text), F.length(F.col(text)))
    places = docs.select(digest.alias("digest"), loose_words(F.col(text)).alias("all")) \
        .select("digest", F.size("all").alias("n"), F.posexplode("all").alias("at", "word"))
    begins = F.col("at") - F.col("place")
    candidates = scratch.store(
        places.join(rarest, "word").filter((begins >= 0) & (begins + F.size("words") <= F.col("n")))
        .select("digest", begins.alias("begin"), "window", "words").distinct()
        .groupBy("digest").agg(F.collect_list(F.struct("begin", "window", "words")).alias("candidates")))

    owners = windows.groupBy("window").agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text")).join(candidates.select("digest"), "digest", "left_semi") \
        .groupBy("digest").agg(F.first("text").alias("text"))
    # Split below the join: above it, each candidate would split the text again.
    searched = texts.select("digest", exact_words(F.col("text")).alias("all")).join(candidates, "digest")
    found = searched.select("digest", F.filter("candidates", lambda c: F.slice(F.col("all"), c.begin + 1, F.size(c.words)) == c.words).alias("found")) \
        .filter(F.size("found") > 0).select("digest", F.explode("found").alias("f")) \
        .select("digest", "f.window", "f.begin", (F.col("f.begin") + F.size("f.words")).alias("end")).distinct()
    hits = scratch.store(
        found.join(owners, "window").groupBy("digest")
        .agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("digest", "items", _covered(F.col("spans")).alias("n_hit")))
    measured = docs.select(*[F.col(f"`{c}`") for c in keep], digest.alias("__digest"), F.size(loose_words(F.col(text))).cast("bigint").alias("n_words"))
    return measured.join(hits.withColumnRenamed("digest", "__digest"), "__digest", "left") \
        .select(*[F.col(f"`{c}`") for c in keep], "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _covered(spans: Column) -> Column:
    """Words inside sorted spans [begin, end), which may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda acc, s: F.struct(F.greatest(acc.end, s.end).alias("end"),
                                   (acc.n + F.greatest(F.lit(0), s.end - F.greatest(s.begin, acc.end))).alias("n"))
    return F.aggregate(spans, start, step, lambda acc: acc.n)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of a text's words stand in copied windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
