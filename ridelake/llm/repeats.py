"""Passages that documents share: all but the first use of each is removed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.llm.fm_index import FmIndex
from ridelake.llm.scratch import Scratch
from ridelake.llm.texts import slices

#: Words of an anchor, the part of a window that says where the window is compared.
ANCHOR = 8
#: Passages around an anchor with more uses than this are cut into single windows, which are dealt out one by one.
HOT_USES = 4096
#: Words that one index holds, about.
SHARD_WORDS = 1 << 21


class _Numbers(dict):
    """A 64-bit number for each word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = xxhash.xxh64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text; a NULL has none."""
    return ((text or "").encode().split() for text in texts.to_pylist())


def hashed_runs(numbers: np.ndarray) -> np.ndarray:
    """A hash of each run of ANCHOR words."""
    runs = max(0, len(numbers) - ANCHOR + 1)
    hashed = np.zeros(runs, np.uint64)
    for i in range(ANCHOR):
        hashed = (hashed ^ numbers[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return hashed


def anchors(hashed: np.ndarray, window: int) -> np.ndarray:
    """For each window of words the smallest hash of a run of ANCHOR words in it.
    Equal windows have equal anchors, and neighbours mostly share one."""
    least, width, inside = hashed, 1, window - ANCHOR + 1
    if len(hashed) < inside:
        return np.empty(0, np.int64)
    while 2 * width <= inside:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = inside - width
    return (np.minimum(least[:-rest], least[rest:]) if rest else least).view(np.int64)


def passages(anchor: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of runs of windows with one anchor, of as many windows as can hold the same run of words."""
    if not len(anchor):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edges = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, [len(anchor)]])
    starts, sizes, most = edges[:-1], edges[1:] - edges[:-1], window - ANCHOR + 1
    if sizes.max() <= most:
        return starts, edges[1:]
    parts = -(-sizes // most)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + part * most
    return starts, np.append(starts[1:], len(anchor))


def _mapped(df: DataFrame, rows, schema: str) -> DataFrame:
    """``rows`` turns parts of a batch, each with a bounded size of text in its column text, into columns of ``schema``."""
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column("text")):
                made = rows(batch.slice(start, length))
                yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(made, out, strict=True)], schema=out)

    return df.mapInArrow(run, schema)


def _anchor_uses(window: int):
    def run(batch: pa.RecordBatch) -> list:
        found, numbers = [], _Numbers()
        runs = [hashed_runs(numbers.of(words)) for words in split_words(batch.column("text"))]
        for hashed in runs:
            anchor = anchors(hashed, window)
            found.append(np.unique(anchor[passages(anchor, window)[0]], return_counts=True))
        sizes = [len(a) for a, _ in found]
        keys = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("doc", "digest")]
        anchor, uses = (np.concatenate(column) for column in zip(*found))
        # One passage can hold a window twice, as in a word said 21 times. Its anchor then comes again within a few words.
        every = np.concatenate(runs).view(np.int64)
        again = [every[i:][every[i:] == every[:-i]] for i in range(1, window - ANCHOR + 1)]
        return [*keys, anchor, uses + np.isin(anchor, np.unique(np.concatenate(again)))]

    return run


def _shared_passages(window: int):
    """Passages whose anchor has more than one use, each with where it is to be compared."""
    def run(batch: pa.RecordBatch) -> list:
        row, place, compared, text, numbers = [], [], [], [], _Numbers()
        columns = zip(split_words(batch.column("text")), batch.column("repeated").to_pylist(), batch.column("hot").to_pylist())
        for i, (words, repeated, hot) in enumerate(columns):
            anchor = anchors(hashed_runs(numbers.of(words)), window)
            starts, ends = passages(anchor, window)
            known = np.isin(anchor[starts], repeated)
            for start, end in zip(starts[known].tolist(), ends[known].tolist()):
                single = int(anchor[start]) in hot if hot else False
                for a, b in [(j, j + 1) for j in range(start, end)] if single else [(start, end)]:
                    passage = b" ".join(words[a:b - 1 + window])
                    row.append(i)
                    place.append(a)
                    compared.append(xxhash.xxh64_intdigest(passage) >> 1 if single else int(anchor[start]))
                    text.append(passage.decode())
        keys = [batch.column(c).to_numpy()[np.array(row, np.int64)] for c in ("doc", "digest")]
        return [*keys, place, compared, text]

    return run


def first_uses(window: int):
    """For the passages of one shard: the windows that occur nowhere earlier, as bits of ``windows``."""
    def run(table: pa.Table) -> pa.Table:
        words = [*split_words(table["passage"])]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(sizes.sum() + len(sizes), np.int64)
        used = np.ones(len(text), bool)
        used[begins + sizes] = False
        numbers = defaultdict(count(1).__next__)
        text[used] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        doc, digest, place = (table[c].to_numpy() for c in ("doc", "digest", "place"))
        order = np.lexsort([digest, doc])
        new = np.diff(doc[order], prepend=doc[order[:1]]) != 0
        new |= np.diff(digest[order], prepend=digest[order[:1]]) != 0
        earlier = np.empty(len(order), np.int64)
        earlier[order] = np.cumsum(new) << 32
        at = np.repeat(earlier + place - begins, sizes + 1) + np.arange(len(text))  # where each word stands among all documents
        windows = sizes - window + 1
        passage = np.repeat(np.arange(len(sizes)), windows)
        offset = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = begins[passage] + offset
        index = FmIndex(text, window)
        which, start, end = index.shared(starts, window)
        first = np.ones(len(starts), bool)
        if len(which):
            ranges, back = np.unique(start, return_inverse=True)
            ends = np.zeros_like(ranges)
            ends[back] = end
            edges = np.stack([ranges, ends], axis=1).ravel()
            least = np.minimum.reduceat(np.append(at[index.order], np.iinfo(np.int64).max), edges)[::2]
            first[which] = at[starts[which]] == least[back]
        bits = np.bincount(passage, first * 2.0 ** offset, len(sizes)).astype(np.int64)
        return pa.table({"doc": doc, "digest": digest, "place": place, "windows": bits})

    return run


def _without_repeats(window: int):
    def run(batch: pa.RecordBatch) -> list:
        made, numbers = [[], [], [], []], _Numbers()
        known = zip(*(batch.column(c).to_pylist() for c in ("repeated", "firsts")))
        for words, (repeated, firsts) in zip(split_words(batch.column("text")), known):
            all_words, spans = len(words), np.empty((0, 2), np.int64)
            if repeated:
                again = np.isin(anchors(hashed_runs(numbers.of(words)), window), repeated)
                if firsts:
                    place, bits = (np.array([f[c] for f in firsts]) for c in ("place", "windows"))
                    use, offset = np.nonzero(bits[:, None] >> np.arange(window - ANCHOR + 1) & 1)
                    again[place[use] + offset] = False
                starts = np.flatnonzero(again)
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + window, -1)
                inside = np.cumsum(covered) > 0
                spans = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2)
                words = [w for w, gone in zip(words, inside.tolist()) if not gone]
            made[0].append(all_words)
            made[1].append(all_words - len(words))
            made[2].append([{"start": a, "end": b} for a, b in spans.tolist()])
            made[3].append(b" ".join(words).decode())
        return [batch.column("doc"), *made]

    return run


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text", hot_uses: int = HOT_USES,
                   shard_words: int = SHARD_WORDS) -> DataFrame:
    """(key, n_words, n_removed, removed, text) of each document: its words, one space
    between, without those that lie in a window of ``window`` words which also
    starts earlier, in a document with a smaller key or further ahead in the same one.
    ``removed`` are the runs of words taken out. ``window`` is from 16 to 32.

    ``key`` is a whole number; NULL comes first. Documents with equal keys come in
    the order of a hash of their texts; repeated rows count as one document and get the same
    result. A NULL text has no words. No documents give no rows.

    Only passages around an anchor with several uses are compared. Equal passages
    are brought down to their first use before they are dealt, by anchor, into shards
    of bounded size. Each shard indexes its passages and searches all of their windows. A
    passage that isn't the first of its kind needs no search: all of its windows occur earlier.
    """
    scratch = Scratch(docs.sparkSession)
    column = F.col(text).cast("string")
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(column).alias("digest"), column.alias("text"))
    uses = scratch.store(_mapped(rows, _anchor_uses(window), "doc bigint, digest bigint, anchor bigint, uses bigint"))
    several = uses.groupBy("anchor").agg(F.sum("uses").alias("all")).where("all > 1")
    repeated = scratch.store(uses.join(several, "anchor").groupBy("doc", "digest").agg(
        F.collect_set("anchor").alias("repeated"), F.collect_set(F.when(F.col("all") > hot_uses, F.col("anchor"))).alias("hot"),
        F.sum("uses").alias("passages")))
    words = (repeated.agg(F.sum("passages")).first()[0] or 0) * 2 * window
    shared = _mapped(rows.join(repeated.drop("passages"), ["doc", "digest"]), _shared_passages(window),
                     "doc bigint, digest bigint, place bigint, compared bigint, passage string")
    distinct = shared.groupBy("compared", "passage").agg(F.min(F.struct("doc", "digest", "place")).alias("first"))
    shard = F.pmod(F.xxhash64("compared"), F.lit(words // shard_words + 1))
    firsts = distinct.select("first.*", "passage", shard.alias("shard")).groupBy("shard") \
        .applyInArrow(first_uses(window), "doc bigint, digest bigint, place bigint, windows bigint") \
        .groupBy("doc", "digest").agg(F.collect_list(F.struct("place", "windows")).alias("firsts"))
    known = repeated.select("doc", "digest", "repeated").join(firsts, ["doc", "digest"], "left")
    kind = docs.schema[key].dataType.simpleString()
    # The texts are dealt by document once, for both joins.
    finished = _mapped(rows.join(known, ["doc", "digest"], "left"), _without_repeats(window),
                       "doc bigint, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, text string")
    return finished.select(F.when(F.col("doc") > -(1 << 63), F.col("doc")).cast(kind).alias(key), "n_words", "n_removed", "removed", "text")
