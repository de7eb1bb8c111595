"""SimHash near-duplicates: fingerprints of word shingles, linked when few of
their bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.scratch import Scratch
from ridelake.llm.texts import emit_rows, map_texts

#: Bytes of a fingerprint; each is a position of the inverted index.
POSITIONS = 8


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the XXH64 values (seed 42) of a text's word shingles.

    A-Z count as a-z; words end at ASCII white space. A bit is 1 if it is set
    in over half of the hashes. A text with fewer words than a shingle hashes
    them all as one; one without words (NULL too) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1, out=starts[1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in
                       zip(starts.tolist(), (starts[shingle_words:] - 1).tolist())], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = 4) -> DataFrame:
    """``keep`` columns of ``docs`` and ``bits``, the fingerprint as a bigint."""
    def score(texts):
        return [[_signed(fingerprint(t, shingle_words)) for t in texts]]

    return map_texts(docs, score, "bits bigint", keep=keep)


def near_fingerprints(bits: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints that chains of at most
    ``max_distance`` differing bits join. ``bits``: one row for each fingerprint.

    Two such fingerprints agree in at least 8 - ``max_distance`` of their
    bytes at the same positions. The inverted index therefore lists each
    fingerprint under every choice of that many (position, byte) terms: only
    pairs that reach the guaranteed number of matches meet in a list. There
    the matches of a pair are tallied, the first list that holds the pair
    verifies its bits, and the pairs left are thinned to one link for each
    fingerprint, so that a crowd of near copies doesn't return all its pairs.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError("max_distance must be from 0 to 7")
    needed = POSITIONS - max_distance
    choices = list(combinations(range(POSITIONS), needed))
    masks = [_signed(sum(0xFF << 8 * p for p in chosen)) for chosen in choices]
    terms = bits.select("bits", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("choice", "mask"))
    postings = terms.select(F.xxhash64("choice", F.col("bits").bitwiseAND(F.col("mask"))).alias("term"),
                            F.col("choice").cast("tinyint").alias("choice"), "bits")
    lists = postings.repartition("term").sortWithinPartitions("term")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for choice, values, starts in _posting_lists(batches):
            a, b = _verified(choice, values, starts, choices, needed, max_distance)
            a, b = _thinned(a, b)
            yield {"a": a.view(np.int64), "b": b.view(np.int64)}

    return emit_rows(lists, gather, "a bigint, b bigint")


def _posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Whole posting lists: (choice, fingerprints, start of each row's list)."""
    rest = None
    for batch in batches:
        term, choice, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        if rest is not None:
            term, choice, values = (np.concatenate(x) for x in zip(rest, (term, choice, values)))
        whole = int(np.searchsorted(term, term[-1])) if len(term) else 0
        if whole:
            yield _lists(term[:whole], choice[:whole], values[:whole])
        rest = term[whole:], choice[whole:], values[whole:]
    if rest is not None and len(rest[0]):
        yield _lists(*rest)


def _lists(term: np.ndarray, choice: np.ndarray, values: np.ndarray) -> tuple:
    new = np.r_[True, term[1:] != term[:-1]]
    starts = np.maximum.accumulate(np.where(new, np.arange(len(term)), 0))
    return choice, values.view(np.uint64), starts


def _verified(choice, values, starts, choices, needed, max_distance) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a list within ``max_distance`` bits, each in one list only."""
    first = np.full(1 << POSITIONS, -1, dtype=np.int16)  # of a tally of matching positions: its first list
    for matches in range(1 << POSITIONS):
        positions = [p for p in range(POSITIONS) if matches >> p & 1]
        if len(positions) >= needed:
            first[matches] = choices.index(tuple(positions[:needed]))
    found_a, found_b = [values[:0]], [values[:0]]
    rows = np.flatnonzero(starts < np.arange(len(starts)))
    step = 1
    while len(rows):
        a, b = values[rows - step], values[rows]
        near = np.bitwise_count(a ^ b) <= max_distance
        a, b, lists = a[near], b[near], choice[rows[near]]
        same = ((a ^ b).view(np.uint8).reshape(-1, POSITIONS) == 0)
        tally = np.packbits(same, axis=1, bitorder="little")[:, 0]
        own = first[tally] == lists
        found_a.append(a[own])
        found_b.append(b[own])
        step += 1
        rows = rows[rows - step >= starts[rows]]
        if step % 64 == 0:
            thin = _thinned(np.concatenate(found_a), np.concatenate(found_b))
            found_a, found_b = [thin[0]], [thin[1]]
    return np.concatenate(found_a), np.concatenate(found_b)


def _thinned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the least one that the pairs connect it to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], least)
        np.minimum.at(root, root[right], least)
        root = np.minimum(root, root[root])
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """(key, bits, component) for each row: ``component`` is the smallest key
    that a chain of fingerprints within ``max_distance`` bits reaches.

    Equal texts share a fingerprint, so only distinct fingerprints are
    compared. Texts without words have fingerprint 0 and are linked like any
    other; repeated rows stay. A component of rows without a key has none.
    """
    scratch = Scratch(docs.sparkSession)
    rows = scratch.store(fingerprints(docs, [key], shingle_words))
    roots = _roots(rows.select("bits").distinct(), max_distance, scratch)
    least = rows.groupBy("bits").agg(F.min(key).alias("least")).join(roots, "bits")
    component = scratch.store(least.groupBy("root").agg(F.min("least").alias("component")))
    named = scratch.store(roots.join(component, "root").select("bits", "component"))
    return rows.join(named, "bits").select(key, "bits", "component")


def _roots(bits: DataFrame, max_distance: int, scratch: Scratch) -> DataFrame:
    """(bits, root): fingerprints of one root are near duplicates."""
    bits = scratch.store(bits)
    members = connected_components(near_fingerprints(bits, max_distance), scratch)
    return scratch.store(bits.join(members, bits.bits == members.node, "left")
                         .select("bits", F.coalesce("root", "bits").alias("root")))


def keep_representatives(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group that
    ``near_duplicates`` finds, the row with the smallest key stays.

    A row without a key stays only if no row of its group has one. Of rows
    that repeat key and text one stays.
    """
    scratch = Scratch(docs.sparkSession)
    digest = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), digest.alias("digest"))
    rows = scratch.store(fingerprints(marked, ["key", "digest"], shingle_words))
    roots = _roots(rows.select("bits").distinct(), max_distance, scratch)
    order = F.struct(F.col("key").isNull().alias("no_key"), "key", "digest")
    first = rows.groupBy("bits").agg(F.min(order).alias("row"))
    kept = scratch.store(first.join(roots, "bits").groupBy("root").agg(F.min("row").alias("row"))
                         .select("row.key", "row.digest"))
    chosen = docs.withColumn("__digest", digest).join(
        kept, F.col("__digest").eqNullSafe(kept.digest) & docs[key].eqNullSafe(kept.key), "left_semi")
    repeats = rows.join(kept, rows.key.eqNullSafe(kept.key) & (rows.digest == kept.digest), "left_semi") \
        .groupBy("key", "digest").count().filter("count > 1")
    if not repeats.isEmpty():
        chosen = chosen.dropDuplicates([key, "__digest"])
    return chosen.drop("__digest")
