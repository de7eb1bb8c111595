"""Cross-entropy difference: how much better a model of wanted texts predicts a
document than a model of all texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.llm.scratch import Scratch

#: Bytes of text whose words are counted, and later scored, at once.
BLOCK_BYTES = 4 << 20
#: Blocks for each range of keys.
BLOCKS_A_RANGE = 2
#: Imaginary uses after each word, spread as its successors are overall.
PRIOR_USES = 20.0
SCORES = "n_words bigint, target_loss double, background_loss double, difference double"


class _Hashes(dict):
    """An even 64-bit number for each word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = xxhash.xxh64_intdigest(word) & ~1
        return key


def word_keys(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, pairs, text): the key of each word, that of the word with the one
    before, and the place of its text. Each text begins with the empty word,
    whose pair is 0. Keys of words are even, those of pairs odd."""
    hashes = _Hashes()
    each = [np.fromiter(map(hashes.__getitem__, [b"", *(t or "").encode().split()]), dtype=np.uint64) for t in texts]
    sizes = np.fromiter(map(len, each), dtype=np.int64, count=len(each))
    words = np.concatenate(each)
    pairs = np.zeros_like(words)
    pairs[1:] = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + (words[1:] >> np.uint64(1))) | np.uint64(1)
    pairs[np.cumsum(sizes) - sizes] = 0
    return words, pairs, np.repeat(np.arange(len(each)), sizes)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, as small numbers so compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for v in column.to_pylist()]


def _count_block(ranges: int, all_texts: bool):
    """The sorted keys of a block, as differences, with their uses in either
    model, a row for each range of keys."""
    def count(rows: pa.Table, learned: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({c: pa.array([], t) for c, t in (("block", pa.int64()), ("range", pa.int64()), ("keys", pa.binary()),
                                                             ("target", pa.binary()), ("background", pa.binary()))})
        words, pairs, text = word_keys(rows["__text"].to_pylist())
        real = pairs > 0
        keys, at = np.unique(np.concatenate([words, pairs[real]]), return_inverse=True)
        text = np.concatenate([text, text[real]])
        within = [pc.is_in(rows["__key"], value_set=learned.filter(pc.equal(learned["__model"], m))["__key"], skip_nulls=True) for m in (0, 1)]
        uses = [np.bincount(at, (w.to_numpy() | whole)[text], len(keys)).astype(np.int64) for w, whole in zip(within, (False, all_texts))]
        part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        used, starts = np.unique(part, return_index=True)
        cut = lambda values: [_packed(v) for v in np.split(values, starts[1:])]
        return pa.table({"block": pa.array([rows["__block"][0].as_py()] * len(used), pa.int64()), "range": used.astype(np.int64),
                         "keys": [_packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, starts[1:])],
                         "target": cut(uses[0]), "background": cut(uses[1])})

    return count


def _add_up(rows: pa.Table) -> pa.Table:
    """The same rows with the uses of their keys in all blocks. The first has
    the number of different words in the range, and of their uses."""
    sent = [np.cumsum(k.view(np.uint64), dtype=np.uint64) for k in _unpacked(rows["keys"])]
    keys, at = np.unique(np.concatenate(sent), return_inverse=True)
    ends = np.cumsum([len(k) for k in sent])[:-1]
    word = keys & np.uint64(1) == 0
    made, first = {"block": rows["block"], "range": rows["range"]}, lambda n: [int(n)] + [0] * (len(rows) - 1)
    for model in ("target", "background"):
        total = np.bincount(at, np.concatenate(_unpacked(rows[model])), len(keys)).astype(np.int64)
        made[model] = [_packed(v) for v in np.split(total[at], ends)]
        made[f"{model}_words"] = first(total[word].sum())
    return pa.table(made | {"words": first(word.sum())})


def cross_entropy_difference(docs: DataFrame, target: DataFrame, keep: Sequence[str], background: DataFrame | None = None,
                             key: str = "doc_id", text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with n_words, target_loss, background_loss
    and difference (target less background: the lower, the more like the
    target). Losses are the mean negative log-likelihood of a word after the
    one before, in nats; a text without words has three zeros.

    One model learns from the rows whose ``key`` is in ``target``, the other from
    those in ``background``, by default all; rows of neither are scored too.
    Both know every word and every pair of words of their texts. The
    background's counts are scaled to the target's size.

    Documents are dealt into blocks of bounded size. Each block sends its words
    and pairs, once each, to where their range of keys is added up, and gets
    the totals back in the same order. So no task holds a whole model, and a
    frequent pair is one entry a block however often it is used.
    """
    made = StructType.fromDDL(SCORES)
    keep = [c for c in dict.fromkeys(keep) if c not in made.names]
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")).cast("bigint"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    column = F.col(text).cast("string")
    block = lambda: F.pmod(F.when(F.col(key).isNull(), F.xxhash64(column)).otherwise(F.xxhash64(key)), F.lit(blocks)).alias("__block")
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], column.alias("__text"), block())
    learned = [t.select(F.col(key).cast(docs.schema[key].dataType).alias("__key"), F.lit(m).alias("__model"))
               for m, t in enumerate((target, background)) if t is not None]
    learned = learned[0] if background is None else learned[0].unionByName(learned[1])
    learned = learned.filter("__key IS NOT NULL").withColumn("__block", F.pmod(F.xxhash64("__key"), F.lit(blocks)))
    counted = docs.select(F.col(key).alias("__key"), column.alias("__text"), block()).groupBy("__block").cogroup(learned.groupBy("__block")) \
        .applyInArrow(_count_block(blocks // BLOCKS_A_RANGE + 1, background is None), "block bigint, range bigint, keys binary, target binary, background binary")
    totals = Scratch(docs.sparkSession).store(counted.groupBy("range").applyInArrow(
        _add_up, "block bigint, range bigint, target binary, target_words bigint, background binary, background_words bigint, words bigint"))
    words, *sizes = (n or 0 for n in totals.agg(F.sum("words"), F.sum("target_words"), F.sum("background_words")).first())
    scales = (1.0, sizes[0] / max(1, sizes[1]))
    out = StructType([rows.schema[c] for c in keep] + made.fields)
    types = [f.type for f in to_arrow_schema(made)]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("range")
        word, pair, text = word_keys(texts["__text"].to_pylist())
        after = np.flatnonzero(pair)
        at = np.unique(np.concatenate([word, pair[after]]), return_inverse=True)[1]
        at_word, at_pair = at[:len(word)], at[len(word):]
        n = np.bincount(text[after], minlength=len(texts))
        losses = []
        for model, total, scale in zip(("target", "background"), sizes, scales):
            uses = np.concatenate(_unpacked(known[model])) * scale
            overall = (uses[at_word[after]] + 1) / (total * scale + words + 1)  # one more for words of neither model
            likely = (uses[at_pair] + PRIOR_USES * overall) / (uses[at_word[after - 1]] + PRIOR_USES)
            losses.append(np.bincount(text[after], -np.log(likely), len(texts)) / np.maximum(n, 1))
        values = [n, *losses, losses[0] - losses[1]]
        return pa.Table.from_arrays([*(texts[c] for c in keep), *(pa.array(v, type=t) for v, t in zip(values, types))], names=out.names)

    return rows.groupBy("__block").cogroup(totals.select("block", "range", "target", "background").groupBy("block")) \
        .applyInArrow(score, out)
