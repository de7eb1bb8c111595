"""Removal of repeated passages against a plain search, on texts made up here."""

import random
import re

import numpy as np
import pytest

from ridelake.llm import fm_index, repeats


def test_index_finds_all_places():
    r = np.random.default_rng(2)
    text = r.integers(0, 4, 3000)
    text[-1] = 0
    index = fm_index.FmIndex(text, 8)
    starts = np.array([i for i in range(2990) if text[i:i + 8].all()])
    which, start, end = index.shared(starts, 8)
    found = {int(starts[w]): sorted(index.order[a:b].tolist()) for w, a, b in zip(which, start, end)}
    places = {}
    for i in starts.tolist():
        places.setdefault(tuple(text[i:i + 8]), []).append(i)
    assert found == {i: p for p in places.values() if len(p) > 1 for i in p}


def by_hand(rows, window=20):
    """The kept words and the number of words of each (key, text), keys being in order."""
    seen, out = set(), []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def texts():
    r = random.Random(7)
    prose = lambda n: [r.choice("the of and river stone bridge Über night".split()) + str(r.randrange(30)) for _ in range(n)]
    common, chorus = prose(20), prose(57)
    made = [None, "", " \n\t", "a b", "ja " * 500, "ja nein " * 30, " ".join(prose(4000))]
    for i in range(60):
        made.append(" ".join([*prose(r.randrange(50)), *(common if i % 2 else chorus), *prose(r.randrange(40))]))
        if i % 5 == 0:  # a near copy, and an exact one
            made += [made[-1].replace("river", "lake", 2) + "\x0b end", made[-1]]
    return [*made, " ".join(prose(30)) + " " + " ".join(common * 3)]


@pytest.mark.parametrize("hot_uses,shard_words", [(repeats.HOT_USES, repeats.SHARD_WORDS), (10, 500)])
def test_removal_equals_plain_search(spark, hot_uses, shard_words):
    rows = list(enumerate(texts()))
    table = spark.createDataFrame([(k, t, 7, "x") for k, t in reversed(rows)], "doc_id bigint, text string, n_words int, place string")
    got = repeats.remove_repeats(table, hot_uses=hot_uses, shard_words=shard_words).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == by_hand(rows)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)


def test_repeated_rows_and_missing_keys(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text), (3, text), (3, text), (4, "one two")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("3", 25), ("3", 25), ("4", 0), ("None", 0)]
    twice = repeats.remove_repeats(spark.createDataFrame(rows[1:3], "doc_id int, text string")).collect()
    assert [r.n_removed for r in twice] == [0, 0]
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0


@pytest.mark.parametrize("period,words", [(1, 21), (1, 32), (2, 22), (3, 31), (12, 32), (13, 33)])
def test_windows_that_come_again_within_a_few_words(spark, period, words):
    chant = " ".join(f"la{i % period}" for i in range(words))
    rows = [(1, chant), (2, " ".join(f"w{i}" for i in range(40)))]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == by_hand(rows)
