"""Manifests against a tree built in plain Python. Rows and their changed copies are made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ridelake.llm import manifest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def encode(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([H(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def way_up(tree, at):
    """Place in the run and the run's other digests, level by level."""
    for level in tree[:-1]:
        start = at - at % 16
        run = level[start:start + 16]
        yield at - start, run[:at - start] + run[at - start + 1:]
        at //= 16


def by_hand(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, encode(*r[:3]))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([encode(*r[:3]) for r in groups[g]]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    for n, g in enumerate(order):
        for at, row in enumerate(groups[g]):
            node, beside = encode(*row[:2], row[3]), []
            for place, others in [*way_up(trees[g], at), *way_up(top, n)]:
                node = H(*others[:place], node, *others[place:])
                beside += others
            yield row[0], trees[g][0][at], trees[g][-1][0], top[-1][0], H(*beside), node, node == top[-1][0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17}, {"a": 700, "b": 1, "é": 31, None: 5} | {f"s{i:02}": 1 for i in range(20)}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(i * 7 % 5000, g, None if i % 11 == 3 else f"Text {i} ß" * (i % 3), None if i % 11 == 3 else f"{'t' if i % 4 == 0 else 'T'}ext {i} ß" * (i % 3))
            for g, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, "a", "", "")]
    table = spark.createDataFrame(rows, "id bigint, source string, text string, copy string")
    columns = lambda text: [F.col("id"), F.col("source"), F.col(text)]
    # Small blocks, so that trees hold many of them.
    got = manifest.verified_manifest(table, "id", "source", columns("text"), columns("copy"), levels=1).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, by_hand(rows)))
    assert {r.verified for r in got} <= {True, False}


def test_large_blocks_and_no_rows(spark):
    rows = [(i, "a", f"x{i}", f"x{i}") for i in range(4200)]
    table = spark.createDataFrame(rows, "id bigint, source string, text string, copy string")
    columns = [F.col("id"), F.col("source"), F.col("text")]
    got = manifest.verified_manifest(table, "id", "source", columns, columns).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand(rows))
    assert manifest.verified_manifest(table.limit(0), "id", "source", columns, columns).count() == 0
