"""How much of a text repeats itself: characters in repeated n-grams and lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ridelake.llm.texts import map_texts

SYMBOLS = "#*$%&|<>"
#: A text may hold at most this share of its characters in its most frequent
#: n-gram, by words of the n-gram.
MOST_IN_TOP = {2: 0.20, 3: 0.18, 4: 0.16}
#: ... and in n-grams that repeat an earlier one.
MOST_IN_REPEATS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: ... and in lines that repeat an earlier one.
MOST_IN_LINES = 0.30
#: Texts with fewer words are rejected, as are those with a larger share (in
#: percent) of their words in repeated windows of WINDOW words.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5

SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, kept boolean, line_coverage double, coverage map<int,double>")

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _Words:
    """The words of several texts in flat arrays."""

    codes: np.ndarray  # equal for equal words
    chars: np.ndarray
    text: np.ndarray  # of each word: its text
    n: int  # texts


def _flat(split: list[list[bytes]]) -> _Words:
    words = [w for s in split for w in s]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    if not words:
        none = np.zeros(0, dtype=np.int64)
        return _Words(none.astype(np.uint64), none, none, len(split))
    place = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(place.__getitem__, words), dtype=np.uint64, count=len(words))
    first_bytes = (np.frombuffer(b"".join(words), dtype=np.uint8) & 0xC0) != 0x80
    starts = np.cumsum([0, *map(len, words)])[:-1]
    return _Words(codes, np.add.reduceat(first_bytes, starts, dtype=np.int64), np.repeat(np.arange(len(split)), sizes), len(split))


def _scrambled(codes: np.ndarray) -> np.ndarray:
    """Word codes as 64 random-looking bits."""
    x = (codes + np.uint64(1)) * _FACTOR
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Words inside a window of ``n`` words that begins at one of ``starts``."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[str | None]) -> list:
    """Columns of ``SCHEMA`` for whole texts (NULL: no words).

    Words end at ASCII white space. The hash of an n-gram follows from that of
    the (n-1)-gram at the same place, for all lengths up to the longest and
    for all texts at once; equal hashes within a text are equal n-grams.
    """
    split = [(t or "").encode().split() for t in texts]
    words = _flat(split)
    per_text = lambda weights: np.bincount(words.text, weights=weights, minlength=words.n)
    chars = per_text(words.chars)
    some = np.maximum(chars, 1)
    mixed = _scrambled(words.codes)
    rolling = _scrambled(words.text.astype(np.uint64))
    coverage: dict[int, np.ndarray] = {}
    repeated = np.zeros(words.n)
    for n in range(1, max(MOST_IN_REPEATS) + 1):
        size = len(mixed) - n + 1
        if size <= 0:
            break
        rolling = rolling[:size] * _FACTOR + mixed[n - 1:]
        if n < min(MOST_IN_TOP):
            continue
        inside = np.flatnonzero(words.text[:size] == words.text[n - 1:])
        of = pd.factorize(rolling[inside])[0]  # numbered in order of their first place
        times = np.bincount(of, minlength=1)
        if n in MOST_IN_TOP:
            length = np.convolve(words.chars, np.ones(n, dtype=np.int64))[n - 1:][inside]
            top = np.zeros(words.n)
            again = times[of] > 1
            np.maximum.at(top, words.text[inside[again]], (length * times[of])[again])
            coverage[n] = top / some
        if n == WINDOW:
            repeated = per_text(_covered(inside[times[of] > 1], n, len(mixed)))
        if n in MOST_IN_REPEATS:
            later = np.r_[-1, np.maximum.accumulate(of)[:-1]] >= of if len(of) else np.zeros(0, dtype=bool)
            coverage[n] = per_text(words.chars * _covered(inside[later], n, len(mixed))) / some
    n_words = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    lines = [_repeated_lines(t or "") for t in texts]
    line_share = np.array([c for _, c in lines]) / some
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)
    kept = ~failed & (line_share <= MOST_IN_LINES)
    for n, share in coverage.items():
        kept &= share <= (MOST_IN_TOP | MOST_IN_REPEATS)[n]
    shares = [[(n, float(coverage[n][i])) for n in coverage] for i in range(words.n)]
    return [n_words, chars.astype(np.int64), [sum(map((t or "").count, SYMBOLS)) for t in texts], [k for k, _ in lines],
            repeated.astype(np.int64), failed, kept, line_share, shares]


def _repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    seen: set[str] = set()
    number = chars = 0
    for line in text.split("\n") if "\n" in text else ():
        if line in seen:
            if words := line.encode().split():
                number += 1
                chars += len(b"".join(words).decode())
        else:
            seen.add(line)
    return number, chars


def repetition(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with the measures of ``SCHEMA``."""
    return map_texts(docs, measure, SCHEMA, keep=keep, text=text)
