"""Byte-pair encoding and decoding of whole texts with a given vocabulary."""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame

from ridelake.llm.texts import map_texts


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others for letters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in shown else next(other)) for b in range(256)]


class WordBpe:
    """A byte-level BPE vocabulary with word ends, from a tokenizer's JSON file.

    Texts are put in NFC and lower case; white space only parts words. Special
    tokens written in a text are single tokens. What counts as a letter follows
    the Unicode version of the ``regex`` package.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.setup(json.load(f))

    def setup(self, spec: dict) -> None:
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]

    @cached_property
    def tokens(self) -> np.ndarray:
        """The token of each id."""
        names = self.vocab | self.special
        tokens = np.full(max(names.values()) + 1, "", dtype=object)
        tokens[[*names.values()]] = [*names]
        return tokens

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the pairs that merge, with their ranks and results."""
        size = len(self.tokens)
        rows = np.array([(self.vocab[a] * size + self.vocab[b], rank, self.vocab[a + b])
                         for rank, (a, b) in enumerate(self.merges)], dtype=np.int64)
        rows = rows[np.argsort(rows[:, 0])]
        return rows[:, 0].copy(), rows[:, 1].copy(), rows[:, 2].copy()

    @cached_property
    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the 256 bytes inside a word and at its end."""
        letters = _byte_letters()
        return (np.array([self.vocab[c] for c in letters]), np.array([self.vocab[c + self.end] for c in letters]))

    @cached_property
    def words(self) -> regex.Pattern:
        """Words of a text, and line ends."""
        return regex.compile(self.pattern + r"|\n")

    @cached_property
    def specials(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and the number of each word's ids (no word
        is empty).

        All symbols stand in one flat array, beside the rank of the pair that
        each forms with the next, found by binary search over the sorted pair
        keys. Each round merges, in every word, the pair of the lowest rank
        wherever it occurs; in a run of equal symbols every second pair, from
        the left. Only pairs beside a merged one are looked up again, and words
        without a pair leave the array.
        """
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        inside, at_end = self.letters
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = inside[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = at_end[data[last]]
        word = np.repeat(np.arange(len(raw)), sizes)
        keys, ranks, merged = self.pairs
        size, none = len(self.tokens), len(keys)
        place = np.full(len(word), none)  # of the pair from each symbol on among the keys
        rank = np.full(len(word), none)

        def look_up(at: np.ndarray) -> None:
            at = at[at < len(word) - 1]
            at = at[word[at] == word[at + 1]]
            pair = symbols[at] * size + symbols[at + 1]
            found = np.minimum(np.searchsorted(keys, pair), none - 1)
            place[at] = found
            rank[at] = np.where(keys[found] == pair, ranks[found], none)

        look_up(np.arange(len(word)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = lowest == none
            done.append((word[over], symbols[over]))
            hit = (rank == lowest) & ~over
            index = np.arange(len(hit))
            hit &= (index - np.maximum.accumulate(np.where(hit, -1, index))) % 2 == 1  # 1st, 3rd ... of a run
            symbols[hit] = merged[place[hit]]
            stay = ~over
            stay[1:] &= ~hit[:-1]
            symbols, word, place, rank, hit = (x[stay] for x in (symbols, word, place, rank, hit))
            changed = np.flatnonzero(hit)
            rank[changed] = none
            look_up(np.concatenate([changed, changed[changed > 0] - 1]))
        of, ids = (np.concatenate(x) for x in zip((word, symbols), *done))
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(raw))

    def split(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all pieces in turn, and the piece of each."""
        # Each letter is lowered by itself: a capital sigma has one small form anywhere.
        found = self.words.findall(unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower())
        ends = np.fromiter((w == "\n" for w in found), dtype=bool, count=len(found))
        return [w for w in found if w != "\n"], np.cumsum(ends)[~ends]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; NULL counts as empty.

        Texts are cut at spaces and line ends, which no word spans, and at
        special tokens; each different piece is encoded once."""
        cut = [self._pieces(t or "") for t in texts]
        flat = list(chain.from_iterable(cut))
        if not flat:
            return [np.zeros(0, dtype=np.int64) for _ in texts]
        place = {p: i for i, p in enumerate(dict.fromkeys(flat))}
        unique, codes = [*place], np.fromiter(map(place.__getitem__, flat), dtype=np.int64, count=len(flat))
        known = {p: self.special[p] for p in unique if p in self.special}
        words, of = self.split(["" if p in known else p for p in unique] if known else unique)
        ids, sizes = self.merge(words)
        sizes = np.bincount(of, weights=sizes, minlength=len(unique)).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        if known:
            at = np.flatnonzero([p in known for p in unique])
            starts[at], sizes[at] = len(ids) + np.arange(len(at)), 1
            ids = np.append(ids, [known[unique[i]] for i in at])
        lengths = sizes[codes]
        before = np.cumsum(lengths) - lengths
        taken = ids[np.repeat(starts[codes] - before, lengths) + np.arange(lengths.sum())]
        last = np.cumsum([0, *map(len, cut)])
        bounds = np.append(before, len(taken))[last]
        return [taken[i:j] for i, j in zip(bounds[:-1], bounds[1:])]

    def _pieces(self, text: str) -> list[str]:
        pieces = text.replace("\n", " ").split(" ")
        if any(t in text for t in self.special):
            pieces = [q for p in pieces for q in self.specials.split(p)]
        return pieces

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, parted by spaces; the vocabulary names no decoder."""
        return " ".join(self.tokens[ids].tolist())


def encode(docs: DataFrame, bpe: WordBpe, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``ids`` (array<int>) of the whole text
    and ``decoded``, the text that they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)  # a fixed vocabulary

    def run(texts):
        ids = shared.value.encode(texts)
        return ids, [shared.value.decode(i) for i in ids]

    return map_texts(docs, run, "ids array<int>, decoded string", keep=keep, text=text)
