"""Toxic passages: segments of a text whose words are likelier in toxic texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field, replace

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.texts import emit_rows, map_texts, text_lists

WORD = re.compile(r"[^\W\d_]+")
#: Letters that stand for all words beginning with them, which gives rare
#: forms of a known word some evidence.
STEM = 4
#: Added to each word's number of texts in either class: a flat Dirichlet prior.
PRIOR = 0.5
#: What a word without a significant weight adds to a segment.
DRIFT = -0.1
#: Smaller weights count as none.
LEAST_WEIGHT = 1.0
#: A passage is significant if a clean text has its like with a lower probability.
SIGNIFICANT = 0.01
#: More surprise doesn't change a score.
MOST_SURPRISE = 30.0
#: Rows that count texts by class, not the words before a word.
CLEAN, TOXIC = -1, -2
#: Labelled texts that the word weights are learned from, at most.
MAX_LABELLED = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and stems (those above zero); the extreme-value law of
    clean texts, in which a segment above s appears by chance in a text of n
    words with probability scale * n * exp(-decay * s); and the log-odds of a
    toxic text by the surprise of its passages: intercept + slope * surprise."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    decay: float = 1.0
    intercept: float = -math.log(9)
    slope: float = 1.0


class _Weights(dict):
    """Words seen before, with what they add."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        value = self.model.words.get(word)
        if value is None:
            value = self.model.stems.get(word[:STEM], 0.0) if len(word) >= STEM else 0.0
        self[word] = value
        return value


def segments(hits: list[tuple[int, float]]) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments of a text: (score, first word, last word).

    ``hits`` are the positions and weights of the words above zero; every word
    between adds ``DRIFT``. One pass finds the segments that no extension and
    no part beats, each word entering and leaving the list of open segments
    once.
    """
    open_: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, nearest lower start
    total, last = 0.0, -1
    for at, weight in hits:
        total += DRIFT * (at - last - 1)
        before, total, last = total, total + weight, at
        first = at
        j = len(open_) - 1
        while True:
            while j >= 0 and open_[j][0] >= before:
                j = open_[j][4]
            if j < 0 or open_[j][1] >= total:
                break
            before, first = open_[j][0], open_[j][2]
            del open_[j:]
            j -= 1
        open_.append((before, total, first, at, j))
    return [(after - before, first, end) for before, after, first, end, _ in open_]


def _passages(text: str | None, weights: _Weights) -> tuple[int, list[tuple[float, int, int]]]:
    words = WORD.findall((text or "").lower())
    hits = [(i, w) for i, w in enumerate(map(weights.__getitem__, words)) if w]
    return len(words), segments(hits)


def _surprise(n_words: int, found: list[tuple[float, int, int]], model: ToxicityModel) -> tuple[float, int]:
    """How unlikely a clean text of ``n_words`` has such passages: the negative
    log probability of the significant ones together, else of the best one.
    Also the number of significant passages."""
    each = sorted((-math.log(-math.expm1(-model.scale * n_words * math.exp(-model.decay * s)) or 1e-300)
                   for s, _, _ in found), reverse=True)
    significant = sum(x > -math.log(SIGNIFICANT) for x in each)
    return min(MOST_SURPRISE, sum(each[:max(1, significant)])), significant


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
          max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn word weights from labelled texts.

    ``labels`` has ``key`` and ``label`` (0 or 1). At most ``max_labelled``
    keys, chosen by a hash of the key, are used. NULL labels and keys are left
    out; a key labelled both ways counts as toxic. Without labelled texts, or
    with one class only, no word has a weight and every text gets the prior.
    """
    chosen = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()) \
        .groupBy(key).agg(F.max(label).cast("int").alias("__label")).orderBy(F.xxhash64(key), key).limit(max_labelled)
    texts = docs.select(key, "text").join(F.broadcast(chosen), key) \
        .select("text", "__label", (F.pmod(F.xxhash64(key, F.lit("calibration")), F.lit(5)) == 0).alias("apart"))
    weighted = _weigh(texts.filter("not apart"))
    return _calibrate(texts.filter("apart"), weighted) if weighted.words or weighted.stems else weighted


def _weigh(texts: DataFrame) -> ToxicityModel:
    """Log-odds of words and stems in toxic against clean texts (text, label).

    A word counts in as many toxic texts as it has different words before it
    there, at most, so that copies of one toxic text don't make all of its
    words suspicious. The weight is the
    estimate less one standard error.
    """
    def count(batches):
        for part, found in text_lists(batches):
            used: tuple[Counter, Counter] = Counter(), Counter()
            contexts: set[tuple[str, int]] = set()
            for text, is_toxic in zip(found, part.column(1).to_pylist()):
                words = WORD.findall((text or "").lower())
                used[is_toxic].update({term for w in set(words) for term in (w, w[:STEM] + "*")})
                used[is_toxic][""] += 1
                if is_toxic:
                    contexts.update((term, xxhash.xxh32_intdigest(before)) for before, w in zip(["", *words], words)
                                    for term in (w, w[:STEM] + "*"))
            yield {"term": [*used[0], *used[1], *(t for t, _ in contexts)],
                   "context": [*[CLEAN] * len(used[0]), *[TOXIC] * len(used[1]), *(c for _, c in contexts)],
                   "texts": [*used[0].values(), *used[1].values(), *[0] * len(contexts)]}

    uses = emit_rows(texts, count, "term string, context bigint, texts bigint") \
        .groupBy("term", "context").agg(F.sum("texts").alias("texts"))
    in_texts = [F.coalesce(F.sum(F.when(F.col("context") == c, F.col("texts"))), F.lit(0)) for c in (CLEAN, TOXIC)]
    contexts = F.count_if(F.col("context") >= 0)
    counts = uses.groupBy("term").agg(in_texts[0].alias("clean"), in_texts[1].alias("in_toxic"), contexts.alias("contexts")) \
        .select("term", "clean", F.when(F.col("term") == "", F.col("in_toxic")).otherwise(F.least("in_toxic", "contexts")).alias("toxic")) \
        .filter("toxic > 1 or term = ''")
    rows = {r.term: (r.clean, r.toxic) for r in counts.collect()}  # bounded by the labelled texts
    clean, toxic = rows.pop("", (0, 0))
    if not clean or not toxic:
        return ToxicityModel()
    weights = {}
    for term, (c, t) in rows.items():
        odds = math.log((t + PRIOR) / (toxic + 2 * PRIOR)) - math.log((c + PRIOR) / (clean + 2 * PRIOR))
        low = odds - math.sqrt(1 / (t + PRIOR) + 1 / (c + PRIOR))
        if low > LEAST_WEIGHT:
            weights[term] = low
    return ToxicityModel({t: w for t, w in weights.items() if t[-1] != "*"},
                         {t[:-1]: w for t, w in weights.items() if t[-1] == "*" and len(t) > STEM},
                         intercept=math.log(toxic / clean))


def _calibrate(texts: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the chance of segments in clean texts, and the odds by surprise, on
    labelled texts that the weights were not learned from."""
    def best(found):
        lookup = _Weights(model)
        passages = [_passages(t, lookup) for t in found]
        return [n for n, _ in passages], [[s for s, _, _ in p] for _, p in passages]

    rows = map_texts(texts, best, "n int, segments array<double>", keep=["__label"]).collect()  # bounded as above
    clean = [(r.n, max(r.segments, default=0.0)) for r in rows if not r["__label"]]
    beyond = [s - LEAST_WEIGHT for _, s in clean if s > LEAST_WEIGHT]
    words = sum(n for n, _ in clean) or 1
    decay = (len(beyond) + 1) / (sum(beyond) + 1)
    scale = (len(beyond) + 1) / words * math.exp(decay * LEAST_WEIGHT)
    model = replace(model, scale=scale, decay=decay)
    x = [_surprise(r.n, [(s, 0, 0) for s in r.segments], model)[0] for r in rows]
    y = [r["__label"] for r in rows]
    intercept, slope = model.intercept, 1.0
    for _ in range(100):  # damped Newton steps; a weak normal prior keeps separable classes finite
        g = [0.1 * (model.intercept - intercept), 0.1 * (1 - slope)]
        h = [0.1, 0.0, 0.1]
        for a, b in zip(x, y):
            p = _sigmoid(intercept + slope * a)
            g = [g[0] + b - p, g[1] + (b - p) * a]
            h = [h[0] + p * (1 - p), h[1] + p * (1 - p) * a, h[2] + p * (1 - p) * a * a]
        d = h[0] * h[2] - h[1] * h[1]
        step = (h[2] * g[0] - h[1] * g[1]) / d, (h[0] * g[1] - h[1] * g[0]) / d
        most = max(map(abs, step))
        intercept, slope = (v + s * min(1.0, 1 / max(most, 1e-12)) for v, s in zip((intercept, slope), step))
        if most < 1e-6:
            break
    return replace(model, intercept=intercept, slope=slope)


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, x))))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``toxicity`` (0 to 1), the number of
    significant ``passages`` and the words they span, [first, last] each.

    A text without words, NULL too, gets the prior. Whole texts are scanned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the labelled texts it came from

    def run(texts):
        model = shared.value
        lookup = _Weights(model)
        scores, numbers, spans = [], [], []
        for text in texts:
            n, found = _passages(text, lookup)
            surprise, significant = _surprise(n, found, model)
            scores.append(_sigmoid(model.intercept + model.slope * surprise))
            numbers.append(significant)
            best = sorted(found, reverse=True)[:significant]
            spans.append([[first, last] for _, first, last in sorted(best, key=lambda x: x[1])])
        return scores, numbers, spans

    return map_texts(docs, run, "toxicity double, passages int, spans array<array<int>>", keep=keep, text=text)
