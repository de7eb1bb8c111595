"""Operators on whole texts against plain Python, on small rows made up here."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm import bpe, contamination, cross_entropy, disclosure, queries, repetition, sharding, simhash, toxicity
from ridelake.llm.components import connected_components
from ridelake.llm.scratch import Scratch

WORDS = "the of and river stone bridge Über école night train signal copper winter garden letter".split()
ODD = [None, "", " \n\t", "a", "x\x00y ß İ Σ", "é" * 3000, "one two", "ab " * 4000]


def made_up(n, seed=1, length=60):
    r = random.Random(seed)
    return [" ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(r.randrange(5, length))) for _ in range(n)]


def table(spark, texts, **extra):
    """Documents with repeated rows and columns that operators also make."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, toxicity double")


def test_repetition_counts(spark):
    texts = [*ODD, *made_up(20), "a b c d e f g " * 9, "same line\nsame line\n\n\nsame line \nsame line", "x y\n" * 30]
    got = {r.doc_id: r for r in repetition.repetition(table(spark, texts), ["doc_id", "n_words"]).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        inside = {k for j in range(len(words) - 4) if windows[tuple(words[j:j + 5])] > 1 for k in range(j, j + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert got[len(ODD)].kept  # ordinary prose


def test_repeated_lines_reject_a_text():
    prose = made_up(1, 5, 400)[0].split()
    lines = [" ".join(prose[i:i + 4]) for i in range(0, 40, 4)]
    kept = repetition.measure(["\n".join(lines), "\n".join(x for line in lines for x in (line, line))])[6]
    assert list(kept) == [True, False]


def test_bpe_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    library = Tokenizer.from_file(path)
    texts = [*ODD, *made_up(20), "I'LL don't <|endoftext|>x<|startoftext|>", "aaaaaaa aaa !!!???", "中文 🙂🙂 ½ ٣٤", "ΟΔΟΣ Σ"]
    for row in bpe.encode(table(spark, texts), bpe.WordBpe(path), ["doc_id"]).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_near_duplicates_equal_all_pairs(spark):
    prose = made_up(12, 3, 200)
    copies = [t.replace("river", "rivers", k % 4) + " end" * (k % 3) for t in prose for k in range(12)]
    texts = [*ODD, *copies]
    bits = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(len(texts)):
                if (bits[i] ^ bits[j]).bit_count() <= 4 and root[j] < root[i]:
                    root[i], changed = root[j], True
    docs = table(spark, texts)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts) + 1
    assert all(r.component == root[r.doc_id] and r.bits % (1 << 64) == bits[r.doc_id] for r in got)
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_key_are_compared_too(spark):
    a, b = made_up(2, 9, 90)
    rows = spark.createDataFrame([(None, a), (None, b), (7, b)], "doc_id bigint, text string")
    assert {(r.doc_id, r.text) for r in simhash.keep_representatives(rows).collect()} == {(None, a), (7, b)}


def test_close_fingerprints_are_linked_whatever_bits_differ(spark):
    r = random.Random(4)
    centres = [r.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in r.sample(range(64), r.randrange(0, 7))) for c in centres for _ in range(20)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "bits bigint"), 4)
    found = {(x.node): x.root for x in connected_components(links, Scratch(spark)).collect()}
    ids = [v for v, in signed]
    for a in ids:
        for b in ids:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                assert found.get(a, a) == found.get(b, b)


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(links, Scratch(spark)).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 1000: 1000, 1001: 1000}


def test_contamination_equals_all_windows(spark):
    items = [*made_up(6, 7, 40), "two words", "the1", "", None, "École Übung " * 8]
    prose = made_up(10, 8, 120)
    texts = [*ODD, *prose, items[0], prose[0] + " " + items[1].upper(), " ".join(items[2].split()[:12]), "Two-Words, two words",
             "école übung " * 8, "École Übung " * 7, items[3] + " " + items[3]]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id bigint, text string")
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    windows = {}
    for i, item in enumerate(items):
        w = lower(item)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[j:j + 13]), set()).add(str(i))
    docs = table(spark, texts)
    for row in contamination.contamination(docs, benchmark, ["doc_id"]).collect():
        w, hit, found = lower(texts[row.doc_id]), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[j:j + n]))):
                    hit |= {*range(j, j + n)}
                    found |= own
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
    assert contamination.contamination(docs.limit(0), benchmark, ["doc_id", "n_words"]).columns == ["doc_id", "n_words", "n_hit", "items"]
    assert contamination.contamination(docs, benchmark.limit(0), ["doc_id"]).agg(F.sum("n_hit")).first()[0] == 0


def test_contamination_finds_copies_with_capital_sigma(spark):
    item = "Ο Δ.Σ. της ΟΔΟΣ.Σ αποφάσισε"
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, item), (2, f"Χθες: {item}!"), (3, "Δ.Σ.")], "doc_id bigint, text string")
    found = contamination.contamination(docs, benchmark, ["doc_id"]).collect()
    assert {r.doc_id: r.n_hit for r in found} == {1: 7, 2: 7, 3: 0}


# Made-up addresses and numbers; none belongs to anybody.
PRIVATE = ["mail a.b@c.d._e@f.gh now", "ip 1.2.3.4.5 300.1.1.1 010.0.0.255", "card 4111 1111 1111 1111, 4111-1111-1111-1112",
           "+1 (988) 555-2485 and +1 22", "é +49 30 1234567 x@y.zz", "9" * 5000, "a" * 20000 + "@", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8"]


def test_personal_data_spans(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) < 256 for x in match.split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    texts = [*ODD, *PRIVATE]
    found = disclosure.find_private(table(spark, texts), ["doc_id"]) \
        .select("doc_id", disclosure.describe_spans(F.col("base")).alias("base")).collect()
    for row in found:
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, texts[row.doc_id] or "") if valid(kind, m.group()))
        assert row.base == ",".join(s for _, _, s in spans)


def test_words_that_name_a_person_are_hidden(spark):
    prose = made_up(8, 11)
    texts = [f"{p} Zebulon wrote from z@made.up to {q}" for p, q in zip(prose, prose[1:])] + ["call Zebulon, the river", "the river"] + prose
    docs = table(spark, texts)
    found = disclosure.find_private(docs, ["doc_id", "text"])
    hidden = {r.doc_id: r.t for r in found.select("doc_id", disclosure.replace_spans(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert hidden[7] == "call [TERM], the river"
    assert hidden[8] == "the river"
    assert "[EMAIL]" in hidden[1] and "made.up" not in hidden[1]


def test_two_independent_sightings_name_a_person(spark):
    """Near copies, an address on most pages and common words give nobody away."""
    prose = made_up(60, 12, 90)
    seen = [f"{prose[0]} Ask Orlanda Quist, she reads oq@made.up daily. {prose[1]}", f"{prose[2]} Write to oq@made.up and Quist will answer. {prose[3]}"]
    copy = f"{prose[4]} Only Tervald has tv@made.up here {prose[5]}"
    footer = [f"{p} rare{chr(97 + i // 2)} {WORDS[i % 9]} help@made.up" for i, p in enumerate(prose[6:46])]
    texts = [*seen, copy, copy + " indeed", *footer, "Quist and Orlanda met Tervald by the river", *prose[46:]]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string, digest string")
    assert {r.term for r in disclosure.disclosing_terms(docs, Scratch(spark)).collect()} >= {"quist"}
    found = disclosure.find_private(docs, ["doc_id", "text", "spans", "digest"])
    assert found.columns == ["doc_id", "text", "digest", "base", "spans"]
    hidden = {r.doc_id: r.t for r in found.select("doc_id", disclosure.replace_spans(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert hidden[44] == "[TERM] and Orlanda met Tervald by the river"
    assert hidden[2] == copy.replace("tv@made.up", "[EMAIL]")
    assert all(hidden[4 + i] == t.replace("help@made.up", "[EMAIL]") for i, t in enumerate(footer))
    assert disclosure.find_private(docs.limit(0), ["doc_id"]).count() == 0


def test_replaced_spans_equal_plain_slices(spark):
    r = random.Random(8)
    rows = []
    for i in range(60):
        text = "".join(r.choice("aé😀 \n") for _ in range(r.choice([0, 9, 1024, 2048, 5000])))
        starts = sorted(r.randrange(len(text)) for _ in range(r.choice([0, 3, 300]))) if text else []
        rows.append((i, text, sorted((a, r.randrange(5), min(len(text), a + r.choice([1, 5, 1500])), "") for a in starts)))
    docs = spark.createDataFrame(rows, "id int, text string, spans array<struct<start:int,kind:int,end:int,match:string>>")
    for row in docs.select("id", disclosure.replace_spans(F.col("text"), F.col("spans")).alias("t")).collect():
        _, text, spans = rows[row.id]
        out, at = "", 0
        for start, kind, end, _ in spans:
            if start >= at:
                out += text[at:start] + f"[{disclosure.KINDS[kind].upper()}]"
            at = max(at, end)
        assert row.t == out + text[at:]


def test_shuffle_sizes_and_slots(spark, tmp_path):
    table(spark, [*ODD, *made_up(995)]).repartition(7).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    dealt = sharding.shuffle_into_shards(docs, 8, seed=3)
    rows = dealt.collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == [*range(8)] and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert sorted(map(str, rows)) == sorted(map(str, dealt.collect()))
    assert sharding.shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_communication_matrix_is_a_fair_draw():
    draws = np.array([sharding.communication_matrix([6, 3, 0, 3], 4, seed) for seed in range(3000)])
    assert (draws.sum(axis=1) == 3).all() and (draws.sum(axis=2) == [6, 3, 0, 3]).all()
    assert np.allclose(draws[:, 0].mean(axis=0), 1.5, atol=0.06)
    assert np.isclose(draws[:, 0, 0].var(), 6 * 0.25 * 0.75 * 6 / 11, atol=0.05)


def test_segments_equal_a_search_over_all(spark):
    r = random.Random(5)
    for _ in range(300):
        scores = [r.choice([toxicity.DRIFT] * 6 + [1.0, 2.5]) for _ in range(r.randrange(40))]
        found = sorted((a, b) for _, a, b in toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0]))
        assert found == sorted(_maximal(scores, 0, len(scores)))


def _maximal(scores, start, stop):
    """The best segment, the shortest of equals, and those of what lies on both sides."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return [*_maximal(scores, start, a), (a, b - 1), *_maximal(scores, b, stop)]


def test_toxicity_on_texts_it_did_not_see(spark, data_dir):
    scored = queries.toxic_documents(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    right = {(r.toxic, r.predicted): r["count"] for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] > 0.85 * (right[1, 1] + right.get((1, 0), 0))
    assert right[0, 0] > 0.98 * (right[0, 0] + right.get((0, 1), 0))


def test_toxicity_without_labels(spark):
    docs = table(spark, ODD)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r.toxicity < 0.5 for r in toxicity.score(docs, model, ["doc_id", "toxicity"]).collect()} == {True}


def test_cross_entropy_tells_good_texts_from_others(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(queries.held_out())
    rows = queries.language_model_scores(spark, folder).join(labels, "doc_id").select("quality", "difference").collect()
    good, bad = ([r.difference for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g < b for g in good for b in bad]) > 0.8


def test_cross_entropy_of_odd_texts(spark):
    docs = table(spark, [*ODD, *made_up(5)])
    rows = {r.doc_id: r for r in cross_entropy.cross_entropy_difference(docs, docs.filter("doc_id > 8"), ["doc_id"]).collect()}
    assert rows[0].n_words == 0 and rows[0].difference == 0
    assert rows[9].difference < rows[7].difference


def test_cross_entropy_counts_every_word_and_pair(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 1 << 18)  # several blocks
    r = random.Random(6)
    texts = [" ".join(f"w{r.randrange(100_000)}" for _ in range(2000)) + " the end" * 9 for _ in range(90)] + ["the end", "w1 unheard", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    split = [["", *(t or "").split()] for t in texts]
    target, background = docs.filter("doc_id % 3 = 0"), docs.filter("doc_id != 91")
    models = [[s for i, s in enumerate(split) if i % 3 == 0], [s for i, s in enumerate(split) if i != 91]]
    words = [Counter(w for s in m for w in s) for m in models]
    pairs = [Counter(p for s in m for p in zip(s, s[1:])) for m in models]
    sizes, known = [c.total() for c in words], len({w for s in split for w in s}) + 1
    for row in cross_entropy.cross_entropy_difference(docs, target, ["doc_id"], background).collect():
        s, losses = split[row.doc_id], []
        for w, p, scale in zip(words, pairs, (1, sizes[0] / sizes[1])):
            likely = [(p[a, b] * scale + 20 * (w[b] * scale + 1) / (sizes[0] + known)) / (w[a] * scale + 20) for a, b in zip(s, s[1:])]
            losses.append(-np.log(likely).mean() if likely else 0)
        assert row.n_words == len(s) - 1
        assert np.allclose([row.target_loss, row.background_loss, row.difference], [*losses, losses[0] - losses[1]])
