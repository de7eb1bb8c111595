"""Personal data in texts: spans with a fixed form, and words that give away
whose data they stand beside."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch

# Possessive quantifiers and the places where a match may begin keep the search
# linear in texts with long runs of letters or digits; neither changes what is
# found. \G is the end of the match before.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick search that finds something in every text with a match.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
TERM = "term"
KINDS = (*PATTERNS, TERM)
#: A term is a run of letters, this many at least.
LETTERS, LEAST_LETTERS = r"\p{L}\p{M}", 3
#: Words on either side of an entity that count as standing beside it, about as
#: far as a long sentence goes.
REACH = 25
#: Bits that may be missing to tell the entity from a term: 1 means that the
#: entity stands beside half of the term's uses.
LEAST_BITS = 1.0
#: Words that make a shingle when texts are compared.
SHINGLE = 5
#: Stands for an entity among the words of a text; no letter, and private to this module.
ENTITY = "\ue000"
#: Values, and characters, that are handled together: work on long arrays and
#: texts grows with their length, not with its square.
RUN, BLOCK = 128, 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array that isn't empty, ``combine`` over all numbers
    up to it. Numbers must not be negative, and 0 must not change a result."""
    total = lambda array: F.aggregate(array, F.lit(0), combine)
    runs = lambda n: F.transform(F.sequence(F.lit(0), F.floor((F.size(n) - 1) / RUN).cast("int")),
                                 lambda i: F.slice(n, i * RUN + 1, RUN))
    within = lambda run, before: F.transform(run, lambda _, i: combine(before, total(F.slice(run, 1, i + 1))))
    return _let(_let(numbers, runs), lambda all_runs: _let(F.transform(all_runs, total), lambda totals: F.flatten(
        F.transform(all_runs, lambda run, i: _let(total(F.slice(totals, 1, i)), lambda before: within(run, before))))))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in 0."""
    doubled = lambda c, i: F.when(i % 2 == 1, F.when(c > 4, 2 * c - 9).otherwise(2 * c)).otherwise(c)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    return F.aggregate(F.transform(each, doubled), F.lit(0), lambda a, x: a + x) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
                             .rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda m: _luhn(_digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def find_spans(text: Column, pattern: Column | str, possible: Column) -> Column:
    """Array of (start, end, match) in code points, end exclusive: what stands
    between matches gives their places. Texts where no match is ``possible``
    aren't searched."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    length = lambda t: F.coalesce(F.length(t), F.lit(0))
    ends = lambda found: _running(F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: length(gap) + length(m)),
                                  lambda a, b: a + b)
    placed = _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.zip_with(
        found, ends(found), lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("match"))))
    return F.when(possible, F.filter(placed, lambda s: s.match.isNotNull())) \
        .otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>"))


def find_personal_data(text: Column) -> Column:
    """Array of (start, kind, end, match) by start, then kind; ``kind`` is the
    place of the kind in PATTERNS."""
    def of_kind(place: int, kind: str) -> Column:
        valid = F.filter(find_spans(text, PATTERNS[kind], F.rlike(text, F.lit(HINTS[kind]))), lambda s: VALID[kind](s.match))
        return F.transform(valid, lambda s: F.struct(s.start.alias("start"), F.lit(place).alias("kind"),
                                                     s.end.alias("end"), s.match.alias("match")))

    return F.array_sort(F.concat(*[of_kind(i, kind) for i, kind in enumerate(PATTERNS)]))


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), f"[^{LETTERS}]+"), lambda w: F.length(w) >= LEAST_LETTERS)


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to ``end`` of a text given in blocks."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    block = lambda i: F.coalesce(F.get(blocks, i), F.lit(""))
    return F.when(start >= end, "").when(first == last, F.substr(block(first), start % BLOCK + 1, end - start)).otherwise(
        F.concat(F.substr(block(first), start % BLOCK + 1, F.lit(BLOCK)),
                 F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                 F.substr(block(last), F.lit(1), end % BLOCK)))


def _reached(spans: Column) -> Column:
    """For each span, where the furthest up to it ends."""
    return _running(F.transform(spans, lambda s: s.end), lambda a, b: F.greatest(a, b))


def _replace(text: Column, spans: Column, stand_in: Callable[[Column, Column], Column]) -> Column:
    """The text with ``stand_in(span, reached)`` in place of each of the sorted
    spans; ``reached`` is where those before end."""
    def fill(blocks: Column, reached: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reached, i - 1), F.lit(0))
        parts = F.transform(spans, lambda s, i: F.concat(_cut(blocks, before(i), s.start), stand_in(s, before(i))))
        return F.concat(F.array_join(parts, ""), _cut(blocks, before(F.size(reached)), F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(_let(blocks, lambda b: _let(_reached(spans), lambda r: fill(b, r))))


def _blank(text: Column, spans: Column) -> Column:
    """The text with spaces in place of its spans."""
    return _replace(text, spans, lambda s, reached: F.repeat(F.lit(" "), F.greatest(s.end - F.greatest(s.start, reached), F.lit(0))))


def _beside(text: Column, spans: Column) -> Column:
    """Array of (entity, terms): the different terms within REACH words of each
    entity. Where spans overlap, the first is the entity."""
    marked = _replace(F.translate(text, ENTITY, " "), spans,
                      lambda s, reached: F.when(s.start >= reached, F.lit(f" {ENTITY} ")).otherwise(""))
    words = F.filter(F.split(F.lower(marked), f"[^{LETTERS}{ENTITY}]+"), lambda w: w != "")
    leading = _let(_reached(spans), lambda reached: F.filter(
        spans, lambda s, i: s.start >= F.coalesce(F.get(reached, i - 1), F.lit(0))))
    near = lambda all_words, at: F.array_distinct(F.filter(
        F.slice(all_words, F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH)) + REACH + 1),
        lambda w: F.length(w) >= LEAST_LETTERS))
    places = lambda all_words: F.filter(F.transform(all_words, lambda w, i: F.when(w == ENTITY, i)), lambda i: i.isNotNull())
    return _let(words, lambda all_words: F.zip_with(leading, places(all_words), lambda s, at: F.struct(
        F.xxhash64(s.kind, F.lower(s.match)).alias("entity"), near(all_words, at).alias("terms"))))


def _signature(text: Column) -> Column:
    """Four values of a text's shingles; texts that share four fifths of their
    shingles agree in one of them at least, but for one pair in 600."""
    words = F.filter(F.split(F.lower(text), f"[^{LETTERS}0-9]+"), lambda w: w != "")
    shingles = _let(words, lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
                                                 lambda i: F.xxhash64(F.slice(w, i + 1, SHINGLE))))
    return _let(shingles, lambda one: _let(F.transform(one, lambda h: F.xxhash64(h)), lambda two: F.array(
        F.array_min(one), F.array_max(one), F.array_min(two), F.array_max(two))))


def _text(docs: DataFrame, text: str) -> Column:
    """The column ``text``, NULL counting as empty."""
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def disclosing_terms(docs: DataFrame, scratch: Scratch, text: str = "text") -> DataFrame:
    """(term, bits): terms that give away a protected entity, with the bits that
    are missing to be sure of it.

    Entities are the e-mail addresses, numbers and IP addresses found by form.
    The estimate is -log2 P(entity | term): the rows in which the term stands
    within REACH words of the entity, among those in which it stands at all.

    Chance and copies are no evidence. Term and entity have to meet in two
    texts that aren't near copies of each other. And the rows in which they
    meet must be so many that, were the entity spread over all rows at random,
    less than one of all terms that it meets so often would be expected to
    (Chernoff's bound); so the words of a site that has an address on every page
    stay. Words that stand nowhere but beside one address go, whatever they mean.
    """
    found = docs.select(F.monotonically_increasing_id().alias("row"), _text(docs, text).alias("text")) \
        .withColumn("spans", find_personal_data(F.col("text"))).filter(F.size("spans") > 0)
    beside = found.select("row", _signature(F.col("text")).alias("signature"), F.explode(_beside(F.col("text"), F.col("spans"))).alias("b")) \
        .select("row", "signature", "b.entity", "b.terms")
    beside = scratch.store(beside)
    value = [F.get("signature", F.lit(i)) for i in range(4)]
    differ = [F.min(v) != F.max(v) for v in value]
    apart = differ[0] & differ[1] & differ[2] & differ[3]
    entities = beside.groupBy("entity").agg(F.count_distinct("row").alias("entity_rows"), apart.alias("apart")).filter("apart").drop("apart")
    entities = scratch.store(entities)
    pairs = scratch.store(
        beside.join(entities, "entity").select("row", "signature", "entity", "entity_rows", F.explode("terms").alias("term"))
        .groupBy("term", "entity", "entity_rows").agg(F.count_distinct("row").alias("shared"), apart.alias("apart"))
        .filter("apart").drop("apart"))
    tested = pairs.groupBy("entity").agg(F.count(F.lit(1)).alias("tested"))
    uses = docs.select(F.explode(F.array_distinct(_terms(_text(docs, text)))).alias("term")) \
        .groupBy("term").agg(F.count(F.lit(1)).alias("rows"))
    share, by_chance = F.least(F.col("shared") / F.col("rows"), F.lit(1.0)), F.col("entity_rows") / F.lit(float(max(docs.count(), 1)))
    against = F.when(share == 1, 0.0).otherwise((1 - share) * F.log2((1 - share) / (1 - by_chance)))
    evidence = F.when(share > by_chance, F.col("rows") * (share * F.log2(share / by_chance) + against)).otherwise(0.0)
    return pairs.join(uses, "term").join(tested, "entity") \
        .filter((-F.log2(share) <= LEAST_BITS) & (evidence > F.log2("tested"))) \
        .groupBy("term").agg(F.min(-F.log2(share)).alias("bits"))


def find_private(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``base``, the spans of PATTERNS, and
    ``spans``, these and every use of a disclosing term outside them. Both are
    arrays of (start, kind, end, match), as ``find_personal_data`` gives them;
    places are code points of the whole text.

    Each row gives one, repeated rows too, and an empty table an empty one. NULL
    and empty texts have no spans. A kept column named ``base`` or ``spans`` is
    left out.
    """
    scratch = Scratch(docs.sparkSession)
    keep = [c for c in dict.fromkeys(keep) if c not in ("base", "spans")]
    terms = scratch.store(disclosing_terms(docs, scratch, text))
    column = _text(docs, text)
    digest = F.xxhash64(column, F.length(column)).alias("__digest")
    used = docs.select(digest, F.explode(F.array_distinct(_terms(column))).alias("__term"))
    used = scratch.store(used.join(terms.select(F.col("term").alias("__term")), "__term")
                         .groupBy("__digest").agg(F.array_sort(F.collect_set("__term")).alias("__terms")))
    pattern = F.concat(F.lit(f"(?iu)(?<![{LETTERS}])(?:"), F.array_join("__terms", "|"), F.lit(f")(?![{LETTERS}])"))
    marked = F.transform(
        find_spans(_blank(F.col("__text"), F.col("base")), F.coalesce(pattern, F.lit("$^")), F.lit(True)),
        lambda s: F.struct(s.start.alias("start"), F.lit(len(PATTERNS)).alias("kind"), s.end.alias("end"), s.match.alias("match")))
    rows = docs.select(*[docs[f"`{c}`"] for c in keep], column.alias("__text"), digest)
    return rows.join(used, "__digest", "left").withColumn("base", find_personal_data(F.col("__text"))) \
        .withColumn("spans", F.when(F.col("__terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", marked)))) \
        .select(*[F.col(f"`{c}`") for c in keep], "base", "spans")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's kind in its place, e.g. [EMAIL]. Where spans
    overlap, the first stands for all of them."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    return _replace(text, spans, lambda s, reached: F.when(s.start >= reached, F.get(names, s.kind)).otherwise(""))


def describe_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
