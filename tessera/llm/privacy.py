"""Personal data in documents, and the terms that give it away.

Addresses and numbers are found by their form.  Each is a protected entity.  A
term that several different texts hold together with an entity, and few others
hold, tells a reader about the entity even where it was taken out.  How much
it tells is estimated over the whole corpus: the information that a text names
the entity is -log p(entity), and with the term at hand -log p(entity | term) of
it is left.  The disclosure of a term is the share that it gives away.  From one
threshold on a term is generalised, from a higher one it is removed.

All work is done by Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import BROADCAST_ROWS, read, small, store, text_or_empty

# A match can only start where no match would start one character earlier, or
# where the last match ended.  That keeps the search linear in long runs of letters or digits.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}+@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text holds if it can have a match at all.
_HINTS = {"email": r"@[A-Za-z0-9-]+\.", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
#: The number within a match that is too long to be one.
_WITHIN = {"phone": r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)[\x20.-]?)?[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){1,3}(?![0-9])"}
#: Digits in each group of a card number, as cards have them.  Ungrouped ones have 13 to 19.
_CARD_GROUPS = [(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (6, 13)]

#: Characters on each side of an entity that tell texts from edited copies of each other.
CONTEXT_CHARS = 60
#: Words before and after a term that do the same.
TERM_CONTEXT = 8
#: Different contexts in which an entity must stand, and a term in texts that name it.
LEAST_CONTEXTS = 3
GENERALISE_FROM, REMOVE_FROM = 0.6, 0.9
_BETWEEN = r"[^\p{L}\p{N}]+"
#: Spans summed up in one go; keeps long lists of them from taking quadratic time.
_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a card number of 13 to 19 digits has a valid check digit."""
    digits = F.reverse(_digits(value))
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + F.substring(
        F.when(i % 2 == 0, doubled).otherwise(digits), i, F.lit(1)).cast("int"))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    return _luhn(value) if kind == "card" else F.length(_digits(value)).between(9, 15)


def _matches(docs: DataFrame, name: str, pattern: Column, possible: Column) -> DataFrame:
    """Add ``name``: start, end and value of every match of a pattern in ``text``, in order.

    The lengths of the matches and of what lies between them are summed up in
    blocks, first within each, then over all.
    """
    cut = F.when(possible, F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                                        F.regexp_extract_all("text", pattern, F.lit(0)).alias("value")))
    docs = docs.withColumn("cut", F.filter(cut, lambda c: c.value.isNotNull()))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, c: Column) -> Column:
        start = done.at + F.length(c.gap)
        end = start + F.length(c.value)
        return F.struct(end.alias("at"), F.concat(done.spans, F.array(F.struct(
            start.alias("start"), end.alias("end"), c.value.alias("value")))).alias("spans"))

    starts = F.when(F.size("cut") > 0, F.sequence(F.lit(1), F.size("cut"), F.lit(_BLOCK)))
    docs = docs.withColumn("blocks", F.transform(starts, lambda i: F.aggregate(
        F.slice("cut", i, F.lit(_BLOCK)), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)))
    docs = docs.withColumn("offsets", F.when(F.size("blocks") > 0, F.aggregate(
        "blocks", F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + b.at)))))
    moved = F.flatten(F.zip_with("blocks", F.slice("offsets", 1, F.size("blocks")), lambda b, offset: F.transform(
        b.spans, lambda s: F.struct((s.start + offset).alias("start"), (s.end + offset).alias("end"), s.value.alias("value")))))
    return docs.withColumn(name, F.coalesce(moved, none)).drop("cut", "blocks", "offsets")


def find_entities(docs: DataFrame) -> DataFrame:
    """Add to ``docs``, which has ``text``, the columns email, ip, card and phone.

    Each is an array of (start, end, value, base) in code points, end exclusive.
    The matches are leftmost and don't overlap within a kind.  Where base is
    false, the match as a whole was no valid number, and the span is a number within it;
    several card numbers in one match are all given, and may overlap.
    """
    for kind, pattern in PATTERNS.items():
        docs = _matches(docs, kind, F.lit(pattern), F.col("text").rlike(_HINTS[kind]))
        docs = docs.withColumn(kind, F.filter(F.flatten(F.transform(kind, _checked(kind))), lambda s: s.isNotNull()))
    return docs


def _span(start: Column, value: Column, base: bool) -> Column:
    return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), F.lit(base).alias("base"))


def _checked(kind: str):
    """A match -> an array of its entities, and nulls."""
    def entities(s: Column) -> Column:
        whole = F.array(_span(s.start, s.value, True))
        if kind == "card":
            return F.when(_valid(kind, s.value), whole).when(F.length(s.value) > 13, _cards_within(s)).otherwise(F.array())
        if kind not in _WITHIN:
            return F.when(_valid(kind, s.value), whole).otherwise(F.array())
        part = F.regexp_extract(s.value, _WITHIN[kind], 0)
        start = s.start + F.regexp_instr(s.value, F.lit(_WITHIN[kind])) - 1
        return (F.when(_valid(kind, s.value), whole).when((part != "") & _valid(kind, part), F.array(_span(start, part, False)))
                .otherwise(F.array()))

    return entities


def _cards_within(s: Column) -> Column:
    """All valid card numbers among the groups of digits of a match."""
    def numbers(groups: Column) -> Column:
        def starting(first: Column, i: Column) -> Column:
            """The valid numbers whose first group is the i-th, from 0."""
            forms = [F.when(F.length(first).between(13, 19), F.struct(i.alias("i"), first.alias("digits"), F.lit(0).alias("signs")))]
            for sizes in _CARD_GROUPS:
                parts = [first, *(F.get(groups, i + k) for k in range(1, len(sizes)))]
                fits = reduce(and_, (F.length(part) == size for part, size in zip(parts, sizes, strict=True)))
                forms.append(F.when(fits, F.struct(i.alias("i"), F.concat(*parts).alias("digits"), F.lit(len(sizes) - 1).alias("signs"))))
            return F.filter(F.array(*forms), lambda n: n.isNotNull() & _luhn(n.digits))

        def placed(n: Column) -> Column:
            before = F.length(F.array_join(F.slice(groups, 1, n.i), "-")) + F.when(n.i > 0, 1).otherwise(0)
            return _span(s.start + before, F.substring(s.value, before + 1, F.length(n.digits) + n.signs), False)

        return F.transform(F.flatten(F.transform(groups, starting)), placed)

    # In an array of its own, the list of groups is made once and not for each of them.
    return F.flatten(F.transform(F.array(F.split(s.value, r"[\x20-]")), numbers))


def _named(column: str, kind: str, base: bool | None = None) -> Column:
    """The spans of a column with a kind; ``base`` where they don't tell it themselves."""
    return F.transform(column, lambda s: F.struct(
        F.lit(kind).alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value"),
        (s.base if base is None else F.lit(base)).alias("base")))


def _entities() -> Column:
    """All entities of a text with their kinds, in the order of PATTERNS."""
    return F.concat(*(_named(k, k) for k in PATTERNS))


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def disclosing_terms(found: DataFrame) -> DataFrame:
    """The terms of a corpus that give entities away: term, disclosure.

    ``found`` has text, and entities as ``_entities`` gives them.  A term counts wherever it
    stands in a text that names the entity.  Texts count once however often they are copied, and edited
    copies don't make a term known: what stands before it and what comes after must both differ from text to text.
    """
    found = found.withColumn("mark", F.xxhash64("text"))
    # An explode of a plain column, or a test of its size, would have Spark look for all entities once more, as a filter of the texts.
    named = store(found.select("mark", F.inline(F.transform("entities", lambda e: F.struct(
        F.concat(e.kind, F.lit(":"), e.value).alias("entity"), F.xxhash64(
            F.substring("text", F.greatest(e.start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(e.start, F.lit(CONTEXT_CHARS))),
            F.substring("text", e.end + 1, F.lit(CONTEXT_CHARS))).alias("context"))))).distinct(), "named")
    naming = store(named.groupBy("entity").agg(F.countDistinct("context").alias("contexts"), F.countDistinct("mark").alias("naming"))
                   .where(F.col("contexts") >= LEAST_CONTEXTS).select("entity", "naming"), "naming")
    entities = store(named.join(small(naming), "entity").groupBy("mark").agg(F.collect_set("entity").alias("known")), "known")
    # The words of an entity itself give away nothing more.
    around = reduce(lambda text, pattern: F.regexp_replace(text, pattern, " "), PATTERNS.values(), F.col("text"))
    words = found.join(small(entities), "mark").select("mark", "known", _words(around).alias("w"))
    terms = F.transform("w", lambda word, i: F.struct(
        word.alias("term"), F.xxhash64(F.slice("w", F.greatest(i - TERM_CONTEXT, F.lit(0)) + 1, F.least(i, F.lit(TERM_CONTEXT)))).alias("before"),
        F.xxhash64(F.slice("w", i + 2, F.lit(TERM_CONTEXT))).alias("after")))
    # One row for each text and term, also where texts are copied.
    once = (words.select("mark", "known", F.inline(terms)).where(F.length("term") > 2)
            .groupBy("mark", "known", "term").agg(F.min("before").alias("before"), F.min("after").alias("after")))
    together = store(once.select(F.explode("known").alias("entity"), "term", "before", "after")
                     .groupBy("entity", "term").agg(F.least(F.countDistinct("before"), F.countDistinct("after")).alias("contexts"), F.count(F.lit(1)).alias("both"))
                     .where(F.col("contexts") >= LEAST_CONTEXTS), "together")
    texts = found.agg(F.approx_count_distinct("mark").alias("texts"))
    left = F.log(F.col("holding") / F.col("both")) / F.log(F.greatest(F.col("texts") / F.col("naming"), F.lit(1.000001)))
    return (together.join(_text_counts(found, together.select("term")), "term").join(naming, "entity").join(F.broadcast(texts))
            .groupBy("term").agg(F.max(F.lit(1.0) - left).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM))


def _text_counts(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """term and holding, the number of different texts with the term; ``found`` has text and its mark.

    Each of n copies counts for 1/n.  Terms are counted where the texts are read, and if the stored table ``wanted`` is
    small enough to be sent there, only the terms in it.
    """
    copies = store(found.groupBy("mark").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "copies")
    terms = found.join(small(copies), "mark", "left").select(
        F.explode(F.array_distinct(_words("text"))).alias("term"), (F.lit(1.0) / F.coalesce("copies", F.lit(1))).alias("share"))
    if wanted.count() <= BROADCAST_ROWS:
        terms = terms.join(F.broadcast(wanted), "term", "left_semi")
    return terms.groupBy("term").agg(F.greatest(F.round(F.sum("share")), F.lit(1)).alias("holding"))


def _holding(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """mark (a hash of the text), term and disclosure for every text that holds one of the terms."""
    words = docs.select(F.xxhash64("text").alias("mark"), F.explode(F.array_distinct(_words("text"))).alias("term"))
    return words.join(small(terms), "term").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find entities and disclosing terms in ``docs``, which has ``text``.

    Adds to its columns (null text becomes empty; columns of the names to add are replaced) email, ip, card and phone as find_entities gives them, and
    terms and removed, arrays of (start, end, value) of the terms to generalise and to remove.
    """
    added = {*PATTERNS, "terms", "removed", "text"}
    kept = [c for c in docs.columns if c.lower() not in added]
    docs = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("_row"), text_or_empty().alias("text"))
    entities = find_entities(docs.select("text")).select("text", _entities().alias("entities"))
    terms = store(disclosing_terms(entities), "terms")
    marked = store(_holding(docs, terms).groupBy("mark").agg(*(
        F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("term")))), "|").alias(name)
        for name, which in (("_some", F.col("disclosure") < REMOVE_FROM), ("_most", F.col("disclosure") >= REMOVE_FROM)))), "marked")
    docs = docs.withColumn("mark", F.xxhash64("text")).join(small(marked), "mark", "left")
    for name, those in (("terms", "_some"), ("removed", "_most")):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.coalesce(those, F.lit("")), F.lit(r")(?![\p{L}\p{N}])"))
        docs = _matches(docs, name, pattern, F.coalesce(F.length(those) > 0, F.lit(False)))
    return find_entities(docs).select(*(F.col("_row")[c].alias(c) for c in kept), "text", *PATTERNS, "terms", "removed")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, and personal data taken out of ``text``.

    An entity gives way to its kind in brackets, a term to [term] or, if it
    discloses too much, to nothing.  n_chars, if there is such a column, is brought up to date where the text changed.
    A text without findings stays as it is, null included.
    """
    columns = docs.columns
    found = find_personal_data(docs.select(F.struct(*columns).alias("row"), "text"))
    spans = F.concat(_entities(), _named("terms", "term", False), _named("removed", "", False))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    # Overlapping spans give way as one: a span writes nothing of what an earlier one covered.
    found = found.withColumn("_spans", by_start)
    kept = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda done, s: F.struct(
        F.greatest(done.at, s.end).alias("at"),
        F.when(s.end <= done.at, done.out).otherwise(F.concat(
            done.out, F.substring("text", done.at + 1, F.greatest(s.start - done.at, F.lit(0))),
            F.when((s.kind == "") | (s.start < done.at), "").otherwise(F.concat(F.lit("["), s.kind, F.lit("]"))))).alias("out")))
    found = found.withColumn("_done", F.when(F.size("_spans") > 0, kept))
    changed = F.col("_done").isNotNull()
    text = F.concat("_done.out", F.substring("text", F.col("_done.at") + 1, F.length("text")))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of all documents: counts by kind, a hash of the spans found by form alone, and all spans."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    added = F.array_sort(F.concat(_named("terms", "term", False), _named("removed", "term", False)))
    found = found.withColumn("entities", _entities())
    base = F.filter("entities", lambda s: s.base)
    return found.select("doc_id", *(F.size(F.filter(k, lambda s: s.base)).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        F.concat_ws(",", *(F.when(F.size(x) > 0, listed(x)) for x in (F.col("entities"), added))).alias("spans"))
