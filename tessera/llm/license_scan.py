"""License notices in documents, found by votes along diagonals.

Every pair of neighbouring words of a text is joined with the places where the
known notices have that pair.  Pairs that belong to one copy of a notice agree on
the offset between text and notice: they vote for one diagonal.  Where words were
added or left out, a copy goes on on a diagonal nearby, so neighbouring ones are
merged.  Of the pairs of such a place, only those count that stand in the order of
the notice, each once, and about as close together as there.  Short phrases must
stand word for word, which is so if one diagonal has all their pairs; longer notices
count from LEAST_SHARE of their pairs on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, text_or_empty

#: Phrases that must stand word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences that licenses ask to keep, by SPDX name.  They still count with some words changed.
NOTICES = {
    "Apache-2.0": "licensed under the apache license version 2 0",
    "BSD-2-Clause": "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met",
    "BSD-3-Clause": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission",
    "ISC": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "MIT": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files",
}
#: Licenses whose whole text holds the notice of another one.
HOLDS = {"BSD-3-Clause": "BSD-2-Clause"}


def _names() -> dict[str, str]:
    """The names of licenses in words.  One word tells many of them apart, so they must stand word for word."""
    names = {
        "mit license": "MIT", "mit licence": "MIT", "license identifier mit": "MIT", "isc license": "ISC",
        "simplified bsd license": "BSD-2-Clause", "new bsd license": "BSD-3-Clause", "modified bsd license": "BSD-3-Clause",
        "cc0 1 0": "CC0-1.0", "boost software license": "BSL-1.0", "eclipse public license 2 0": "EPL-2.0",
    }
    for n in "23":
        names |= {f"bsd {n} clause": f"BSD-{n}-Clause", f"{n} clause bsd": f"BSD-{n}-Clause"}
    for version in ("2 0", "1 1"):
        for short, long in (("Apache", "apache license"), ("MPL", "mozilla public license")):
            forms = (f"{long} {{}}", f"{long} version {{}}", f"{long} v {{}}", f"{short.lower()} {{}}")
            names |= {form.format(version): f"{short}-{version.replace(' ', '.')}" for form in forms}
    for short, long, versions in (("GPL", "gnu general public license", "23"), ("LGPL", "gnu lesser general public license", "3"),
                                  ("AGPL", "gnu affero general public license", "3")):
        for n in versions:
            forms = (f"{long} version {n}", f"{long} v{n}", f"{long} {n} 0", f"gnu {short.lower()} version {n}", f"{short.lower()} {n} 0")
            names |= dict.fromkeys(forms, f"{short}-{n}.0")
    parts = {"nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"), "nd": ("noderivatives", "noderivs")}
    for extra in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        for version in ("2 0", "2 5", "3 0", "4 0"):
            label = "-".join(["CC", "BY", *map(str.upper, extra), version.replace(" ", ".")])
            names[" ".join(["cc by", *extra, version])] = label
            for way in (0, 1):
                names[" ".join(["creative commons attribution", *(parts[x][way] for x in extra), version])] = label
    return names


#: Names by which licenses are usually given.
NAMES = _names()
LEAST_SHARE = 0.75
#: Diagonals of one notice at most so far apart are merged.
SHIFT = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _pairs(phrases: dict[str, str], names: dict[str, str], notices: dict[str, str], spark: SparkSession) -> DataFrame:
    """A row for each pair of words in a template; its size is that of the given texts."""
    templates = [(text, label, kind) for kind, texts in (("phrase", phrases), ("name", names)) for text, label in texts.items()]
    templates += [(text, label, "notice") for label, text in notices.items()]
    rows = [(n, label, kind, len(words) - 1, at, *words[at:at + 2])
            for n, (text, label, kind) in enumerate(templates) for words in [text.split()] for at in range(len(words) - 1)]
    return (spark.createDataFrame(rows, "template int, label string, kind string, pairs int, at int, one string, two string")
            .select("template", "label", "kind", "pairs", "at", F.xxhash64("one", "two").alias("pair")))


def _in_order(hits: Column) -> Column:
    """The most pairs of a notice that follow each other in a text as they do in the notice.

    ``hits`` are the places of pairs, (pos, at) in text and notice, sorted.  From one
    pair to the next, the text may have SHIFT words more or less than the notice.  That
    loses a pair at least, or else a word was doubled; so the whole is about as long as the notice.
    """
    def follows(a: Column, b: Column) -> Column:
        steps = b.at - a.at
        more = b.pos - a.pos - steps
        return (b.pos > a.pos) & (steps > 0) & more.between(-SHIFT, F.when(steps > 1, SHIFT).otherwise(1))

    def step(done: Column, hit: Column) -> Column:
        before = F.array_max(F.transform(F.filter(done.near, lambda a: follows(a, hit)), lambda a: a.n))
        near = F.filter(done.near, lambda a: hit.pos - a.pos <= hit.pairs + SHIFT)
        new = F.struct(hit.pos.alias("pos"), hit.at.alias("at"), (F.coalesce(before, F.lit(0)) + 1).alias("n"))
        return F.struct(F.concat(near, F.array(new)).alias("near"), F.greatest(done.most, F.try_element_at(done.near, F.lit(-1)).n).alias("most"))

    none = F.struct(F.array().cast("array<struct<pos:int,at:int,n:int>>").alias("near"), F.lit(0).alias("most"))
    return F.aggregate(hits, none, step, lambda done: F.greatest(done.most, F.try_element_at(done.near, F.lit(-1)).n))


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  names: dict[str, str] | None = None) -> DataFrame:
    """Look for ``phrases`` and ``names`` (words: label) and ``notices`` (label: text) in ``docs`` (doc_id, text).

    All are given in lower-case words; each has two words at least.  Returns for
    each input row doc_id; n_words; n_base, the places of phrases; first_word and
    last_word, the first and last word where one starts, from 0, else null;
    base_labels and labels, those of the phrases and those of phrases, names and notices
    (distinct, sorted, joined by commas); and score, the largest share of
    a phrase or notice found, or 1 for a name.  A null text has no words.  Other columns are ignored.
    """
    templates = _pairs(PHRASES if phrases is None else phrases, NAMES if names is None else names,
                       NOTICES if notices is None else notices, docs.sparkSession)
    lower = F.translate(text_or_empty(), _UPPER, _LOWER)
    words = (docs.select("doc_id", F.xxhash64("text").alias("mark"), F.array_remove(F.split(lower, _BETWEEN), "").alias("words"))
             .select("doc_id", "mark", F.posexplode_outer(F.arrays_zip(
                 F.col("words").alias("one"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("two")))))
    # The last word of a text has no pair.  Its row stays, so that every text has one.
    pairs = words.select("doc_id", "mark", "pos", F.col("col.two").isNull().alias("last"), F.xxhash64("col.one", "col.two").alias("pair"))
    notice = F.col("kind") == "notice"
    votes = (pairs.join(F.broadcast(templates), (pairs.pair == templates.pair) & ~pairs.last, "left")
             .where("last OR label IS NOT NULL")
             .groupBy("doc_id", "mark", "template", "label", "kind", "pairs", (F.col("pos") - F.col("at")).alias("diagonal"),
                      F.when(notice, F.col("at")).alias("at"))
             .agg(F.count(F.lit(1)).alias("votes"), F.max(F.when(F.col("last"), F.coalesce(F.col("pos") + 1, F.lit(0)))).alias("n_words")))
    along = Window.partitionBy("doc_id", "mark", "template", "label", "kind", "pairs").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(notice, SHIFT).otherwise(0)
    hit = F.struct((F.col("diagonal") + F.col("at")).alias("pos"), "at", "pairs")
    places = (votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("place", F.sum("apart").over(along))
              .groupBy("doc_id", "mark", "template", "label", "kind", "pairs", "place")
              .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("start"), F.max("n_words").alias("n_words"),
                   F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), hit))).alias("hits")))
    # Repeated rows vote together: their number is that of rows without a pair.
    whole = Window.partitionBy("doc_id", "mark")
    copies = F.sum(F.when(F.col("label").isNull(), F.col("votes"))).over(whole)
    voted = F.col("votes") / (F.col("copies") * F.col("pairs"))
    share = (F.when(notice, _in_order(F.col("hits")) / F.col("pairs")).when(F.col("kind") == "phrase", voted)
             .when((F.col("kind") == "name") & (voted == 1), 1.0))
    base = (F.col("kind") == "phrase") & (F.col("share") == 1)
    found = F.col("share") >= F.when(notice, LEAST_SHARE).otherwise(1.0)

    def labels(which):
        found = F.collect_set(F.when(which, F.col("label")))
        for whole, part in HOLDS.items():
            found = F.when(F.array_contains(found, whole), F.array_remove(found, part)).otherwise(found)
        return F.array_join(F.array_sort(found), ",")

    return (places.withColumn("copies", copies).withColumn("share", share).groupBy("doc_id", "mark")
            .agg(F.max("n_words").cast("long").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
                 labels(base).alias("base_labels"), labels(found).alias("labels"),
                 F.coalesce(F.max("share"), F.lit(0.0)).alias("score"), F.max("copies").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("mark", "copies", "copy"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return find_licenses(read(spark, data_dir, "documents"))
