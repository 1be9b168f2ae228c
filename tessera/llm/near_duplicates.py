"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join filters with adaptive prefixes.  Shingles
have one global order, rare ones first.  If two sets are similar enough, the
first ``n - ceil(0.8 n) + m`` shingles of each share at least m of them, for any
m.  Every document chooses its own m: a longer prefix costs postings but gives
more chances to meet a leader (see below), so it pays where the prefix holds shingles of many
documents.  One match is enough to compare a pair, but it must come early: the
first shingle that two sets share leaves enough of both for their sizes.

Groups of copies would give pairs in the square of their size, yet only the
components are asked for.  So exact copies are folded first, and then each
shingle's documents are compared with one leader of the shingle, a number of
pairs in proportion to the postings.  The shingles of a text share their leader at
first and have different ones later, so that copies too far from one leader
meet others.  What these links leave in different components is at last
compared in full, so that no link between components is lost.

A sketch of each set rules out most pairs before whole sets are sent around.  It
tells for each of its bins whether an odd number of shingles fell into it.  Where
two sketches differ, the sets do, so the bins that differ are never more than the
shingles that only one of the sets holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import mix, shingle_set
from tessera.llm.tables import read, small, store, text_or_empty
from tessera.llm.words import slices

SHINGLE = 5
#: The similarity, as a fraction of whole numbers.
PER, OF = 4, 5
#: Slots of the table of frequent shingles (4 MB); at most half are filled.
SLOTS = 1 << 22
#: The least count at which a shingle can be called frequent.
FREQUENT = 8
#: The largest number of matches that a document may ask for.
MOST_MATCHES = 6
#: The cost of comparing two documents, in postings.
COMPARE_COST = 40
#: Frequent shingles from this level on (a count of 2^level) are split over tasks.
SPLIT_LEVEL = 13
#: Leaders that link less than this share of the documents aren't worth another round.
LEAST_MERGED = 0.02
#: Pairs left between components, in postings, that are compared without another leader round.
PAIRS_LEFT = 4


def sketch(shingles: np.ndarray) -> bytes:
    """Whether each bin holds an odd number of the shingles: a bit for each of at least four bins a shingle."""
    bins = max(64, 1 << (4 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    held = np.bincount((shingles & np.uint64(bins - 1)).view(np.int64), minlength=bins)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of the two sets with these sketches."""
    a, b = sorted((np.frombuffer(x, np.uint64) for x in (a, b)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document (size and fingerprint of its set), and one for each
    shingle that repeats within a batch (its count)."""
    for batch in (part for whole in batches for part in slices(whole)):
        sizes, keys, sketches, every = [], [], [], []
        for text in batch["text"]:
            found = shingle_set(text.as_buffer().to_pybytes(), SHINGLE)
            sizes.append(len(found))
            keys.append((int(mix(found).sum(dtype=np.uint64)),
                         int(mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))))
            sketches.append(sketch(found))
            every.append(found)
        key = np.array(keys, np.uint64).view(np.int64).reshape(-1, 2)
        none = [None] * len(sizes)
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()), "key1": key[:, 0],
             "key2": key[:, 1], "sketch": pa.array(sketches, pa.binary()), "slot": pa.array(none, pa.int32()),
             "copies": pa.array(none, pa.int64())})
        shingle, count = np.unique(np.concatenate(every), return_counts=True)
        shingle, count = shingle[count > 1], count[count > 1]
        none = pa.array([None] * len(shingle), pa.int64())
        yield pa.RecordBatch.from_pydict(
            {"doc_id": none, "n": none, "key1": shingle.view(np.int64), "key2": none,
             "sketch": pa.nulls(len(shingle), pa.binary()), "slot": (shingle % np.uint64(SLOTS)).astype(np.int32), "copies": count.astype(np.int64)})


def _frequent(counts: DataFrame) -> np.ndarray:
    """The level (log2 of the count) of frequent shingles by slot, 0 for all others.

    The least count that is called frequent rises until the frequent shingles
    fill half of the slots at most.  The order of shingles, and so the speed,
    depends on this table; the result doesn't.
    """
    totals = store(counts.groupBy("key1", "slot").agg(F.sum("copies").alias("copies"))
                   .where(F.col("copies") >= FREQUENT)
                   .select("slot", F.floor(F.log2("copies")).cast("byte").alias("level")), "frequent")
    by_level = {r.level: r["count"] for r in totals.groupBy("level").count().collect()}
    least, kept = 64, 0
    for level in sorted(by_level, reverse=True):
        kept += by_level[level]
        if kept > SLOTS // 2:
            break
        least = level
    table = np.zeros(SLOTS, np.uint8)
    slots = (totals.where(F.col("level") >= least).groupBy("slot")
             .agg(F.max("level").alias("level")).toArrow())
    table[slots["slot"].to_numpy()] = slots["level"].to_numpy()
    return table


def choose_prefix(levels: np.ndarray, n: int) -> tuple[int, int]:
    """The number of matches to ask for, and the prefix length it takes.

    ``levels`` are those of the n shingles in global order.  A prefix whose
    shingles occur in d other documents, all told, has at most d/m documents
    with m matches; the choice is the m with the least postings and
    comparisons in this estimate.
    """
    need = -(-n * PER // OF)
    most = min(MOST_MATCHES, need)
    others = np.cumsum(np.where(levels[:n - need + most] > 0, 2.0 ** levels[:n - need + most], 0))
    matches = np.arange(1, most + 1)
    found = others[n - need:][:most]
    best = int(np.argmin(matches + found + COMPARE_COST * found / matches)) + 1
    return best, n - need + best


def _postings(table: np.ndarray):
    """doc_id, text -> a row for each shingle of the document's prefix."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            out, meta = [], []
            for text in batch["text"]:
                found = shingle_set(text.as_buffer().to_pybytes(), SHINGLE)
                n = len(found)
                if not n:
                    meta.append((0, 0))
                    continue
                level = table[found % np.uint64(SLOTS)]
                order = np.argsort(level, kind="stable")
                _, length = choose_prefix(level[order].astype(float), n)
                out.append(np.stack([found[order[:length]].view(np.int64), level[order[:length]].astype(np.int64)]))
                meta.append((length, n))
            if not out:
                continue
            lengths, n = np.array(meta, np.int64).T
            shingle, level = np.concatenate(out, axis=1)
            doc = batch["doc_id"].to_numpy(zero_copy_only=False)
            for i in range(0, len(shingle), 1 << 18):
                part = slice(i, i + (1 << 18))
                whose = np.repeat(np.arange(len(lengths)), lengths)[part]
                place = np.arange(i, i + len(whose)) - (np.cumsum(lengths) - lengths)[whose]
                yield pa.RecordBatch.from_pydict(
                    {"shingle": shingle[part], "doc": doc[whose], "n": n[whose].astype(np.int32),
                     "place": place.astype(np.int32), "level": level[part].astype(np.int8)})

    return rows


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sets = [shingle_set(t.as_buffer().to_pybytes(), SHINGLE).tobytes() for t in batch["text"]]
        yield pa.RecordBatch.from_pydict({"doc": batch["doc_id"], "shingles": pa.array(sets, pa.binary())})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(OF * shared >= PER * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A union of u shingles of which s are shared has n_a + n_b = u + s and u - s in only one set.
        most = (batch["n_a"].to_numpy() + batch["n_b"].to_numpy()) * (OF - PER) // (OF + PER)
        keep = [least_difference(a.as_buffer(), b.as_buffer()) <= m
                for a, b, m in zip(batch["sketch_a"], batch["sketch_b"], most, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Only documents in pairs that their sketches don't rule out are read in full.
    """
    first, second = (sketches.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
                     for x in "ab")
    pairs = store(small(store(pairs, "candidates")).join(first, "a").join(second, "b")
                  .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
                  .mapInArrow(_maybe_similar, "a long, b long").distinct(), "pairs")
    members = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "members")
    sets = store(docs.join(small(members), "doc_id", "left_semi").mapInArrow(_sets, "doc long, shingles binary"), "sets")
    first = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b"))
    return (small(pairs).join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(_similar, "a long, b long"))


def _links(docs: DataFrame, sketches: DataFrame, frequent: np.ndarray) -> DataFrame | None:
    """Components (node, component) of documents with distinct sets; None if nothing is linked."""
    parts = F.pow(F.lit(2), F.col("level") - SPLIT_LEVEL + 1).cast("long")
    salt = F.when(F.col("level") >= SPLIT_LEVEL, F.pmod(F.xxhash64("doc"), parts)).otherwise(0)
    alike = Window.partitionBy("shingle", salt)
    postings = store(docs.mapInArrow(_postings(frequent), "shingle long, doc long, n int, place int, level byte")
                     .withColumn("holders", F.count(F.lit(1)).over(alike))
                     .where((F.col("holders") > 1) | (F.col("level") >= SPLIT_LEVEL))
                     .drop("holders", "level"), "postings")
    total, documents = postings.agg(F.count(F.lit(1)), F.approx_count_distinct("doc")).first()
    labels, merged = None, documents
    for turn in range(1 << 30):
        if labels is None:
            now = postings.withColumn("component", F.col("doc"))
        else:
            now = (postings.join(small(labels.withColumnRenamed("node", "doc")), "doc", "left")
                   .withColumn("component", F.coalesce("component", "doc")))
        pairs_left = (now.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("c"))
                      .groupBy("shingle").agg((F.sum("c") * F.sum("c") - F.sum(F.col("c") * F.col("c"))).alias("p"))
                      .agg(F.coalesce(F.sum(F.col("p").cast("double")) / 2, F.lit(0.0))).first()[0])
        last = pairs_left <= PAIRS_LEFT * total or merged < LEAST_MERGED * documents
        new = store(_verify(_all_pairs(now) if last else _leader_pairs(now, turn), docs, sketches), "links")
        merged = new.count()
        if merged:
            labels = _joined(labels, new)
        if last:
            return labels


def _joined(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """The components (node, component) after more links (a, b) between them.

    Links between the same two components count once, so earlier links and the members that they
    connect aren't gone through again.
    """
    if labels is None:
        return connected_components(links)
    known = small(labels)
    for end in ("a", "b"):
        links = (links.join(known.select(F.col("node").alias(end), "component"), end, "left")
                 .withColumn(end, F.coalesce("component", end)).drop("component"))
    between = connected_components(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    moved = between.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return store(labels.join(small(moved), "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
                 .union(between.join(known, "node", "left_anti")), "labels")


def _fitting(a: str, b: str):
    """Sets of such sizes can be similar enough."""
    return F.least(a, b) * OF >= F.greatest(a, b) * PER


def _leader_pairs(now: DataFrame, turn: int) -> DataFrame:
    """Each document with the leader of each of its shingles, if in another component.

    In the first turn one document leads all it can; later each shingle draws its own leader.
    """
    drawn = F.xxhash64("doc", "shingle", F.lit(turn)) if turn else F.xxhash64("doc")
    leaders = now.groupBy("shingle").agg(F.min(F.struct(
        drawn.alias("order"), "doc", "n", "component")).alias("leader"))
    return (now.join(leaders, "shingle")
            .where((F.col("component") != F.col("leader.component")) & _fitting("n", "leader.n"))
            .select(F.least("doc", "leader.doc").alias("a"), F.greatest("doc", "leader.doc").alias("b"))
            .distinct())


def _all_pairs(now: DataFrame) -> DataFrame:
    """Pairs of different components that can be similar enough."""
    return _meetings(now).select(F.least("doc", "doc_b").alias("a"), F.greatest("doc", "doc_b").alias("b")).distinct()


def _meetings(now: DataFrame) -> DataFrame:
    """A row for each shingle at which the prefixes of two documents of different components meet early enough.

    ``place`` counts the shingles of a document before this one in the global order.  The first shingle
    that two sets share leaves them no more in common than what each has from there on, so it counts only for
    partners of fitting sizes.  In the smaller set of a pair, it must leave enough for a partner of the same
    size; that alone keeps out most of the frequent shingles of near copies.
    """
    smaller = now.where(_enough_left("n", "place", "n"))
    larger = now.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("doc", "n", "place", "component")))
    return (smaller.join(larger, "shingle")
            .where((F.struct("n", "doc") < F.struct("n_b", "doc_b")) & (F.col("component") != F.col("component_b"))
                   & _enough_left("n", "place", "n_b") & _enough_left("n_b", "place_b", "n")))


def _enough_left(n: str, place: str, other: str):
    """A set of n shingles, those before ``place`` left out, can be similar enough to one of ``other`` shingles."""
    return (F.col(n) - F.col(place)) * (PER + OF) >= (F.col(n) + F.col(other)) * PER


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that links connect.

    Returns, for each input row, doc_id, n_shingles and component_id, the
    smallest doc_id that links reach from the document, itself included.  A
    null, empty or blank text has no shingles and no links; a text of fewer
    than five words is one shingle.  Rows with one doc_id are one document
    with several texts.  A row without doc_id has no links and a null
    component.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    profile = store(docs.mapInArrow(
        _profile, "doc_id long, n long, key1 long, key2 long, sketch binary, slot int, copies long"), "profile")
    sizes = profile.where("slot IS NULL").select("doc_id", "n", "key1", "key2", "sketch")
    linkable = sizes.where("doc_id IS NOT NULL AND n > 0")
    same = store(linkable.groupBy("key1", "key2").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("c"))
                 .where("c > 1").select("key1", "key2", "first"), "copies")
    one_text = linkable.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("texts"), *(F.first(k).alias(k) for k in ("key1", "key2"))).where("texts = 1")
    copies = store(one_text.join(small(same), ["key1", "key2"]).where("doc_id <> first")
                   .select("doc_id", "first"), "copies")
    others = docs.where("doc_id IS NOT NULL").join(small(copies.select("doc_id")), "doc_id", "left_anti")
    labels = _links(others, linkable.select("doc_id", "n", "sketch"), _frequent(profile.where("slot IS NOT NULL")))
    return _label(sizes, copies, labels)


def _label(sizes: DataFrame, copies: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Every row with its component, given each copy's first document and the others' components."""
    if labels is None:
        whole = copies.withColumnRenamed("first", "component_id")
    else:
        of_first = labels.select(F.col("node").alias("first"), "component")
        whole = (copies.join(small(of_first), "first", "left")
                 .select("doc_id", F.coalesce("component", "first").alias("component_id"))
                 .union(labels.select("node", "component")))
    return (sizes.join(small(store(whole, "components")), "doc_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
