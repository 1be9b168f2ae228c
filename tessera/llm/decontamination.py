"""Benchmark decontamination: find test items, copied or edited, within documents.

Runs of four words are the seeds.  Those that many items share lead nowhere in particular,
so an item is looked for by its rare ones, all of them, since any may be what an edited copy kept; an
item without rare runs keeps its rarest.  A document that holds a seed is a candidate, at the place where
the seed puts the item, and the item and that part of the document are aligned
word by word (Smith-Waterman).  The
score is that of the best local alignment over that of a full copy, so an item
found with some words changed, added or left out still scores high.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import runs, word_hashes
from tessera.llm.tables import read, small, store, text_or_empty

SEED_WORDS = 4
#: A run in more items than this is no seed of an item that has rarer ones.
RARE_ITEMS = 8
#: Slots of the table that tells which runs may occur in an item (4 MB, whatever the number of items).
SLOTS = 1 << 22
#: Points for an equal word, an unequal one, and a word without partner.
EQUAL, UNEQUAL, GAP = 2, -1, -1
#: The least score of a match.
LEAST_SCORE = 0.5


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(t.as_buffer().to_pybytes()) for t in batch["text"]]
        yield pa.RecordBatch.from_pydict(
            {"item_id": batch["item_id"], "words": pa.array([w.tobytes() for w in words], pa.binary()),
             "runs": pa.array([runs(w, SEED_WORDS).view(np.int64) if len(w) >= SEED_WORDS else [] for w in words],
                              pa.list_(pa.int64()))})


def _runs_found(known: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, places, found = [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                run = runs(word_hashes(text.as_buffer().to_pybytes()), SEED_WORDS)
                at = np.flatnonzero(known[run % np.uint64(SLOTS)])
                if len(at):
                    docs.append(np.full(len(at), doc))
                    places.append(at)
                    found.append(run[at].view(np.int64))
            if docs:
                yield pa.RecordBatch.from_pydict({"doc_id": np.concatenate(docs), "place": np.concatenate(places),
                                                  "run": np.concatenate(found)})

    return rows


def best_alignment(item: np.ndarray, part: np.ndarray) -> tuple[int, int]:
    """The points of the best local alignment, and where it ends in ``part`` (exclusive)."""
    step = np.arange(len(part) + 1) * -GAP
    row = np.zeros(len(part) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(part == word, EQUAL, UNEQUAL), out=new[1:])
        row = np.maximum.accumulate(new + step) - step  # words of the part without partner
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text, places -> a row for each item that aligns well enough."""
    for batch in batches:
        out = []
        for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"], strict=True):
            words = word_hashes(text.as_buffer().to_pybytes())
            for place in places.as_py():
                item = np.frombuffer(place["words"], np.uint64)
                start = max(0, place["first"] - len(item) // 2)
                part = words[start:place["last"] + len(item) + len(item) // 2]
                points, end = best_alignment(item, part)
                score = points / (EQUAL * len(item))
                if score >= LEAST_SCORE:
                    length = best_alignment(item[::-1], part[:end][::-1])[1]
                    out.append((doc, place["item_id"], score, start + end - length, start + end))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()],
                                            strict=True)], ["doc_id", "item_id", "score", "start", "end"])


def _rare(runs: DataFrame) -> DataFrame:
    """Of each item's ``runs`` (item_id, run, ...) those in few items, or else those in the fewest."""
    items = runs.groupBy("run").agg(F.countDistinct("item_id").alias("items"))
    counted = runs.join(items, "run")
    fewest = counted.groupBy("item_id").agg(F.min("items").alias("fewest"))
    return counted.join(fewest, "item_id").where(F.col("items") <= F.greatest("fewest", F.lit(RARE_ITEMS))).select(*runs.columns)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find the ``items`` (item_id, text) that ``docs`` (doc_id, text) contain.

    Returns a row for each document and item found in it: doc_id, item_id,
    score (LEAST_SCORE to 1), and start and end, the words of the document
    (from 0, end exclusive) that the best alignment covers.  Case of A-Z
    doesn't count; words end at ASCII white space.  Null texts hold nothing,
    items of fewer than four words are not looked for, and rows without an id
    take no part.  Repeated rows count once.  Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                   text_or_empty().alias("text"))
    items = store(items.where("item_id IS NOT NULL")
                  .select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text"))
                  .distinct().mapInArrow(_item_words, "item_id long, words binary, runs array<long>"), "items")
    seeds = store(_rare(items.select("item_id", (F.length("words") / 8).alias("length"), F.posexplode("runs").alias("at", "run"))), "seeds")
    known = np.zeros(SLOTS, bool)
    slot = F.col("run").bitwiseAND(SLOTS - 1)
    known[seeds.select(slot.cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    found = docs.mapInArrow(_runs_found(known), "doc_id long, place long, run long")
    places = (found.join(small(seeds), "run").withColumn("shift", F.col("place") - F.col("at"))
              .groupBy("doc_id", "item_id", F.floor(F.col("shift") / F.col("length")).alias("band"))
              .agg(F.min("shift").alias("first"), F.max("shift").alias("last"))
              .join(items.select("item_id", "words"), "item_id")
              .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "words", "first", "last")).alias("places")))
    return (docs.join(small(store(places, "places")), "doc_id").select("doc_id", "text", "places")
            .mapInArrow(_aligned, "doc_id long, item_id long, score double, start long, end long")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "start", "end")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
