"""Ranked search for the documents that share an item's words, by dense matrix products.

A document scores by the words it shares with an item: rare words weigh more, repeats count
less and less, and less in long documents.  Weights and impacts are whole numbers.

Documents become short lists of the items' words that they hold.  From those, each task builds
tiles: the impact of each word of a small vocabulary on each document of a tile, and the weight of
each of these words for each item of a tile.  One matrix product of two tiles gives all their scores.
Products are summed in doubles, in parts that stay below 2^53, so every score is exact.  Each
task keeps the best documents of every item, ties included, and those are merged.

Items are taken in blocks of bounded size; each block goes over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, store
from tessera.llm.words import LETTERS_AND_DIGITS, slices, split_words

#: Words of items, repeats in other items counted, that one block holds, about.
BLOCK_WORDS = 1 << 20
#: Documents and items in a tile.
TILE_DOCUMENTS, TILE_ITEMS = 256, 256
#: No impact reaches this.
_IMPACT_LIMIT = 1_000_000
_SPREAD = 64


def _item_words(items: DataFrame) -> DataFrame:
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    return items.where("item_id IS NOT NULL").select("item_id", F.explode(words).alias("word")).distinct()


def _count_words(vocabulary: pa.Array):
    """For each document its number of words, and which of the vocabulary it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                first, words = split_words(part["text"], LETTERS_AND_DIGITS, lower=True)
                known = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
                owners = np.repeat(np.arange(part.num_rows), np.diff(first))[known >= 0]
                keys, counts = np.unique(owners * len(vocabulary) + known[known >= 0], return_counts=True)
                bounds = pa.array(np.searchsorted(keys, np.arange(part.num_rows + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(first), pa.int64()),
                     *(pa.ListArray.from_arrays(bounds, pa.array(c, pa.int32())) for c in (keys % max(1, len(vocabulary)), counts))],
                    ["doc_id", "n", "words", "counts"])

    return count


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """The impact of words that occur ``counts`` times in documents of ``lengths`` words."""
    m = 50 + 50 * lengths * documents // total
    return 1_000_000_000 * counts // (1000 * counts + 20 * m)


def scores(rows: np.ndarray, words: np.ndarray, values: np.ndarray, size: int, weights: np.ndarray) -> np.ndarray:
    """Exact scores of ``size`` documents for the items of a tile.

    Document ``rows[i]`` has ``words[i]`` with impact ``values[i]``; ``weights`` has a row for each
    word and a column for each item.
    """
    width = max(1, (2**53 - 1) // (_IMPACT_LIMIT * max(1, int(weights.max(initial=0)))))
    total = np.zeros((size, weights.shape[1]), np.int64)
    for start in range(0, len(weights), width):
        here = (words >= start) & (words < start + width)
        tile = np.zeros((size, min(width, len(weights) - start)))
        tile[rows[here], words[here] - start] = values[here]
        total += (tile @ weights[start:start + width]).astype(np.int64)
    return total


class _Best:
    """The k highest scores of each item so far; equal scores go by smaller document."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, found: np.ndarray, first_item: int) -> None:
        row, item = np.nonzero(found >= self.least[first_item:first_item + found.shape[1]])
        if not len(row):
            return
        new = item + first_item, docs[row], found[row, item]
        item, doc, score = (np.concatenate(pair) for pair in zip((self.item, self.doc, self.score), new, strict=True))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        self.item, self.doc, self.score = item[rank < self.k], doc[kept], score[kept]
        full = rank == self.k - 1
        self.least[item[full]] = score[order[full]]


def _search(items: int, item: np.ndarray, word: np.ndarray, weight: np.ndarray, documents: int, total: int, k: int):
    """Best documents of each item; ``item`` is ascending, and ``weight`` belongs to the word numbers."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = []
        for first in range(0, items, TILE_ITEMS):
            part = slice(*np.searchsorted(item, (first, first + TILE_ITEMS)))
            used, column = np.unique(word[part], return_inverse=True)
            weights = np.zeros((len(used), min(TILE_ITEMS, items - first)))
            weights[column, item[part] - first] = weight[word[part]]
            place = np.full(len(weight), -1)
            place[used] = np.arange(len(used))
            tiles.append((first, place, weights))
        best = _Best(items, k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                docs, lengths = part["doc_id"].to_numpy(), part["n"].to_numpy()
                words, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("words", "counts"))
                rows = np.repeat(np.arange(len(docs)), pc.list_value_length(part["words"]).to_numpy())
                values = impacts(counts, lengths[rows], documents, total)
                for first, place, weights in tiles:
                    here = place[words]
                    best.add(docs, scores(rows[here >= 0], here[here >= 0], values[here >= 0], len(docs), weights), first)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (best.item, best.doc, best.score)], ["item", "doc_id", "score"])

    return search


def _first(found: DataFrame, k: int, *keys: str | F.Column) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def top_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k documents that fit each item best.

    Words are stretches of ASCII letters, digits and characters outside ASCII, A-Z read as a-z.
    Only scores above 0 count, equal scores go by smaller doc_id, and an item has fewer rows if fewer
    documents share its words.  Documents without doc_id and items without item_id take no
    part; rows that repeat a doc_id are documents of their own; rows that repeat an item_id are one item
    with the words of all.  Null and empty texts have no words.  Other columns aren't read.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    words = store(_item_words(items), "item-words")
    blocks = max(1, -(-words.count() // BLOCK_WORDS))
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        # The only rows that come to the driver: words of the queries, about BLOCK_WORDS at once.
        asked = words.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        ids, vocabulary = (asked[c].combine_chunks().dictionary_encode() for c in ("item_id", "word"))
        if not len(ids):
            continue
        held = store(docs.mapInArrow(_count_words(vocabulary.dictionary), "doc_id long, n long, words array<int>, counts array<int>"), "word-counts")
        documents, total = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weight = np.full(len(vocabulary.dictionary), 0, np.int64)
        for word, holders in held.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
            weight[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        item, word = ids.indices.to_numpy(), vocabulary.indices.to_numpy()
        order = np.argsort(item, kind="stable")
        search = _search(len(ids.dictionary), item[order], word[order], weight, documents, max(1, total), k)
        best = held.where(F.size("words") > 0).mapInArrow(search, "item long, doc_id long, score long")
        # First among parts of the documents, then among the best of those.
        best = _first(_first(best, k, "item", F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD))), k, "item")
        names = spark.createDataFrame(list(enumerate(ids.dictionary.to_pylist())), f"item long, item_id {kind}")
        found = found.union(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return top_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
