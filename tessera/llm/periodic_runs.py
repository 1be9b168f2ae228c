"""Passages that repeat the same words over and over.

A run is a stretch of words with a shortest period q, at least four times q long,
that can't be made longer.  Runs come from a dictionary of basic factors: for
lengths 1, 2, 4, ... every place of a text gets a name for the words that start
there, equal for equal words, made from two names of half the length.  Where the
same factor comes back within twice its length, and again after the same distance,
its places form an arithmetic progression, whose difference is proposed as a period.
The names of all lengths then tell how far a period holds to both sides, and runs
proposed more than once are kept once.

Texts are handled where they are read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import BETWEEN_SPACES, slices, split_words

_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _name_repeated(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names for all places (-1 where the key occurs once), then the places of repeated keys by key
    and place, and their names."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    repeated = ~(new[:-1] & new[1:])
    found, labels = places[repeated], np.cumsum(new[:-1])[repeated]
    names = np.full(size, -1, np.int64)
    names[found] = labels
    return names, found, labels


def _progressions(found: np.ndarray, labels: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First places and differences of progressions of a factor's successive occurrences."""
    gaps = np.where(labels[1:] == labels[:-1], found[1:] - found[:-1], 0)
    # Shorter periods were proposed by shorter factors.
    steady = (gaps[1:] == gaps[:-1]) & (2 * gaps[:-1] > length) & (gaps[:-1] <= 2 * length)
    places, periods = found[:-2][steady], gaps[:-1][steady]
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    # Neighbouring places with one difference lie in one run: the first stands for all.
    first = np.ones(len(places), bool)
    first[1:] = (np.diff(places) != 1) | (np.diff(periods) != 0)
    return places[first], periods[first]


def _reach(levels: list[np.ndarray], places: np.ndarray, periods: np.ndarray, forward: bool) -> np.ndarray:
    """How far to one side of the places each word equals the one a period later."""
    at = places.copy()
    size = len(levels[0])
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        left = at if forward else at - step
        fits = (left >= 0) & (left + periods < size)
        names = levels[level]
        a, b = names[np.where(fits, left, 0)], names[np.where(fits, left + periods, 0)]
        at = np.where(fits & (a >= 0) & (a == b), at + step if forward else at - step, at)
    return at


def find_periods(words: np.ndarray, texts: np.ndarray, least_power: int = 4, least_length: int = 6) -> np.ndarray:
    """Start, length and period of all runs, as rows sorted by start and period.

    ``words`` are the word numbers (0 and up) of several texts in a row, ``texts`` the
    text of each word, ascending.  ``least_power`` is 4 or more.
    """
    if least_power < 4:
        raise ValueError("runs of fewer than four periods aren't sure to be proposed")
    size, length = len(words), 1
    keys, places = texts.astype(np.int64) * (int(words.max(initial=0)) + 1) + words, np.arange(size)
    levels, proposed = [], []
    while len(places):
        names, found, labels = _name_repeated(keys, places, size)
        if not len(found):
            break
        levels.append(names)
        proposed.append(_progressions(found, labels, length))
        # A factor of twice the length comes back only if both its halves do.
        places = np.sort(found)
        places = places[places + length < size]
        places = places[names[places + length] >= 0]
        keys = names[places] * (int(labels[-1]) + 1) + names[places + length]
        length *= 2
    if not levels:
        return np.empty((0, 3), np.int64)
    places, periods = (np.concatenate(part) for part in zip(*proposed, strict=True))
    start, end = _reach(levels, places, periods, False), _reach(levels, places, periods, True) + periods
    runs = np.stack([start, end - start, periods], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(least_length, least_power * periods)]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _collapse(least_power: int, least_length: int):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                first, words = split_words(part["text"], BETWEEN_SPACES)
                owners = np.repeat(np.arange(part.num_rows), np.diff(first))
                runs = find_periods(words.dictionary_encode().indices.to_numpy(), owners, least_power, least_length)
                start, length, period = runs.T
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, start + period, 1)
                np.add.at(covered, start + length, -1)
                kept = np.cumsum(covered)[:-1] == 0
                before = np.concatenate([[0], np.cumsum(kept)])
                left = pa.ListArray.from_arrays(pa.array(before[first], pa.int32()), words.filter(pa.array(kept)))
                columns = [pa.array(c, pa.int64()) for c in (start - first[owners[start]], length, period)]
                places = pa.array(np.searchsorted(start, first), pa.int32())
                found = pa.ListArray.from_arrays(places, pa.StructArray.from_arrays(columns, fields=list(_RUN)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], found, pc.binary_join(left, " ")], ["doc_id", "runs", "collapsed"])

    return texts


def collapse_runs(docs: DataFrame, least_power: int = 4, least_length: int = 6) -> DataFrame:
    """doc_id, the runs of every text and the text without their repeats.

    Words are separated by ASCII white space and numbered from 0; equal words have
    equal bytes.  A run is at least ``least_length`` words and ``least_power`` periods
    long.  ``runs`` holds start, length and period, sorted by start and period.
    ``collapsed`` keeps the words that no run repeats, joined by one space: of each run,
    the first period.  Null texts count as empty: no runs, nothing kept.  Every row gives one
    row, also if its doc_id is null or repeated; other columns aren't read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_collapse(least_power, least_length), schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run (the first among equals, then that of the
    shortest period) and SHA-256 digests of the list of runs and of the collapsed text.

    Start, length, period and exponent_milli (thousandths of length / period) are null without runs.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
