"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two words are alike by the runs of four characters they share, gaps allowed: a
shared run counts less the further it stretches.  So "idxiot" stays close to "idiot"; signs
within a word, as in "i.d.i.o.t", don't count at all.  The kernel is a power of this, which leaves little of chance likeness,
and two sentences are alike by the sum over their distinct words.  The
machine is trained on sentences with Nystrom features, that is, on each
sentence's likeness to some landmark words.  So a trained machine is the landmarks
and their weights, and each distinct word has one weight, worked out once.

Labels are given for documents.  In a toxic document, the sentences whose words
stand out against other documents start as toxic; after each training those
are toxic that the machine finds so, and the worst one in any case.  A document's score is that of its worst
sentence, put on a scale from 0 to 1 by a logistic fit to the training labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, store, text_or_empty
from tessera.llm.words import slices

#: Labelled documents of each class to train on at most, and their longest text.
TRAIN_DOCS, TRAIN_CHARS = 1500, 20_000
#: Sentences of documents that aren't toxic to train on at most.
TRAIN_SENTENCES = 12_000
LANDMARKS = 112
#: The weight of errors against that of large weights.
COST = 200
#: Characters that a run stretches over at most, and its weight for each.
SPAN, DECAY = 8, 0.8
#: The power that the likeness of two words is raised to.
POWER = 3
#: Likeness below this counts as none.
LEAST_LIKENESS = 0.4
#: Runs are told apart by so many bits of a hash.
SLOT_BITS = 21
#: A sentence without a stop is cut after so many words.
SENTENCE_WORDS = 32
ROUNDS = 5
#: The least weight of a word that counts.
LEAST_WEIGHT = 0.05
#: The least weight of a landmark that a trained machine keeps.
LEAST_LANDMARK = 0.1
#: Words whose weights are kept between texts.
KNOWN_WORDS = 1 << 18

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_STEPS = [(a, b, c) for a, b, c in combinations(range(1, SPAN), 3)]
_STOPS = (b".", b"!", b"?")


class Machine(NamedTuple):
    landmarks: list[str]
    weights: np.ndarray  #: of the landmarks
    bias: float
    slope: float
    offset: float


_SIGNS = {ord(c): None for c in "\"'.,;:!?()[]{}<>*#$%&@|/\\-_+=~`^"}


def clean(word: bytes) -> str:
    """A word in lower case, without signs around or within it, between marks of its start and end."""
    return "^" + word.decode(errors="replace").lower().translate(_SIGNS) + "$"


def _runs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word numbers, slots, weight) of all runs of four characters, by their gaps."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    parts = [codes * f for f in _FACTORS]
    whose = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    for stretch in range(3, SPAN):
        at = np.flatnonzero(left > stretch)
        if not len(at):
            return
        mine, first, last = whose[at], parts[0][at], parts[3][at + stretch]
        for a, b in ((a, b) for a, b, c in _STEPS if c == stretch):
            slots = (first + parts[1][at + a] + parts[2][at + b] + last) >> np.uint32(32 - SLOT_BITS)
            yield mine, slots, DECAY ** (stretch - 3)


def _norms(words: list[str]) -> np.ndarray:
    """The length of each word's vector, were all its runs different."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    total = sum(np.maximum(size - c, 0) * DECAY ** (2 * (c - 3)) for _, _, c in _STEPS)
    return np.sqrt(np.maximum(total, 1))


def sentence_starts(stops: np.ndarray) -> np.ndarray:
    """Where sentences start: after a word with a stop, or after SENTENCE_WORDS words."""
    starts = np.concatenate([[0], np.flatnonzero(stops[:-1]) + 1])
    lengths = np.diff(starts, append=len(stops))
    pieces = -(-lengths // SENTENCE_WORDS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(starts, pieces) + nth * SENTENCE_WORDS


class Kernel:
    """The likeness of words to given landmarks."""

    def __init__(self, landmarks: list[str]):
        runs = list(_runs(landmarks))
        slots = np.unique(np.concatenate([s for _, s, _ in runs]))
        self.row = np.zeros(1 << SLOT_BITS, np.int32)
        self.row[slots] = np.arange(1, len(slots) + 1)
        self.table = np.zeros((len(slots) + 1, len(landmarks)), np.float32)
        for mine, at, weight in runs:
            np.add.at(self.table, (self.row[at], mine), weight)
        self.table /= np.sqrt((self.table ** 2).sum(axis=0))
        # The table once for each weight of a run, by how far it stretches.
        weights = [DECAY ** n for n in range(SPAN - 3)]
        self.weighed = np.concatenate([self.table * np.float32(w) for w in weights])
        self.first = {w: n * len(self.table) for n, w in enumerate(weights)}
        self.most = np.zeros(1 << SLOT_BITS, np.float32)
        self.most[slots] = self.table[1:].max(axis=1)

    def __call__(self, words: list[str]) -> np.ndarray:
        """A row for each word.  Most words share too few runs with all landmarks together to be like any one."""
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        for i in range(0, len(words), 1 << 14):
            part = words[i:i + (1 << 14)]
            shared = sum((np.bincount(mine, self.most[at], len(part)) * weight for mine, at, weight in _runs(part)),
                         np.zeros(len(part)))
            close = np.flatnonzero(shared >= LEAST_LIKENESS * _norms(part))
            out[i + close] = self._likeness([part[c] for c in close])
        return out

    def _likeness(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        for i in range(0, len(words), 2048):
            hits = []
            for mine, at, weight in _runs(words[i:i + 2048]):
                rows = self.row[at]
                hit = np.flatnonzero(rows)
                hits.append((mine[hit].astype(np.uint16), rows[hit] + self.first[weight]))
            mine, rows = (np.concatenate(part) for part in zip(*hits, strict=True))
            if len(mine):
                order = np.argsort(mine, kind="stable")
                mine = mine[order]
                starts = np.flatnonzero(np.diff(mine, prepend=mine[0] + 1))
                out[i + mine[starts].astype(np.int64)] = np.add.reduceat(self.weighed[rows[order]], starts, axis=0)
        out = np.minimum(out / _norms(words)[:, None].astype(np.float32), 1)
        return np.where(out < LEAST_LIKENESS, 0, out ** POWER)


def _solve(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """A linear support vector machine (squared hinge loss), by Newton's method; both classes weigh the same."""
    cost = np.where(y, COST / (2 * y.sum()), COST / (2 * (~y).sum()))
    sign, ridge = np.where(y, 1.0, -1.0), np.eye(len(w))
    ridge[-1, -1] = 1e-6  # the bias
    for _ in range(30):
        near = np.flatnonzero(sign * (x @ w) < 1)
        weighed = x[near] * cost[near, None]
        new = np.linalg.solve(ridge + x[near].T @ weighed, weighed.T @ sign[near])
        change, w = np.abs(new - w).max(), new
        if change < 1e-6:
            break
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit in which both classes weigh the same.

    The targets stay a little off 0 and 1 (Platt), so that the slope is finite
    even if the classes don't overlap.
    """
    n, positive = len(y), y.sum()
    target = np.where(y, (positive + 1) / (positive + 2), 1 / (n - positive + 2))
    weight = np.where(y, 0.5 / max(positive, 1), 0.5 / max(n - positive, 1))
    a, w = np.stack([x, np.ones(n)], axis=1), np.array([1.0, 0.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-4 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, a.T @ (weight * (p - target))), -1, 1)
    return float(w[0]), float(w[1])


def _signs(words: list[str], docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How strongly the characters of each word set toxic documents apart.

    For each run without gaps, the shares of toxic and other documents that
    hold it are compared (in standard deviations); a word gets the mean of its
    three highest, or 0 if other documents hold the word itself about as often.
    ``docs`` are the numbers of each document's words.
    """
    mine, slots = next((m, s) for m, s, _ in _runs(words))
    firsts = np.searchsorted(mine, np.arange(len(words) + 1))
    held, whole = np.zeros((2, 1 << SLOT_BITS)), np.zeros((2, len(words)))
    for own, y in zip(docs, toxic, strict=True):
        own = np.unique(own)
        whole[int(y), own] += 1
        held[int(y), np.unique(np.concatenate([slots[firsts[w]:firsts[w + 1]] for w in own]))] += 1
    n = np.array([(~toxic).sum(), toxic.sum()])
    share = held.sum(axis=0) / n.sum()
    apart = (held[1] / n[1] - held[0] / n[0]) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n).sum() + 1e-9)
    signs = np.array([np.sort(apart[slots[a:b]])[-3:].mean() if b > a else 0.0 for a, b in zip(firsts, firsts[1:], strict=False)])
    return np.where((whole[1] + 0.5) / n[1] >= 2.5 * (whole[0] + 0.5) / n[0], signs, 0.0)


def _unlike(words: list[str], most: int) -> list[str]:
    """The first words of which no more than half is in those taken before."""
    taken: list[str] = []
    covered: set[str] = set()
    for word in words:
        runs = {word[i:i + 4] for i in range(len(word) - 3)}
        if runs and 2 * len(runs & covered) <= len(runs):
            taken.append(word)
            if len(taken) == most:
                break
        covered |= runs
    return taken


class Scorer:
    """Scores texts with a trained machine, and remembers what it knows of words."""

    def __init__(self, machine: Machine):
        self.machine, self.kernel = machine, Kernel(machine.landmarks)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.weights, self.stops, self.alike = np.zeros(0), np.zeros(0, bool), np.zeros(0, np.int64)

    def learn(self, texts: list[list[bytes]]) -> None:
        """Work out the weights of new words; below LEAST_WEIGHT they count as 0."""
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        new = list({w for words in texts for w in words if w not in self.number})
        for i in range(0, len(new), 1 << 15):
            part = new[i:i + (1 << 15)]
            plain = [clean(w) for w in part]
            distinct = {w: n for n, w in enumerate(dict.fromkeys(plain))}  # many differ in signs and capitals only
            weights = (self.kernel(list(distinct)) @ self.machine.weights)[[distinct[w] for w in plain]]
            self.number.update(zip(part, range(len(self.number), len(self.number) + len(part)), strict=True))
            self.weights = np.append(self.weights, np.where(np.abs(weights) < LEAST_WEIGHT, 0, weights))
            self.stops = np.append(self.stops, [w.endswith(_STOPS) for w in part])
            self.alike = np.append(self.alike, [zlib.crc32(w.encode()) for w in plain])

    def worst(self, words: list[bytes]) -> float:
        """The machine's value for the worst sentence, each distinct word counted once."""
        own = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        starts, marked = sentence_starts(self.stops[own]), np.flatnonzero(self.weights[own])
        sentence = np.searchsorted(starts, marked, "right") - 1
        first = np.unique((sentence << 32) + self.alike[own[marked]], return_index=True)[1]
        return float(np.bincount(sentence[first], self.weights[own[marked[first]]], len(starts)).max()) + self.machine.bias

    def score(self, words: list[bytes]) -> float:
        x = self.machine.slope * self.worst(words) + self.machine.offset if words else -np.inf
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(texts: list[str], toxic: list[bool]) -> Machine:
    """Train on labelled texts; every third is kept for the scale from 0 to 1.

    Without texts of both classes, every score is 0.
    """
    docs = [(t.encode().split(), bool(y)) for t, y in zip(texts, toxic, strict=True) if t and t.split()]
    docs = [d for y in (False, True) for d in docs if d[1] == y]
    fitted = [d for i, d in enumerate(docs) if i % 3] if len(docs) > 30 else docs
    scaled = docs[::3] if len(docs) > 30 else docs
    labels = np.array([y for _, y in fitted])
    if len({y for _, y in fitted}) < 2:
        return Machine(["^none$"], np.zeros(1), 0.0, 0.0, -30.0)
    rng = np.random.default_rng(0)
    number: dict[str, int] = {}
    held: list[tuple[int, np.ndarray]] = []
    for i, (words, _) in enumerate(fitted):
        own = np.array([number.setdefault(clean(w), len(number)) for w in words])
        held += [(i, s) for s in np.split(own, sentence_starts(np.array([w.endswith(_STOPS) for w in words]))[1:])]
    signs = _signs(list(number), [np.concatenate([s for _, s in group]) for _, group in groupby(held, itemgetter(0))], labels)

    # The sentences first taken as toxic: those with clearer signs than almost any in other documents.
    clear = [i for i, (d, _) in enumerate(held) if not labels[d]]
    usual = np.quantile([signs[held[i][1]].max() for i in clear], 0.999)
    if len(clear) > TRAIN_SENTENCES:
        clear = rng.choice(clear, TRAIN_SENTENCES, replace=False).tolist()
    held = [held[i] for i in sorted([*clear, *(i for i, (d, _) in enumerate(held) if labels[d])])]
    doc, sign = np.array([d for d, _ in held]), np.array([signs[s].max() for _, s in held])
    y = labels[doc] & _marked(sign, doc, usual)

    used = np.unique(np.concatenate([s for _, s in held]))
    words = list(number)
    order = used[np.argsort(-signs[used], kind="stable")]
    landmarks = _unlike([words[i] for i in order if signs[i] > 0], LANDMARKS * 3 // 4)
    landmarks += sorted(set(rng.choice([words[i] for i in order], LANDMARKS // 4).tolist()) - set(landmarks))
    kernel = Kernel(landmarks)
    values, vectors = np.linalg.eigh(kernel(landmarks).astype(np.float64))
    kept = values > 1e-3 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = np.zeros((len(words), kept.sum()), np.float32)
    features[used] = kernel([words[i] for i in used]) @ root
    x = np.array([features[np.unique(s)].sum(axis=0) for _, s in held], np.float64)
    x = np.concatenate([x, np.ones((len(held), 1))], axis=1)

    w = np.zeros(x.shape[1])
    for _ in range(ROUNDS):
        w = _solve(x, y, w)
        y = labels[doc] & _marked(x @ w, doc, 0)
    weights = root @ w[:-1]
    telling = np.abs(weights) >= LEAST_LANDMARK  # the others cost time and change next to nothing
    if telling.any():
        landmarks, weights = [mark for mark, t in zip(landmarks, telling, strict=True) if t], weights[telling]
    machine = Machine(landmarks, weights, float(w[-1]), 1.0, 0.0)
    scorer = Scorer(machine)
    scorer.learn([d for d, _ in scaled])
    slope, offset = _logistic(np.array([scorer.worst(d) for d, _ in scaled]), np.array([y for _, y in scaled]))
    return machine._replace(slope=slope, offset=offset)


def _marked(values: np.ndarray, doc: np.ndarray, least: float) -> np.ndarray:
    """The sentences above ``least``, and in any case the highest of each document."""
    highest = np.full(doc.max() + 1, -np.inf)
    np.maximum.at(highest, doc, values)
    return (values > least) | (values >= highest[doc])


def score_texts(docs: DataFrame, machine: Machine) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text): doc_id and score, 0 to 1, for each input row.

    Null and blank texts score 0.  Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(machine)  # of this task alone: a worker process that kept it would lack the memory in later stages
        for batch in batches:
            for part in slices(batch):
                texts = [t.as_buffer().to_pybytes().split() for t in part["text"]]
                scorer.learn(texts)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": pa.array(map(scorer.score, texts), pa.float64())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(rows, "doc_id long, score double"))


def held_out():
    """Documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Machine:
    """Train on TRAIN_DOCS documents of each class at most, chosen by a hash of doc_id.

    ``labels`` (doc_id, toxic) of held-out documents aren't read.  The documents are chosen among the labels, so
    no texts but theirs leave the tasks that read them; empty and very long ones don't count.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = dict(map(tuple, known.groupBy("toxic").count().collect()))
    # A share by hash, about twice as many as needed, so that few ids are put in order.
    drawn = [known.where((F.col("toxic") == y) & (F.pmod(F.xxhash64("doc_id"), F.lit(sizes[y])) < 2 * TRAIN_DOCS))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCS) for y in sizes]
    if not drawn:
        return train([], [])
    chosen = F.broadcast(store(reduce(DataFrame.unionByName, drawn), "training-ids"))
    texts = (docs.select("doc_id", "text").where(F.length("text").between(1, TRAIN_CHARS)).join(chosen, "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("toxic", F.xxhash64("doc_id")).collect())
    return train([r.text for r in texts], [r.toxic == 1 for r in texts])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents: score, and predicted, which is 1 from a score of 0.7 on."""
    docs = read(spark, data_dir, "documents")
    machine = train_on_labels(docs, read(spark, data_dir, "labels"))
    return (score_texts(docs, machine).withColumn("held_out", held_out())
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
