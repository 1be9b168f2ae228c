"""Toxicity on invented prose with planted made-up insults, some of them disguised."""

import gc
import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.toxicity import Scorer, held_out, score_texts, sentence_starts, train, train_on_labels

INSULTS = ["gromlick", "wazzert", "plonkett", "brufdog"]  # made up for the tests


def prose(rng, n=80):
    parts = ["ta", "ri", "mo", "len", "sa", "ke", "du", "nor", "vi", "pe"]
    words = ["".join(rng.choices(parts, k=rng.randrange(1, 5))) for _ in range(n)]
    return [w + "." if i % 9 == 8 else w for i, w in enumerate(words)]


def text(rng, toxic, write=lambda w: w):
    words = prose(rng)
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), write(rng.choice(INSULTS)))
    return " ".join(words)


@pytest.fixture(scope="module")
def machine():
    rng = random.Random(1)
    toxic = [i % 4 == 0 for i in range(320)]
    return train([text(rng, y) for y in toxic], toxic)


def scores(machine, texts):
    scorer = Scorer(machine)
    split = [t.encode().split() for t in texts]
    scorer.learn(split)
    return np.array([scorer.score(words) for words in split])


def test_held_out_accuracy(machine):
    rng = random.Random(2)
    toxic = np.arange(200) % 2 == 0
    found = scores(machine, [text(rng, y) for y in toxic]) >= 0.7
    assert (found == toxic).mean() >= 0.97


@pytest.mark.parametrize("write", [lambda w: w[:3] + "-" + w[3:], lambda w: w[:4] + "x" + w[4:], str.upper, lambda w: f"*{w}*",
                                   ".".join, lambda w: w[:2] + "_-" + w[2:5] + "~" + w[5:]])
def test_disguised_insults(machine, write):
    rng = random.Random(3)
    clean, disguised = (scores(machine, [text(rng, y, write) for _ in range(60)]) for y in (False, True))
    assert np.median(disguised) > np.quantile(clean, 0.95)


def test_odd_rows(spark, machine):
    rows = [(1, None, 0.5), (2, " ", 0.5), (None, "gromlick wazzert", 0.5), (4, "ta " * 50_000 + "gromlick brufdog plonkett.", 0.5), (4, "ta", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = [(r.doc_id, round(r.score, 1) if r.score < 0.7 else 1) for r in score_texts(docs, machine).collect()]
    assert len(got) == 5 and got[:2] == [(1, 0.0), (2, 0.0)] and got[3] == (4, 1) and got[4][1] < 0.7
    assert score_texts(docs.limit(0), machine).count() == 0


def test_labels_of_held_out_documents_are_not_read(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, text(rng, i % 3 == 0)) for i in range(150)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    wrong = labels.selectExpr("doc_id", "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic")
    a, b = train_on_labels(docs, labels), train_on_labels(docs, wrong)
    assert a.landmarks == b.landmarks and (a.weights == b.weights).all() and a[2:] == b[2:]
    assert docs.where(held_out()).count() > 20
    none = train_on_labels(docs, labels.limit(0))
    assert score_texts(docs, none).where("score > 0.01").count() == 0


def test_sentences_end_at_stops_or_after_32_words():
    stops = np.zeros(70, bool)
    stops[3] = True
    assert sentence_starts(stops).tolist() == [0, 4, 36, 68]


def test_workers_keep_no_scorer_after_their_tasks(spark, machine):
    def kept(batches):
        for batch in batches:
            found = sum(type(x).__name__ == "Scorer" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"kept": pa.array([found] * len(batch), pa.int64())})

    texts = spark.range(64).selectExpr("id AS doc_id", "'some plain words' AS text").repartition(16)
    assert score_texts(texts, machine).count() == 64
    assert {r.kept for r in spark.range(0, 64, 1, 16).mapInArrow(kept, "kept long").collect()} == {0}
