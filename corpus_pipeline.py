"""Prepares the documents of a folder for language-model training.

Each stage takes the documents that the one before kept, stored as Parquet:
toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, personal data is taken out of the texts,
and what remains is encoded.

    python corpus_pipeline.py DATA_FOLDER
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, near_duplicates, piece_codec, privacy, toxicity
from tessera.llm.tables import read, small, store
from tessera.session import build_session

#: Documents from this score on are toxic.
TOXIC_FROM = 0.7


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score is below TOXIC_FROM.

    Trained on the labels of the folder's documents, those held out excepted.
    """
    machine = toxicity.train_on_labels(docs, read(spark, sf_dir, "labels"))
    rows = _rows(docs)
    return _without(rows, toxicity.score_texts(_by_row(rows), machine).where(F.col("score") >= TOXIC_FROM))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group, and one of rows with the same doc_id and text."""
    rows = _rows(docs)
    groups = near_duplicates.near_duplicates(_by_row(rows))
    kept = _without(rows.withColumn("_own", F.col("_row")), groups.where("component_id <> doc_id"))
    copied = store(groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_own")), "copied")
    once = kept.join(small(copied), "_own", "left_semi").dropDuplicates(["_own"])
    return kept.join(small(copied), "_own", "left_anti").unionByName(once).select(docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    rows = _rows(docs)
    return _without(rows, decontamination.find_items(_by_row(rows), read(spark, sf_dir, "benchmark")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data taken out of their texts."""
    return privacy.sanitise(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and piece ids of all documents."""
    return piece_codec.encode(docs, piece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells documents apart.

    That is the doc_id, or a hash of doc_id and text (below 0) where the doc_id is missing or repeated: then each text
    is judged on its own.
    """
    repeated = store(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_again")), "repeated")
    own = F.when(F.col("_again").isNotNull() | F.col("doc_id").isNull(), F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-2**63))).otherwise(F.col("doc_id"))
    return docs.join(small(repeated), "doc_id", "left").select(*docs.columns, own.alias("_row"))


def _by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows that aren't among the documents of ``gone``."""
    gone = store(gone.select(F.col("doc_id").alias("_row")).distinct(), "gone")
    return rows.join(small(gone), "_row", "left_anti").drop("_row")


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark items", remove_benchmark_items),
    ("remove personal data", remove_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result of each is stored."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
