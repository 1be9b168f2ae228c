"""SentencePiece encoding and decoding, also of texts too long for one task's patience.

A text's pieces are those with the highest sum of scores (the Viterbi path).
Long texts are cut into chunks at any character.  A piece may reach over a
cut, so a chunk is summed up by a matrix: the best score from each place where
it can be entered to each place where it can be left.  Such matrices combine
under (max, +), which is associative.  The combined scores tell where the best
path crosses every cut, and from then on each chunk is encoded on its own.

Scores are whole numbers, so sums don't depend on their order.  The scores of a
BPE model are its merge ranks; their best path is a valid encoding, though not
always the one that merging gives.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, store, text_or_empty
from tessera.llm.word_cache import WordCache
from tessera.llm.words import slices

#: Characters in a chunk; a longer text is cut.
CHUNK = 1 << 16
SPACE = "▁"
#: Signs and digits below U+00C0 and from U+2000 to U+2BFF, the letters ª, µ and º and SPACE excepted.
_SIGNS = r"\x00-@\[-`{-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u2580\u2582-\u2BFF"
#: Spaces with the signs or the letters that follow them.
_WORD = re.compile(f"{SPACE}*(?:[{_SIGNS}]+|[^{_SIGNS}{SPACE}]+)|{SPACE}+")
_BORDER = re.compile(f"[^{SPACE}]{SPACE}")
#: Stands for "no path"; sums of it with real scores stay far below those.
NEVER = -(1 << 61)


class PieceModel(NamedTuple):
    name: str  #: tells models apart
    scores: dict[str, tuple[int, int]]  #: id and score of each piece
    starts: dict[str, int]  #: what pieces start with, and its score; NEVER if it isn't a piece itself
    written: list[bytes]  #: what each id decodes to
    byte_ids: list[int]
    unknown_score: int
    longest: int


def load_model(model_file: str) -> PieceModel:
    """Read a SentencePiece model with byte fallback, each of whose pieces lies within a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    scores = {model.id_to_piece(i): (i, round(model.get_score(i))) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    lowest = min(s for _, s in scores.values())
    if crossing := [p for p in scores if not _WORD.fullmatch(p)]:
        raise ValueError(f"pieces cross word borders: {crossing[:5]}")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    written = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
               for i in ids]
    for b, i in enumerate(byte_ids):
        written[i] = bytes([b])
    starts = {p[:n]: NEVER for p in scores for n in range(1, len(p))} | {p: score for p, (_, score) in scores.items()}
    return PieceModel(f"{os.path.abspath(model_file)} {os.path.getmtime(model_file)}", scores, starts, written, byte_ids, lowest - 10, max(map(len, scores)))


def _forward(model: PieceModel, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
    """The best score of a path from ``start`` to each place that pieces starting before
    ``end`` reach, and the start of its last piece."""
    length, score_of = len(text), model.starts.get
    best, back = [NEVER] * (length + 1), [-1] * (length + 1)
    best[start] = 0
    for i in range(start, end):
        here = best[i]
        if here == NEVER:
            continue
        j, score = i + 1, score_of(text[i])
        if (score is None or score == NEVER) and here + model.unknown_score > best[j]:
            best[j], back[j] = here + model.unknown_score, i
        while score is not None:
            if here + score > best[j]:
                best[j], back[j] = here + score, i
            if j == length:
                break
            j += 1
            score = score_of(text[i:j])
    return best, back


class Encoder:
    """Best paths, worked out once for each distinct word.

    No piece crosses from one word into the next.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = WordCache(lambda word: self._path(word)[0], 1 << 18)
        self.scores = WordCache(lambda word: self._path(word)[1], 1 << 16)  # only cut texts need them

    def _path(self, text: str) -> tuple[bytes, int]:
        """The ids of a text as little-endian 32-bit integers, and its score."""
        best, back = _forward(self.model, text, 0, len(text))
        ids, end, scores = [], len(text), self.model.scores
        while end:
            start = back[end]
            found = scores.get(text[start:end])
            if found:
                ids.append(found[0])
            else:
                ids += [self.model.byte_ids[b] for b in reversed(text[start:end].encode())]
            end = start
        return struct.pack(f"<{len(ids)}I", *reversed(ids)), best[-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text in which spaces are written as SPACE."""
        return b"".join(map(self.ids.__getitem__, _WORD.findall(text)))

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The matrix of the chunk text[:size]: from entry i to exit j, with pieces that start
        in text[i:size] and end at size + j."""
        reach = self.model.longest
        matrix = np.full((reach, reach), NEVER, np.int64)
        border = _BORDER.search(text, 0, size)
        if not border:
            for i in range(min(reach, size)):
                ends = _forward(self.model, text, i, size)[0][size:size + reach]
                matrix[i, :len(ends)] = ends
            for i in range(size, reach):  # a piece that reaches over the whole chunk
                matrix[i, i - size] = 0
            return matrix
        first = last = border.start() + 1
        middle = 0
        for word in _WORD.finditer(text, first, size):
            if word.end() < size:
                middle += self.scores[word[0]]
                last = word.end()
        tail = _forward(self.model, text[last:], 0, size - last)[0][size - last:size - last + reach]
        for i in range(min(reach, first + 1)):
            head = self._path(text[i:first])[1]
            matrix[i, :len(tail)] = np.where(np.array(tail) == NEVER, NEVER, np.array(tail) + head + middle)
        return matrix


_ENCODERS: dict[str, Encoder] = {}


def _encoder(model: PieceModel) -> Encoder:
    """The encoder of a model; tasks of one Python process share it and the words it knows."""
    if model.name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model.name] = Encoder(model)
    return _ENCODERS[model.name]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix of two chunks in a row."""
    return np.maximum((a[:, :, None] + b[None]).max(axis=1), NEVER)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """Where the best path crosses each cut, the text's start and end included."""
    size = len(matrices[0])
    before = [np.where(np.arange(size) == 0, 0, NEVER)[None]]
    for m in matrices:
        before.append(combine(before[-1], m))
    places = [0]
    for m, scores in zip(reversed(matrices), reversed(before[:-1]), strict=True):
        places.append(int((scores[0] + m[:, places[-1]]).argmax()))
    return places[::-1]


def _encode_rows(model: PieceModel, start: str = ""):
    """Encode the column text, ``start`` put before each text that isn't empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = (str(t.as_buffer(), "utf-8", "replace") for t in batch["text"])
            found = [encoder.encode(start + t.replace(" ", SPACE)) if t else b"" for t in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c != "text"), ids],
                                             [*(c for c in batch.schema.names if c != "text"), "ids"])

    return rows


def _chunk_matrices(model: PieceModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            found = [encoder.transfer(t, min(len(t), CHUNK)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["chunk"], pa.array(found, pa.binary())], ["row", "chunk", "matrix"])

    return rows


def _places(chunks: pd.DataFrame) -> pd.DataFrame:
    """The chunks of one text -> where the best path enters and leaves each."""
    chunks = chunks.sort_values("chunk")
    size = int((len(chunks.matrix.iloc[0]) // 8) ** 0.5)
    at = crossings([np.frombuffer(m, np.int64).reshape(size, size) for m in chunks.matrix])
    return pd.DataFrame({"row": chunks.row, "chunk": chunks.chunk, "enter": at[:-1], "leave": at[1:]})


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``docs`` (doc_id, text): a row of doc_id and ids (array of int) for each input row.

    A null or empty text has no ids.  Other columns are ignored.  Where several
    paths have the best score, a cut text may get another of them than a whole one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    short = docs.where(F.length("text") < CHUNK).mapInArrow(_encode_rows(model, SPACE), "doc_id long, ids array<int>")
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / CHUNK).cast("int"))
    chunks = store(docs.where(F.length("text") >= CHUNK).withColumn("row", F.monotonically_increasing_id())
                   .withColumn("text", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)))
                   .select("row", "doc_id", "text", F.explode(starts).alias("chunk"))
                   .withColumn("text", F.substring("text", F.col("chunk") * CHUNK + 1, F.lit(CHUNK + model.longest - 1))), "chunks")
    places = (chunks.select("row", "chunk", "text").mapInArrow(_chunk_matrices(model), "row long, chunk int, matrix binary")
              .groupBy("row").applyInPandas(_places, "row long, chunk int, enter int, leave int"))
    own = F.substring("text", F.col("enter") + 1, F.least(F.lit(CHUNK), F.length("text")) + F.col("leave") - F.col("enter"))
    long = (chunks.join(places, ["row", "chunk"]).select("row", "doc_id", "chunk", own.alias("text"))
            .mapInArrow(_encode_rows(model), "row long, doc_id long, chunk int, ids array<int>")
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
            .select("doc_id", F.flatten("parts.ids").alias("ids")))
    return short.union(long)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Turn ``encoded`` (doc_id, ids) back into texts: doc_id, ids and text for each input row.

    Gives the encoded text, save that U+2581, which stands for a space within
    pieces, comes back as a space.  Null ids give an empty text, and bytes that are no UTF-8 the
    replacement character.
    """
    written = pa.array(model.written, pa.binary())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends = np.cumsum(np.concatenate([[0], pc.list_value_length(ids).fill_null(0).to_numpy()]))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), written.take(ids.flatten())), b"")
            # Each text starts with a space of the encoding.
            texts = [t.as_buffer().to_pybytes()[1:].decode(errors="replace") for t in joined]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of all documents, and the length in characters and the CRC-32 of the text that they decode to."""
    model = load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode(encode(read(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "ids", F.length("text").cast("long").alias("decoded_chars"), F.crc32("text").alias("decoded_crc32"))
