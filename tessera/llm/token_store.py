"""Token-id files: every document is a zstandard frame of its own, with a shared dictionary.

Short documents compress badly alone, so a dictionary is trained on the
serialized ids of a sample, stored beside the documents, and named by its hash
in every block.  A file holds blocks of documents in ascending doc_id order;
a block has the ids and lengths of its documents, the offset of each frame and
the frames themselves, so that one short document can be read without
decompressing its neighbours.  Spark writes the blocks as rows of Parquet files,
which gives every storage that Spark can write to, and files that appear only
when complete.
"""

from __future__ import annotations

import functools
import hashlib
import os
import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tables import new_folder, read, store, text_or_empty
from tessera.llm.word_cache import WordCache
from tessera.llm.words import BETWEEN_SPACES, slices, split_words

END_ID = 2
#: Documents the compression dictionary is trained on at most, their longest text, and the dictionary's size.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 20_000, 1 << 16
#: A block is closed at so many documents or bytes of frames.
BLOCK_DOCS, BLOCK_BYTES = 1024, 1 << 22

_BLOCK = ("part int, start long, dictionary string, doc_ids array<long>, n_tokens array<long>, "
          "offsets array<long>, frames binary")

# Byte-level tokenizers write each byte as a character: printable ones as themselves, others from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTER = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}

#: Words of these characters have one lower-case form and one normal form, wherever they stand.
_PLAIN = regex.compile(r"[\x21-\x7E\xA1-įı-ɏ]+")

#: Bytes of text cut into units at a time.
_SLICE = 8 << 20
#: Bytes of the characters from U+00C0 to U+024F, all letters but two.
_LATIN = [*range(0x80, 0xC0), *range(0xC3, 0xCA)]
#: The kind of character that a byte belongs to: words are cut where it changes, and at each digit.
_ASCII_LETTER, _LETTER, _DIGIT, _SIGN = range(4)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _ASCII_LETTER
_KIND[_LATIN] = _LETTER
_KIND[0x30:0x3A] = _DIGIT


class WordEncoder:
    """Encodes texts as the tokenizer itself does, but each distinct word only once.

    Made for tokenizers that lower-case, drop white space and never merge
    across it, so that a text's ids are those of its words, joined.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        #: Bytes whose words aren't cut by the kind of character: a special token may start there, or a rule of its own holds.
        self.odd = np.ones(256, bool)
        self.odd[[*range(0x21, 0x7F), *_LATIN]] = False
        self.odd[[ord("'"), *(t.encode()[0] for t in special if t)]] = True
        self.pieces = WordCache(self._piece)
        self.words = WordCache(self._word)

    def _piece(self, piece: str) -> bytes:
        # ASCII characters other than white space are written as themselves.
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARACTER)
        ids = [t.id for t in self.tokenizer.model.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha() and not self.odd[word[0]] and word.islower() and not self.special.search(text):
            return self._piece(text)
        if _PLAIN.fullmatch(text) and not self.special.search(text):
            lower = text.lower()
            return self.pieces[lower] if lower.isalpha() else b"".join([self.pieces[p] for p in self.split.findall(lower)])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """What the texts' ids are looked up by, in order, and the number of the first unit of each text and of the end.

        Words of ASCII and Latin characters are cut, as the tokenizer cuts them, into letters (A-Z as a-z), single digits
        and other signs, of which there are far fewer different ones.  Words with odd bytes stay whole.
        """
        bounds, words = split_words(texts, BETWEEN_SPACES)
        if not len(words):
            return bounds, words.cast(pa.binary())
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        odd, before, after = self.odd[data], data[:-1], data[1:]
        odd[1:] |= (before == 0xC3) & ((after == 0x97) | (after == 0xB7)) | (before == 0xC4) & (after == 0xB0)  # ×, ÷, İ
        whole = np.repeat(np.logical_or.reduceat(odd, offsets[:-1]), np.diff(offsets))
        kind = _KIND[data]
        same = (kind[1:] == kind[:-1]) & (kind[1:] != _DIGIT) | (kind[1:] <= _LETTER) & (kind[:-1] <= _LETTER)
        cut = np.ones(len(data), bool)
        cut[1:] = ~(same | whole[1:])
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        data = np.where((kind == _ASCII_LETTER) & ~whole, data | 0x20, data)
        ends = np.append(starts, len(data)).astype(np.int32)
        units = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return np.searchsorted(starts, offsets[bounds]), units

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; what repeats in the texts is looked up once."""
        bounds, units = self._units(texts)
        units = units.dictionary_encode()
        known = pa.array(map(self.words.__getitem__, units.dictionary.to_pylist()), pa.large_binary())
        ids = known.take(units.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[bounds].tolist() if len(ids) else [0] * len(bounds)
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in pairwise(ends)]

    def encode(self, text: bytes) -> bytes:
        """The ids of one text."""
        return self.encode_all(pa.array([text], pa.binary()).cast(pa.string()))[0]


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; their own bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES] or b"\0" * 8


def _sample(docs: DataFrame, definition: str) -> list[bytes]:
    """Encoded texts of SAMPLE_DOCS documents at most; only their texts leave the tasks that read them."""
    short = docs.where(F.length("text") <= SAMPLE_CHARS)
    chosen = store(short.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS).distinct(), "sample")
    texts = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")).orderBy(F.xxhash64("doc_id"))
    return _encoder(definition).encode_all(pa.array([r.text for r in texts.collect()], pa.string()))


def _write_blocks(definition: str, dictionary: bytes):
    """Sorted doc_id, text -> blocks; ``start`` counts the ids before the block in its part."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        name, part, start = hashlib.sha256(dictionary).hexdigest(), TaskContext.get().partitionId(), 0
        ids, counts, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            values = [part, start, name, ids, counts, offsets, b"".join(frames)]
            kinds = [pa.int32(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                              ["part", "start", "dictionary", "doc_ids", "n_tokens", "offsets", "frames"])

        for batch in (part for whole in batches for part in slices(whole, most=_SLICE)):
            for doc, found in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"]), strict=True):
                data = found + END_ID.to_bytes(4, "little")
                ids.append(doc)
                counts.append(len(data) // 4)
                frames.append(packer.compress(data))
                held += len(frames[-1])
                if len(ids) >= BLOCK_DOCS or held >= BLOCK_BYTES:
                    yield block()
                    start += sum(counts)
                    ids, counts, frames, held = [], [], [], 0
        if ids:
            yield block()

    return rows


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> str:
    """Encode ``docs`` (doc_id, text), end each with END_ID and write the files under ``path``.

    A null text is written as an empty one.  Rows without doc_id come first;
    rows with the same doc_id all stay.  Other columns aren't written.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    dictionary = train_dictionary(_sample(docs, definition))
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))],
                          "hash string, dictionary binary").write.parquet(f"{path}/dictionary")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write_blocks(definition, dictionary), _BLOCK)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    return path


def _blocks(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, bytes]]:
    """The blocks with their ``start`` over all parts, and the dictionaries by hash."""
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    dictionaries = {r.hash: bytes(r.dictionary) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))
                                       .alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    first = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return (blocks.join(F.broadcast(first), "part").withColumn("start", F.col("start") + F.col("first"))
            .drop("part", "first"), dictionaries)


def _documents(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes]):
    """(doc_id, start, ids as bytes) of each document."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = {name: batch[name][i] for name in batch.schema.names}
            unpacker = zstandard.ZstdDecompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionaries[block["dictionary"].as_py()]))
            frames, offsets = memoryview(block["frames"].as_buffer()), block["offsets"].as_py()
            start = block["start"].as_py()
            for k, (doc, n) in enumerate(zip(block["doc_ids"].as_py(), block["n_tokens"].as_py(), strict=True)):
                yield doc, start, unpacker.decompress(frames[offsets[k]:offsets[k + 1]])
                start += n


def _in_batches(rows, names: list[str], kinds: list[pa.DataType], most: int = 1024) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it) and ids, END_ID last."""
    blocks, dictionaries = _blocks(spark, path)

    def rows(batches):
        found = ((doc, start, np.frombuffer(ids, "<u4").astype(np.int32)) for doc, start, ids
                 in _documents(batches, dictionaries))
        return _in_batches(found, ["doc_id", "start", "ids"], [pa.int64(), pa.int64(), pa.list_(pa.int32())], 64)

    return blocks.mapInArrow(rows, "doc_id long, start long, ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """For each stored document its doc_id, start, n_tokens and ids_crc32, all from its decompressed ids."""
    blocks, dictionaries = _blocks(spark, path)

    def rows(batches):
        found = ((doc, start, len(ids) // 4, zlib.crc32(ids)) for doc, start, ids in _documents(batches, dictionaries))
        return _in_batches(found, ["doc_id", "start", "n_tokens", "ids_crc32"], [pa.int64()] * 4)

    return blocks.mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return the digest of each, read back from the files."""
    path = write_tokens(read(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_folder(spark, "tokens"))
    return token_digests(spark, path)
