"""Counts word-piece tokens in linear time, without building the pieces.

The vocabulary is a trie whose nodes carry a failure link and the number of
tokens that taking it gives off.  Greedy longest-match tokenization then reads
each character once: where a word leaves the trie, the automaton adds the
node's count and goes on from its link, and never reads a character again.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, text_or_empty
from tessera.llm.word_cache import WordCache

#: Letters and digits form words; so do other characters between white space.
_WORD = re.compile(r"\w+|[^\w\s]+")


class PieceCounter:
    """The greedy longest-match token count of words.

    ``first`` are the pieces that can start a word, ``later`` those that can
    follow within it.  A word that they can't spell is one unknown token.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # node 0 starts a word, node 1 goes on in it
        ends = {self._add(root, piece) for root, pieces in ((0, first), (1, later)) for piece in pieces if piece}
        self.link: list[int | None] = [None] * len(self.next)
        self.given = [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.link[child], self.given[child] = 1, 1
                    continue
                at, given = self.link[node], self.given[node]
                while at is not None and char not in self.next[at]:
                    given += self.given[at]
                    at = self.link[at]
                if at is not None:
                    self.link[child], self.given[child] = self.next[at][char], given

    def _add(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self.next[node]:
                self.next[node][char] = len(self.next)
                self.next.append({})
            node = self.next[node][char]
        return node

    def count(self, word: str) -> int:
        """The number of tokens of one word, which isn't empty."""
        node, total = 0, 0
        for char in word:
            while char not in self.next[node]:
                total += self.given[node]
                node = self.link[node]
                if node is None:
                    return 1
            node = self.next[node][char]
        while node != 1:
            total += self.given[node]
            node = self.link[node]
            if node is None:
                return 1
        return total


def load_pieces(model_file: str) -> tuple[list[str], list[str]]:
    """The pieces of a SentencePiece model that start a word, and those that go on in it."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if "▁" not in p]


def count_tokens(docs: DataFrame, first: list[str], later: list[str]) -> DataFrame:
    """Count the tokens of each text of ``docs`` (doc_id, text).

    Returns doc_id, n_words and n_tokens for each input row.  A null or blank
    text has neither words nor tokens.  Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(first, later)

        def counts(part: str) -> tuple[int, int]:
            words = _WORD.findall(part)
            return len(words), sum(map(counter.count, words))

        known = WordCache(counts)
        for batch in batches:
            totals = []
            for text in batch["text"]:
                found = [known[part] for part in text.as_py().split()]
                totals.append((sum(w for w, _ in found), sum(n for _, n in found)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": pa.array([w for w, _ in totals], pa.int64()),
                                              "n_tokens": pa.array([n for _, n in totals], pa.int64())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(rows, "doc_id long, n_words long, n_tokens long"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece token counts of all documents."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read(spark, data_dir, "documents"), *pieces)
