"""Word-piece lengths of texts by a longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary piece at each place. The
automaton is a trie of the vocabulary in which every node also has a failure
link: where the match goes on after pieces are cut off, and how many pieces those
were. A word is then read once, byte by byte, and only the number of pieces is
kept, never the pieces (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import words as W
from almanac.llm.pieces import UnitCache, stacked

STUCK = -1


class LongestMatch:
    """Counts the pieces of a greedy longest-match split in time linear in the word."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self._next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    self._next.append({})
                    whole.append(False)
                node = self._next[node][byte]
            whole[node] = node > 0
        self._link = [STUCK] * len(self._next)
        self._popped = [0] * len(self._next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self._next[parent].items():
                queue.append(node)
                if whole[node]:
                    self._link[node], self._popped[node] = 0, 1
                    continue
                at, popped = self._link[parent], self._popped[parent]
                while at != STUCK and byte not in self._next[at]:
                    at, popped = self._link[at], popped + self._popped[at]
                if at != STUCK:
                    self._link[node], self._popped[node] = self._next[at][byte], popped

    def count(self, word: bytes) -> int:
        """Pieces in word; a word that can't be split counts as one unknown piece."""
        step, link, popped = self._next, self._link, self._popped
        node = pieces = 0
        for byte in word:
            while byte not in step[node]:
                pieces += popped[node]
                node = link[node]
                if node == STUCK:
                    return 1
            node = step[node][byte]
        while node:
            pieces += popped[node]
            node = link[node]
            if node == STUCK:
                return 1
        return pieces


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a byte-level vocabulary file, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model.get("added_tokens", [])}
    alphabet = byte_alphabet()
    return [bytes(alphabet[c] for c in piece) for piece in model["model"]["vocab"]
            if piece not in special]


@lru_cache(maxsize=1)
def _cached_counts(path: str) -> UnitCache:
    automaton = LongestMatch(read_vocabulary(path))
    return UnitCache(lambda found: stacked([[automaton.count(b" " + w)] for w in found]))


def count_pieces(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """docs with n_words and n_pieces; a word is split as it stands after a space.

    Null and empty texts have 0 of both. Columns of docs with these names are
    replaced. The vocabulary file must exist on every worker.
    """
    docs = docs.drop("n_words", "n_pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cached_counts(vocabulary_path)
        for batch in W.slices(batches, "text"):
            data, offsets = W.text_bytes(batch.column("text"))
            found = W.find_words(data, offsets)
            _, counts = cache.look_up(data, found)
            n_words = np.bincount(found.doc, minlength=batch.num_rows)
            n_pieces = np.bincount(found.doc, counts, minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n_words), pa.array(n_pieces)],
                [*batch.schema.names, "n_words", "n_pieces"])

    zero = F.lit(0).cast("long")
    return docs.mapInArrow(run, docs.withColumns({"n_words": zero, "n_pieces": zero}).schema)


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizers: str | None = None) -> DataFrame:
    """Words and word pieces of every document."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_pieces(docs, path).select("doc_id", "n_words", "n_pieces")
