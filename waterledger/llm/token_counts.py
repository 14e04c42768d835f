"""Counting tokens without making them.

The number of tokens of a word under byte-pair encoding is its number of initial
symbols minus the merges that apply.  The merges are found by popping the
adjacent pair of lowest rank from a heap, over a linked list of the symbols.
No token ids are made or stored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.llm.tokens import WordSplitter, WordTable, read_tokenizer
from waterledger.llm.wordhash import text_bytes, text_slices
from waterledger.sources.tables import table_path

TOKEN_LIMIT = 2048


class MergeCounter:
    """Counts the tokens of words under the merges of a tokenizer."""

    def __init__(self, text: str):
        model = json.loads(text)["model"]
        self.splitter = WordSplitter(text)
        self.end = model["end_of_word_suffix"]
        self.symbols = model["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.symbols[left], self.symbols[right]] = rank, self.symbols[left + right]
        self.counted: dict[str, int] = {}

    def piece(self, piece: str) -> int:
        """Tokens of one piece."""
        merges = self.merges
        symbols = [self.symbols[c] for c in piece[:-1]] + [self.symbols[piece[-1] + self.end]]
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(merges[pair][0], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(heap)
        tokens, last = count, count
        while heap:
            _, at, pair = heappop(heap)
            right = after[at]
            if right >= last or symbols[at] != pair[0] or symbols[right] != pair[1]:
                continue  # one of the two has been merged since
            symbols[at] = merges[pair][1]
            symbols[right] = -1
            tokens -= 1
            after[at] = beyond = after[right]
            if beyond < last:
                before[beyond] = at
                if (new := (symbols[at], symbols[beyond])) in merges:
                    heappush(heap, (merges[new][0], at, new))
            if (left := before[at]) >= 0 and (new := (symbols[left], symbols[at])) in merges:
                heappush(heap, (merges[new][0], left, new))
        return tokens

    def word(self, word: bytes) -> int:
        """Tokens of one word."""
        pieces = self.splitter.pieces(word)
        if pieces is None:
            return len(self.splitter.whole(word))
        total = 0
        for piece in pieces:
            if (count := self.counted.get(piece)) is None:
                if len(self.counted) > 200_000:
                    self.counted.clear()
                count = self.counted[piece] = self.piece(piece)
            total += count
        return total


_TABLES: dict[str, WordTable] = {}  # a plain dictionary, which travels with the functions that use it


def _table(tokenizer: str) -> WordTable:
    """The worker's counts of known words, kept from task to task."""
    if tokenizer not in _TABLES:
        _TABLES.clear()
        _TABLES[tokenizer] = WordTable(MergeCounter(tokenizer).word)
    return _TABLES[tokenizer]


def _count(batches: Iterator[pa.RecordBatch], tokenizer) -> Iterator[pa.RecordBatch]:
    table = _table(tokenizer.value)
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            counts, before = table.look_up(data, bounds)
            running = np.concatenate([[0], np.cumsum(counts)])
            yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(bounds)),
                                   pa.array(np.diff(running[before]))], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-pair tokenizer with word ends.  The count
    is the one its library gives for the whole text without added tokens; special
    tokens written in a text count as the library reads them.  A null text
    counts as an empty one, which has no tokens."""
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_count, tokenizer=shipped), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every text of the ``documents`` table."""
    return token_counts(spark.read.parquet(table_path(folder, "documents")))
