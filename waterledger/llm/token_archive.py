"""Writing a corpus as compressed token ids, and reading it back.

An archive is a Parquet table with one row per block of about four million ids.
The ids of a block are coded by ``idcoder``; beside them stand the ids and token
counts of its documents, so a reader can take single blocks, in any order, and
knows where every document starts.  Documents are in ascending order of
``doc_id`` over all blocks and never split.  Spark commits the files, so lost or
repeated tasks leave nothing behind.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterledger.llm.idcoder import decode_ids, encode_ids
from waterledger.llm.tokens import Column, WordSplitter, WordTable, read_tokenizer
from waterledger.llm.wordhash import text_bytes, text_slices
from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace

END_ID = 1
BLOCK_IDS = 1 << 22

_BLOCK = "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"
_DOCUMENT = "doc_id long, part int, block int, place long, n_tokens long, ids_crc32 long"


class _Encoder:
    """Token ids of texts, with ``end_id`` after each."""

    def __init__(self, text: str, end_id: int):
        self.splitter = WordSplitter(text)
        self.model = self.splitter.tokenizer.model
        self.end_id = end_id
        self.table = WordTable(self.word, self.clear)

    def clear(self) -> None:
        self.ids = Column()
        self.ids.extend([self.end_id])

    def word(self, word: bytes) -> int:
        """Where the word's ids are kept, and how many, in one number."""
        pieces = self.splitter.pieces(word)
        ids = self.splitter.whole(word) if pieces is None else [
            token.id for piece in pieces for token in self.model.tokenize(piece)]
        return self.ids.extend(ids) << 32 | len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in turn, and the number of ids of each text."""
        words, before = self.table.look_up(*text_bytes(texts))
        words = np.insert(words, before[1:], 1)  # the end id: at 0, of length 1
        each = words & 0xFFFFFFFF
        running = np.concatenate([[0], np.cumsum(each)])
        at = np.repeat((words >> 32) - running[:-1], each)
        at += np.arange(running[-1])
        return self.ids.held[at].astype(np.uint32), np.diff(running[before + np.arange(len(before))])


_ENCODERS: dict[tuple[str, int], _Encoder] = {}  # a plain dictionary, which travels with the functions that use it


def _encoder(text: str, end_id: int) -> _Encoder:
    """The worker's encoder, which keeps its known words from task to task."""
    if (text, end_id) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[text, end_id] = _Encoder(text, end_id)
    return _ENCODERS[text, end_id]


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer, end_id: int, vocabulary: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer.value, end_id)
    part, block, held, docs, lengths, waiting = 0, 0, [], [], [], 0

    def write() -> pa.RecordBatch:
        ids = np.concatenate(held)
        held.clear()  # or the block would be in memory twice while it is coded
        row = {"part": part, "block": block, "n_ids": waiting, "doc_ids": docs, "lengths": lengths,
               "ids": encode_ids(ids, vocabulary)}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]))

    for batch in batches:
        for texts in text_slices(batch, "text"):
            part = texts.column("part")[0].as_py()
            ids, counts = encoder.encode(texts.column("text"))
            held.append(ids)
            docs += texts.column("doc_id").to_pylist()
            lengths += counts.tolist()
            waiting += len(ids)
            if waiting >= BLOCK_IDS:
                yield write()
                block, held, docs, lengths, waiting = block + 1, [], [], [], 0
    if docs:
        yield write()


def write_archive(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write every text of ``docs(doc_id, text, ...)`` to a new archive at ``path``.

    ``tokenizer`` is the path of a byte-pair tokenizer with word ends; ``end_id``
    follows each document.  A null text counts as an empty one, which is its end
    id alone.  Rows that repeat a ``doc_id`` are documents of their own, side by
    side; a null ``doc_id`` comes first."""
    spark = docs.sparkSession
    text = read_tokenizer(spark, tokenizer)
    model = json.loads(text)
    vocabulary = 1 + max([end_id, *model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"])])
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id").select("doc_id", "text", F.spark_partition_id().alias("part"))
    ordered.mapInArrow(
        partial(_blocks, tokenizer=spark.sparkContext.broadcast(text), end_id=end_id, vocabulary=vocabulary), _BLOCK,
    ).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, block = batch.column("part")[row], batch.column("block")[row]
            lengths = batch.column("lengths")[row].values.to_numpy()
            ids = decode_ids(batch.column("ids")[row].as_buffer()).astype("<u4", copy=False)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[lo:hi]) for lo, hi in zip((ends - lengths).tolist(), ends.tolist())]
            yield pa.record_batch([
                batch.column("doc_ids")[row].values, pa.repeat(part, len(sums)), pa.repeat(block, len(sums)),
                pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()),
            ], ["doc_id", "part", "block", "place", "n_tokens", "ids_crc32"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an archive, from its decoded ids: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32`` (of its ids as little-endian 32-bit integers).  A damaged
    block raises an error."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row per part, then one window within each part: no step holds all blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block")
    starts = blocks.select("part", "block", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("block_start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("at"))
    documents = blocks.select("part", "block", "doc_ids", "lengths", "ids").mapInArrow(_documents, _DOCUMENT)
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("at") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def archive_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to an archive in the job's workspace and read it back."""
    path = Workspace.for_job(docs.sparkSession, "llm/token_archive").path("archive")
    write_archive(docs, path, tokenizer)
    return read_archive(docs.sparkSession, path)


def document_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every text of the ``documents`` table and read the archive back."""
    return archive_documents(spark.read.parquet(table_path(folder, "documents")))
