"""Which languages a document is written in, as a mixture.

A document's byte four-grams are taken as drawn from a mix of languages, each
with its own four-gram frequencies, learned from labelled documents.
Expectation-maximisation finds the proportions under which the document is most
likely.  A document gets more than one language only if that makes it likelier by
more than a penalty for each further proportion (half the logarithm of its
length, over grams that do not overlap), so noise adds no languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.llm.wordhash import text_bytes, text_slices
from waterledger.sources.tables import table_path

GRAM = 4
BUCKETS = 1 << 15  # hashed grams whose frequencies are kept for each language
CHUNK = 1 << 11  # buckets that travel together
ROUNDS = 20
UNKNOWN = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32  # lower case
_PLAIN[:128][~_LETTERS[:128]] = 32  # signs, digits and white space are all alike


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes from each byte on."""
    folded = _PLAIN[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    folded[accented] += 32  # capital Latin letters with accents
    wide = folded.astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return (four * np.uint32(0x9E3779B1)) >> np.uint32(17)


def _documents(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """Counts of each text's grams; None for a text without a letter."""
    data, bounds = text_bytes(texts)
    grams = _grams(data) if len(data) >= GRAM else None
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])[bounds]
    for row, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if letters[row] == letters[row + 1] and not any(c.isalpha() for c in texts[row].as_py() or ""):
            yield None
        elif hi - lo >= GRAM:
            yield np.bincount(grams[lo : hi - GRAM + 1], minlength=BUCKETS)
        else:
            padded = np.full(GRAM, 32, np.uint8)
            padded[: hi - lo] = data[lo:hi]
            yield np.bincount(_grams(padded), minlength=BUCKETS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch, "text"):
            for lang, counts in zip(part.column("lang").to_pylist(), _documents(part.column("text"))):
                if counts is not None:
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += counts
    for lang, counts in totals.items():
        chunks = [c.tobytes() for c in counts.reshape(-1, CHUNK)]
        yield pa.record_batch([pa.array([lang] * len(chunks)), pa.array(range(len(chunks)), pa.int32()),
                               pa.array(chunks, pa.binary())], ["lang", "chunk", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for lang, chunk, counts in zip(*(column.to_pylist() for column in batch.columns)):
            key = lang, chunk
            totals[key] = totals.get(key, 0) + np.frombuffer(counts, np.int64)
    yield pa.record_batch([pa.array([k[0] for k in totals], pa.string()), pa.array([k[1] for k in totals], pa.int32()),
                           pa.array([v.tobytes() for v in totals.values()], pa.binary())], ["lang", "chunk", "counts"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled(text, lang)`` in order, and the probability
    of each gram in each: a table of fixed size per language."""
    chunks = labelled.where("lang is not null").select("text", "lang").mapInArrow(
        _count, "lang string, chunk int, counts binary").repartition("lang", "chunk")
    rows = chunks.mapInArrow(_add, "lang string, chunk int, counts binary").collect()
    langs = sorted({row.lang for row in rows})
    counts = np.zeros((len(langs), BUCKETS // CHUNK, CHUNK))
    for row in rows:
        counts[langs.index(row.lang), row.chunk] = np.frombuffer(row.counts, np.int64)
    counts = counts.reshape(len(langs), BUCKETS).T + 0.5
    return langs, counts / counts.sum(axis=0)


def mixture(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Share of each language in a document with these gram counts; 0 for
    languages that the penalised likelihood leaves out."""
    present = np.flatnonzero(counts)
    weight, chance = counts[present].astype(float), chances[present]
    total, languages = weight.sum(), chance.shape[1]

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        own = chance[:, chosen]
        shares = np.full(len(chosen), 1 / len(chosen))
        for _ in range(ROUNDS if len(chosen) > 1 else 0):
            moved = shares * ((weight / (own @ shares)) @ own) / total
            settled = np.abs(moved - shares).max() < 1e-3
            shares = moved
            if settled:
                break
        return shares, float(weight @ np.log(own @ shares)) / GRAM

    shares, likelihood = fit(np.arange(languages))
    order = np.argsort(-shares, kind="stable")
    penalty = 0.5 * np.log(max(total / GRAM, 2.0))
    best, best_value = np.zeros(languages), -np.inf
    for size in range(1, languages + 1):
        if likelihood - penalty * (size - 1) <= best_value:
            break  # no larger set can be worth it
        found, value = fit(order[:size])
        if value - penalty * (size - 1) > best_value:
            best_value = value - penalty * (size - 1)
            best = np.zeros(languages)
            best[order[:size]] = found
    return best


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    langs, chances = model.value
    for batch in batches:
        for part in text_slices(batch, "text"):
            named, scores, others = [], [], []
            for counts in _documents(part.column("text")):
                shares = mixture(counts, chances) if counts is not None and langs else np.zeros(1)
                known = shares.any()
                named.append(langs[int(shares.argmax())] if known else UNKNOWN)
                scores.append(min(1.0, float(shares.max())))
                others.append([langs[i] for i in np.argsort(-shares, kind="stable") if shares[i] > 0] if known else [])
            kept = [part.column(name) for name in part.schema.names if name != "text"]
            names = [name for name in part.schema.names if name != "text"]
            yield pa.record_batch([*kept, pa.array(named, pa.string()), pa.array(scores, pa.float64()),
                                   pa.array(others, pa.list_(pa.string()))], [*names, "lang_pred", "score", "languages"])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: one in five, by its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text, lang, ...)``: ``doc_id``,
    ``held_out``, ``lang_pred`` (the language with the largest share), ``score``
    (that share, 0 to 1) and ``languages`` (all it is written in, largest first).

    Learns from the text and ``lang`` of rows that are not held out and have
    both an id and a language.  ``lang_pred`` is ``und``, with a score of 0, for
    a text that is null or has no letter, and for all texts if there is nothing
    to learn from."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text", "lang")
    model = spark.sparkContext.broadcast(learn_languages(rows.where("doc_id is not null and not held_out")))
    return rows.drop("lang").mapInArrow(
        partial(_predict, model=model),
        "doc_id long, held_out boolean, lang_pred string, score double, languages array<string>")


def keep_written(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are in no language.  Rows that share
    a ``doc_id`` go only if all of them are; rows without one always stay."""
    found = document_languages(docs).groupBy("doc_id").agg(F.min(F.col("lang_pred") == UNKNOWN).alias("unknown"))
    return docs.join(found.where("unknown").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of every text of the ``documents`` table."""
    return document_languages(spark.read.parquet(table_path(folder, "documents")))
