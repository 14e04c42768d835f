"""Scoring documents by quality, with two classifiers that teach each other.

One classifier sees only what a document says: the frequencies of its bytes and
some figures on its words and lines.  The other sees only what is known about it:
its source, its language and its length.  Both start from labelled documents.  Then
they exchange verdicts for some rounds: each learns from the labels and from those
unlabelled documents, of the whole corpus, of which the other is most certain.  In the
end labelled documents that neither has learned from decide how far each one's verdict
is trusted, and the two calibrated views are added up into one score.

Every document's features are written once.  Fitting reads them in passes that add up
small matrices, so the corpus and the labels may have any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.llm.wordhash import text_bytes, text_slices, word_hashes
from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace

ROUNDS = 3
ADDED = 0.1  # share of the unlabelled documents that each view teaches the other, more each round
SURE = 2.5  # least verdict of a lesson, about 92 in 100
STEPS = 5  # of Newton's method for each fit
HELD = 5  # one in so many labelled documents is kept for the calibration
PLACES = 64  # hashed sources, and hashed languages
CONTENT, FACTS = 260, 2 * PLACES + 12
BINS = 2000  # of verdicts between -EDGE and EDGE, where cutoffs are looked for
EDGE = 20.0
GRID = 100  # bins of each view's verdicts, for the calibration
SLOTS = 32  # sums of partitions are added up in so many tasks before they reach the driver

_ROW = "doc_id long, content binary, facts binary"


def _content(texts: pa.Array) -> np.ndarray:
    """Byte frequencies, and figures on words, of each text."""
    data, bounds = text_bytes(texts)
    words, _, _, before = word_hashes(data, bounds)
    out = np.zeros((len(texts), 260), np.float32)
    for row, (lo, hi, first, last) in enumerate(zip(bounds, bounds[1:], before, before[1:])):
        counts = np.bincount(data[lo:hi], minlength=256)
        size, number = max(1, hi - lo), max(1, last - first)
        out[row, :256] = np.sqrt(counts / size)
        out[row, 256:] = (len(np.unique(words[first:last])) / number, min(size / number, 30) / 10,
                          counts[65:91].sum() / size * 4, min(counts[10] / number, 1.0))
    return out


def _facts(sources: list, langs: list, sizes: np.ndarray) -> np.ndarray:
    """Which three facts hold: the source and language, hashed, and the length."""
    out = np.zeros((len(sizes), 3), np.uint8)
    for side, values in enumerate((sources, langs)):
        names = pa.array([value or "" for value in values], pa.string())
        data, bounds = text_bytes(names)
        sums = np.concatenate([[0], np.cumsum(data.astype(np.int64) * (np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds)) + 7))])
        out[:, side] = side * PLACES + np.diff(sums[bounds]) % PLACES
    out[:, 2] = 2 * PLACES + np.minimum(np.log2(sizes + 1) / 2, 11)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sizes = np.diff(text_bytes(part.column("text"))[1])
            views = (_content(part.column("text")).astype(np.float16),
                     _facts(part.column("source").to_pylist(), part.column("lang").to_pylist(), sizes))
            yield pa.record_batch([part.column("doc_id"), *[pa.array([row.tobytes() for row in view], pa.binary()) for view in views]],
                                  ["doc_id", "content", "facts"])


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Both views of a batch of features, each with a constant at the end."""
    count = batch.num_rows
    held = [np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(count, width)
            for name, kind, width in (("content", np.float16, CONTENT), ("facts", np.uint8, 3))]
    content, facts = np.ones((count, CONTENT + 1)), np.zeros((count, FACTS + 1))
    content[:, :-1] = held[0]
    facts[np.arange(count)[:, None], held[1]] = 1
    facts[:, -1] = 1
    return [content, facts]


def _chance(verdict: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(verdict, -30, 30)))


def _add_up(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``measure``, an array of ``size`` numbers, over all batches of rows."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch)
        yield pa.record_batch([pa.array([TaskContext.get().partitionId() % SLOTS]), pa.array([total.tobytes()], pa.binary())], ["slot", "total"])

    def together(table: pa.Table) -> pa.Table:
        total = np.zeros(size)
        for value in table.column("total"):
            total += np.frombuffer(value.as_buffer())
        return pa.table({"total": pa.array([total.tobytes()], pa.binary())})

    sums = rows.mapInArrow(each, "slot long, total binary").groupBy("slot").applyInArrow(together, "total binary").collect()
    return np.sum([np.frombuffer(row.total) for row in sums], axis=0) if sums else np.zeros(size)


def _lessons(batch: pa.RecordBatch, verdicts: list[np.ndarray], cutoffs: np.ndarray | None) -> list[np.ndarray]:
    """What each view learns of each row: 1, 0, or -1 for nothing.  Unlabelled rows get
    the other view's verdict where that is beyond its cutoffs."""
    label = batch.column("label").to_numpy(zero_copy_only=False)
    known = np.nan_to_num(label.astype(float), nan=-1)
    if cutoffs is None:
        return [known, known]
    told = [np.where(known >= 0, known, np.where(v <= low, 0, np.where(v >= high, 1, -1))) for v, (low, high) in zip(verdicts, cutoffs)]
    return told[::-1]


def _newton(batch: pa.RecordBatch, models: list[np.ndarray], teachers: list[np.ndarray], cutoffs: np.ndarray | None) -> np.ndarray:
    """Slope and curvature of both views' errors, one after the other."""
    views, out = _views(batch), []
    lessons = _lessons(batch, [view @ model for view, model in zip(views, teachers)], cutoffs)
    for view, model, lesson in zip(views, models, lessons):
        view, lesson = view[lesson >= 0], lesson[lesson >= 0]
        chance = _chance(view @ model)
        out += [view.T @ (chance - lesson), ((view * (chance * (1 - chance))[:, None]).T @ view).ravel()]
    return np.concatenate(out)


def _improved(models: list[np.ndarray], sums: np.ndarray, decay: float = 0.1) -> list[np.ndarray]:
    """Both models after one step of Newton's method."""
    out, at = [], 0
    for model in models:
        size = len(model)
        penalty = np.full(size, decay)
        penalty[-1] = 1e-3
        slope, curve = sums[at : at + size], sums[at + size : at + size + size * size].reshape(size, size)
        out.append(model - np.linalg.solve(curve + np.diag(penalty), slope + penalty * model))
        at += size + size * size
    return out


def _spread(batch: pa.RecordBatch, models: list[np.ndarray], bins: int) -> np.ndarray:
    """How many rows have which verdict, view by view."""
    place = [np.clip((view @ model + EDGE) * bins / (2 * EDGE), 0, bins - 1).astype(int) for view, model in zip(_views(batch), models)]
    return np.concatenate([np.bincount(side, minlength=bins) for side in place])


def _pairs(batch: pa.RecordBatch, models: list[np.ndarray]) -> np.ndarray:
    """How many rows of each label have which pair of verdicts."""
    one, other = [np.clip((view @ model + EDGE) * GRID / (2 * EDGE), 0, GRID - 1).astype(int) for view, model in zip(_views(batch), models)]
    label = batch.column("label").to_numpy(zero_copy_only=False).astype(int)
    return np.bincount((label * GRID + one) * GRID + other, minlength=2 * GRID * GRID)


def _trust(counts: np.ndarray) -> np.ndarray:
    """Weights of both verdicts and a constant, from counts of pairs of verdicts."""
    bad, good = counts.reshape(2, -1)
    middle = (np.arange(GRID) + 0.5) * 2 * EDGE / GRID - EDGE
    rows = np.column_stack([np.repeat(middle, GRID), np.tile(middle, GRID), np.ones(GRID * GRID)])
    weights = np.array([0.5, 0.5, 0.0])
    for _ in range(20):
        chance = _chance(rows @ weights)
        slope = rows.T @ ((bad + good) * chance - good) + weights - [0.5, 0.5, 0]
        weights = weights - np.linalg.solve((rows * ((bad + good) * chance * (1 - chance))[:, None]).T @ rows + np.eye(3), slope)
    return weights


def co_train(features: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each view's classifier, and of both verdicts in their sum, from rows
    of ``content``, ``facts``, ``label`` (1, 0 or null) and ``held``."""
    sizes = [CONTENT + 1, FACTS + 1]
    models, size = [np.zeros(n) for n in sizes], sum(n + n * n for n in sizes)
    learned, unlabelled = features.where("label is not null and not held"), features.where("label is null")
    good, bad, other = features.agg(F.count_if(F.expr("label = 1 and not held")), F.count_if(F.expr("label = 0 and not held")),
                                    F.count_if(F.expr("label is null"))).first()
    if not good + bad:
        return models, np.zeros(3)
    for _ in range(STEPS):
        models = _improved(models, _add_up(learned, partial(_newton, models=models, teachers=models, cutoffs=None), size))
    for round_ in range(ROUNDS if other else 0):
        counts = _add_up(unlabelled, partial(_spread, models=models, bins=BINS), 2 * BINS).reshape(2, BINS)
        share, rate = ADDED * (round_ + 1), good / (good + bad)
        running = np.cumsum(counts, axis=1) / other
        edges = np.linspace(-EDGE, EDGE, BINS + 1)
        cutoffs = np.array([(min(edges[np.searchsorted(side, share * (1 - rate), "right")], -SURE),
                             max(edges[np.searchsorted(side, 1 - share * rate) + 1], SURE)) for side in running])
        teachers, models = models, [np.zeros(n) for n in sizes]  # a start far from the new labels' solution may not converge
        for _ in range(STEPS):
            models = _improved(models, _add_up(features.where("not held"), partial(_newton, models=models, teachers=teachers, cutoffs=cutoffs), size))
    return models, _trust(_add_up(features.where("held"), partial(_pairs, models=models), 2 * GRID * GRID))


def _score(batches: Iterator[pa.RecordBatch], models: list[np.ndarray], trust: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        verdicts = [np.clip(view @ model, -EDGE, EDGE) for view, model in zip(_views(batch), models)]
        total = _chance(np.column_stack([*verdicts, np.ones(batch.num_rows)]) @ trust)
        yield pa.record_batch([batch.column("doc_id"), *[pa.array(v) for v in (total, *map(_chance, verdicts))]],
                              ["doc_id", "score", "content_score", "facts_score"])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text, source, lang, ...)``: ``doc_id``,
    ``score`` (chance of good quality, 0 to 1), the two views' own
    ``content_score`` and ``facts_score``, and ``good`` (a score of 0.5 or more).

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown); of
    several labels of a document the worst counts.  A null text counts as an empty one,
    a null source or language as a value of its own.  Repeated rows are scored each, and
    rows without a ``doc_id`` count as unlabelled.  Without labels all scores are 0.5."""
    work = Workspace.for_job(docs.sparkSession, "llm/quality")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(name).cast("string").alias(name) for name in ("text", "source", "lang")])
    marks = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("label"))
    held = F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(HELD)) == 0)
    features = work.write(rows.mapInArrow(_features, _ROW).join(marks, "doc_id", "left").withColumn("held", held), "features")
    models, trust = co_train(features)
    scored = features.select("doc_id", "content", "facts").mapInArrow(
        partial(_score, models=models, trust=trust), "doc_id long, score double, content_score double, facts_score double")
    return scored.withColumn("good", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``documents``, learned from ``labels``."""
    tables = [spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels")]
    return quality_scores(*tables)
