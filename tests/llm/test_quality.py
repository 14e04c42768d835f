"""Quality scores: accuracy on labels that were held out, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from waterledger.llm import quality
from waterledger.llm.quality import quality_scores

DOCS, LABELS = "doc_id long, text string, source string, lang string, label string", "doc_id long, quality int"


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    rows = quality_scores(docs, labels.where(~held)).join(labels.where(held), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert len(bad) > 50 and above > 0.9
    assert sum((r.score >= 0.5) == r.quality for r in rows) > 0.93 * len(rows)


def test_odd_rows(spark):
    rows = [(i, "calm words here" if i % 2 else "BUY!!! NOW$$$", None, None, None) for i in range(40)]
    rows += [(50, None, None, "en", None), (51, "", "s", None, None), (52, "calm words " * 50_000, "s", "en", None),
             (None, "calm words", None, None, None), (3, "calm words here", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(30, None), (1, 1), (99, 1)], LABELS)
    got = quality_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.good == bool(r.doc_id % 2) for r in got if r.doc_id is not None and r.doc_id < 40)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, None, None)], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert [r.score for r in quality_scores(docs, none).collect()] == [0.5]
    assert quality_scores(docs.limit(0), none).collect() == []


def test_models_do_not_depend_on_partitions(spark, data_dir):
    """The sums of many partitions give the model that one fit over all rows gives."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet")) for name in ("documents", "labels"))
    features = docs.select("doc_id", "text", "source", "lang").mapInArrow(quality._features, quality._ROW)
    features = features.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id", "left").withColumn("held", F.lit(False)).cache()
    one, many = quality.co_train(features.coalesce(1)), quality.co_train(features.repartition(7))
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip([*one[0], one[1]], [*many[0], many[1]]))
    learned = features.where("label is not null").toArrow().combine_chunks().to_batches()[0]
    views, known = quality._views(learned), learned.column("label").to_numpy()
    plain = np.zeros(views[1].shape[1])
    for _ in range(5):  # Newton's method over all rows at once
        chance = 1 / (1 + np.exp(-views[1] @ plain))
        penalty = np.append(np.full(len(plain) - 1, 0.1), 1e-3)
        curve = (views[1] * (chance * (1 - chance))[:, None]).T @ views[1] + np.diag(penalty)
        plain -= np.linalg.solve(curve, views[1].T @ (chance - known) + penalty * plain)
    assert np.allclose(quality.co_train(features.where("label is not null"))[0][1], plain, atol=1e-6)
