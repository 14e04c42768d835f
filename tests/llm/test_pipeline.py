"""The corpus pipeline, stage by stage, on rows made up for the test."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    text = lambda seed, n: " ".join(f"word{(seed * 7919 + k * k) % 997}" for k in range(n))
    rows = [(i, text(i, 80), "en", f"s{i % 3}", 0) for i in range(1, 40)]
    rows += [(50, None, "en", "s1", 0), (51, "12 34", None, None, None), (52, text(5, 80), "en", "s0", 0),
             (53, text(90, 30) + " " + text(91, 40), "en", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text(91, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES[:3]:
        left.append(stage(spark, left[-1], str(tmp_path)))
    ids = [{r.doc_id for r in frame.collect()} for frame in left]
    assert ids[0] - ids[1] == {50, 51} and ids[1] - ids[2] == {52} and ids[2] - ids[3] == {53}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} <= ids[3] and sum(r.n_tokens for r in result) > 80 * 39
