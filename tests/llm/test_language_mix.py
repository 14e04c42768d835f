"""Language mixtures: held-out accuracy, mixed texts and odd rows."""

import os

import pytest

from waterledger.llm.language_mix import corpus_languages, document_languages, keep_written

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = {"aa": "lom lomi tarlom mitar", "bb": "zek kuz ekku zukez", "cc": "ñaró óñar raróñ ñóra"}  # made up


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = corpus_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixtures_and_odd_rows(spark):
    rows = [(i, " ".join([text] * (1 + i % 4)), lang, None) for i, (lang, text) in enumerate(list(WORDS.items()) * 30)]
    both = WORDS["aa"] * 10 + " " + WORDS["cc"].upper() * 9
    rows += [(500, None, "aa", None), (501, "", "aa", None), (502, "12 !? 3", None, None), (503, "z", None, None),
             (504, both, None, None), (505, WORDS["bb"] * 30_000, None, None), (506, "漢", None, None),
             (None, WORDS["bb"], "bb", None), (507, "é", None, None), (507, "é", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in document_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[:90])
    assert [got[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3 and got[500].score == 0
    assert sorted(got[504].languages) == ["aa", "cc"] and 0.3 < got[504].score < 0.7
    assert got[505].languages == ["bb"] and got[503].lang_pred in WORDS and got[None].lang_pred == "bb"
    kept = keep_written(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3


@pytest.mark.parametrize("rows", [[], [(1, "words", None, None)]])
def test_nothing_to_learn_from(spark, rows):
    got = document_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.lang_pred for r in got] == ["und"] * len(rows)
