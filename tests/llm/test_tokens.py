"""Token counts and archives against the tokenizer's own library."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from waterledger.llm import token_archive
from waterledger.llm.idcoder import decode_ids, encode_ids
from waterledger.llm.token_archive import archive_documents
from waterledger.llm.token_counts import token_counts
from waterledger.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def odd_texts():
    """Texts made up to meet the tokenizer's special cases."""
    rng = random.Random(3)
    signs = ["a", "B", "é", "é", "Σ", "ς", "İ", "ß", "1", "٣", "'s", "'ll", "'", ".", "|", "<|endoftext|>",
             "<|ENDOFTEXT|>", "<|", " ", "\n", " ", " ", "\x1f", "́", "😀", "漢字", "th", "ing", "-", "\t", "\x00"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    return [None, "", " ", "word", "x" * 3000, "I'll say <|startoftext|>it's 2048.", "long text " * 20_000, *texts]


def test_counts_equal_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs).collect()}
    for i, text in enumerate(texts):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), count, count > 2048), repr(text)[:200]


def test_archive_holds_the_library_ids(spark, library, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_IDS", 500)
    texts = odd_texts()
    rows = [(3 * i - 50, t, None) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in archive_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:200]
        start += len(ids)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_counts(empty).collect() == [] and archive_documents(empty).collect() == []
    rows = archive_documents(spark.createDataFrame([(1, "a b", None), (None, "c", None), (1, "a b", None)], SCHEMA)).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in rows) == [(0, None, 2), (2, 1, 3), (5, 1, 3)]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 5000])
@pytest.mark.parametrize("vocabulary", [1, 300, 49408])
def test_id_blocks_round_trip(count, vocabulary):
    ids = np.random.default_rng(count).integers(0, vocabulary, count)
    assert (decode_ids(encode_ids(ids, vocabulary)) == ids).all()


def test_repeated_ids_cost_little_and_damage_shows():
    ids = np.tile(np.random.default_rng(2).integers(0, 49408, 3000), 200)
    block = bytearray(encode_ids(ids, 49408))
    assert len(block) * 8 < 4 * len(ids)
    block[len(block) // 2] ^= 0xFF
    with pytest.raises(ValueError):
        decode_ids(bytes(block))
