"""Token alignment against both tokenizers' libraries and a plain search for overlaps."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waterledger.llm import token_alignment as alignment
from waterledger.llm.token_alignment import overlaps, token_alignment, tokenizer_files

SCHEMA = "doc_id long, text string, n_a string, block string, pairs int"


@pytest.fixture(scope="module")
def library_groups():
    """A function that gives a text's groups of ids from the whole text's tokens;
    none if bytes are lost."""
    first, second = tokenizer_files()
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    letters = alignment._byte_letters()

    def groups(text):
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        parts = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, b.id_to_piece(i)) for i in ids[1])]]
        if not text or any(b"".join(part) != (" " + text).encode() for part in parts):
            return []
        ends = [np.cumsum([len(p) for p in part]).tolist() for part in parts]
        found, at = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [side.index(end) + 1 for side in ends]
            found.append(tuple(ids[k][at[k]:stop[k]] for k in (0, 1)))
            at = stop
        return found

    return groups


def odd_texts():
    """Texts made up to meet both tokenizers' special cases."""
    rng = random.Random(5)
    signs = ["a", "the", " the", "é", "\xa0", "　", " ", "▁", "<s>", "<0x0A>", "<|endoftext|>", "12", "'s", " ", " ", "  ",
             "\n", "\t", "\r\n", "\x1c", "\x00", "漢字", "😀", "́", ".", "--", "\x85", "ing"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    return [None, "", " ", "  ", "\n", " a", "a ", "a \n ", "word", "x" * 3000, *texts]


def test_rows_equal_the_libraries(spark, library_groups):
    texts = odd_texts() + ["the same text twice", "the same text twice"]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in token_alignment(docs).collect()}
    assert len(got) == len(texts)
    groups = {i: library_groups(t or "") for i, t in enumerate(texts)}
    count = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    most = Counter()
    for (a, b), n in count.items():
        most[b] = max(most[b], n)
    for i, found in groups.items():
        links = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        r = got[i]
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found)), repr(texts[i])
        assert r.n_groups == r.n_links == len(found)
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if found else ""), repr(texts[i])
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))


@pytest.mark.parametrize("seed", range(5))
def test_overlaps_are_all_pairs_that_share_a_byte(seed):
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.concatenate([[0], rng.integers(0, 200, 60)])) for _ in range(2)]
    ends = [np.append(c[1:], 201) for c in cuts]
    expected = {(i, j) for i in range(len(cuts[0])) for j in range(len(cuts[1]))
                if cuts[0][i] < ends[1][j] and cuts[1][j] < ends[0][i]}
    found = list(zip(*(side.tolist() for side in overlaps(*cuts))))
    assert set(found) == expected and len(found) == len(expected)


def test_empty_table_and_missing_ids(spark):
    assert token_alignment(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = token_alignment(spark.createDataFrame([(None, "a b", None, None, None), (1, None, None, None, None)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_links, r.groups_sha256 == "") for r in rows) == [(0, 2, 2, False), (1, 0, 0, True)]
