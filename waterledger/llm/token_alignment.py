"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so a token of one side lies over tokens of
the other.  For every token's start an as-of merge finds the token of the other
side that covers it; both directions together give all overlaps.  Overlapping
tokens that end at the same byte close a group, the shortest stretch that both
sides cut out alike, and are a link between two vocabulary entries.

Links are counted over the whole corpus, which tells for each entry of the second
vocabulary which entry of the first goes with it most often.  Texts are worked on
in blocks of a few megabytes.  A block keeps its distinct pairs beside its links, so
that only the pairs, not the links, are counted and joined across the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.llm.wordhash import mix, text_bytes, text_slices
from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 2 << 20
KNOWN_UNITS = 400_000  # of a worker, before it starts anew
TOGETHER = 200  # units tokenized in one call
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of byte-level vocabularies

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SOLID = ~_SPACE
_SOLID[128:] = False  # a byte that stands for an ASCII character other than white space
_MARK = "▁"  # white space in the pieces of the second vocabulary

_BLOCK = ("part int, block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_links array<long>, "
          "groups_sha256 array<string>, links binary, pairs array<long>, counts array<long>")
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def tokenizer_files(first: str | None = None, second: str | None = None) -> tuple[str, str]:
    """The given paths, or the usual files in the folder that the variable
    ``TOKENIZER_DIR`` names."""
    return (first or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE),
            second or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    ones for themselves, the others in turn from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class TokenPair:
    """Both tokenizers, and the tokens of the units that they have seen.

    A unit is a word with the white space before it.  Neither tokenizer has tokens
    that reach from a word into the white space behind it, so a text's tokens are
    those of its units in turn, and every distinct unit is tokenized once."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model = json.loads(first)
        letters = _byte_letters()
        entries = {bytes(letters[c] for c in text): i for text, i in model["model"]["vocab"].items()
                   if i not in {token["id"] for token in model["added_tokens"]}}
        made = [model["model"]["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)]
                for pair in model["model"]["merges"]]
        if made != sorted(made) or not model["pre_tokenizer"].get("use_regex") or model["normalizer"]:
            raise ValueError("the first tokenizer must be byte-level, with ids in the order of its merges")
        self.first = Encoding("first", pat_str=SPLIT, mergeable_ranks=entries, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
            raise ValueError("the second tokenizer has pieces that reach from a word into white space")
        self.a_bytes = np.zeros(1 + max(entries.values()), np.int64)
        self.a_bytes[list(entries.values())] = [len(text) for text in entries]
        self.b_bytes = np.array([1 if self.second.is_byte(i) else len(piece.replace(_MARK, " ").encode())
                                 for i, piece in enumerate(pieces)])
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}  # row of each unit, by its hash
        self.rows = np.zeros((0, 4), np.int64)  # where its ids of each side begin, and how many
        self.a_ids, self.b_ids = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _encode(self, units: list[bytes]) -> None:
        """Add the tokens of new units.  A unit with the second vocabulary's
        own mark for white space has none, since its bytes don't come back."""
        found = [unit.decode("utf-8", "replace") for unit in units]
        whole = [k for k, text in enumerate(found) if _MARK not in text]
        solid = [k for k in whole if not found[k][-1].isspace()]
        groups = [solid[at : at + TOGETHER] for at in range(0, len(solid), TOGETHER)]
        groups += [[k] for k in whole if found[k][-1].isspace()]
        order = np.array([k for group in groups for k in group], np.int64)
        texts = ["".join([found[k] for k in group]) for group in groups]
        a = [i for text in texts for i in self.first.encode_ordinary(text)]
        # The second one adds the first space itself.
        b = [i for text in texts for i in (self.second.encode(text[1:]) if len(text) > 1 else [self.second.piece_to_id(_MARK)])]
        rows = np.zeros((len(units), 4), np.int64)
        ends = np.cumsum([len(units[k]) for k in order.tolist()])
        for side, ids, held, sizes in ((0, a, self.a_ids, self.a_bytes), (2, b, self.b_ids, self.b_bytes)):
            token_ends = np.cumsum(sizes[np.array(ids, np.int64)])
            last = np.searchsorted(token_ends, ends) + 1
            if len(order) and not (len(ids) == last[-1] and (token_ends[last - 1] == ends).all()):
                raise ValueError("a tokenizer did not give the text's bytes back")
            begin = np.concatenate([[0], last[:-1]])[: len(order)]
            rows[order, side], rows[order, side + 1] = begin + len(held), last - begin
        self.a_ids = np.concatenate([self.a_ids, np.array(a, np.int32)])
        self.b_ids = np.concatenate([self.b_ids, np.array(b, np.int32)])
        self.rows = np.concatenate([self.rows, rows])

    def units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row of ``rows`` for each unit ``data[start:end]``."""
        if len(self.known) > KNOWN_UNITS:
            self.clear()
        place, distinct = pd.factorize(_hashes(data, starts, ends))
        first = np.empty(len(distinct), np.int64)
        first[place[::-1]] = np.arange(len(place))[::-1]
        rows = np.array([self.known.get(value, -1) for value in distinct.tolist()])
        new = np.flatnonzero(rows < 0)
        if len(new):
            text = data.tobytes()
            rows[new] = len(self.rows) + np.arange(len(new))
            self._encode([text[lo:hi] for lo, hi in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.known.update(zip(distinct[new].tolist(), rows[new].tolist()))
        return rows[place]


_FACTOR = 0x9E3779B97F4A7C15
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int = 1 << 18) -> np.ndarray:
    """64-bit hashes of adjoining stretches of ``data``: polynomials over their bytes."""
    size = max(window, int((ends - starts).max(initial=0)))
    powers = np.cumprod(np.full(size, _FACTOR, np.uint64))
    inverses = np.cumprod(np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64))
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        low = int(starts[at])
        stop = int(np.searchsorted(ends, low + size, "right"))
        here = starts[at:stop] - low
        sums = np.add.reduceat(_LETTER[data[low : int(ends[stop - 1])]] * powers[: int(ends[stop - 1]) - low], here)
        out[at:stop] = mix(sums * inverses[here] + (ends[at:stop] - starts[at:stop]).astype(np.uint64))
        at = stop
    return out


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1``, ... for each of ``count`` places, all in turn."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(int(count.sum()))


def overlaps(a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as places in ``a_start`` and ``b_start``.

    Both hold the first byte of every token, in order, over texts that lie end to
    end, so one number names a document and a place in it.  Both sides cover the
    same bytes."""
    a = pd.DataFrame({"start": a_start, "a": np.arange(len(a_start))})
    b = pd.DataFrame({"start": b_start, "b": np.arange(len(b_start))})
    over_a, over_b = pd.merge_asof(a, b, on="start"), pd.merge_asof(b, a, on="start")
    also = over_b["start"].to_numpy() != a_start[over_b["a"].to_numpy()]  # tokens that start together are in both
    return (np.concatenate([over_a["a"].to_numpy(), over_b["a"].to_numpy()[also]]),
            np.concatenate([over_a["b"].to_numpy(), over_b["b"].to_numpy()[also]]))


_WRITTEN = pa.array([f"{i}{sign}" for i in range(1 << 16) for sign in ",|;"])


def _group_texts(a_ids, b_ids, a_group, b_group, n_groups) -> tuple[np.ndarray, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;``, and where each group's text ends."""
    a_count, b_count = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    b_before, a_through = np.cumsum(b_count) - b_count, np.cumsum(a_count)
    place = np.concatenate([np.arange(len(a_ids)) + b_before[a_group], np.arange(len(b_ids)) + a_through[b_group]])
    signed = np.empty(len(place), np.int32)
    signed[place] = 3 * np.concatenate([a_ids, b_ids])
    last = np.cumsum(a_count + b_count)
    signed[last - b_count - 1] += 1
    signed[last - 1] += 2
    _, ends, text = _WRITTEN.take(pa.array(signed)).buffers()
    return np.frombuffer(text, np.uint8), np.frombuffer(ends, np.int32)[last]


def align(texts: pa.Array, tokens: TokenPair) -> dict:
    """Token counts, groups and links of ``texts``, each with a space before it.

    ``links`` has the place in ``pairs`` of each link, text by text."""
    data, bounds = text_bytes(texts)
    filled = np.flatnonzero(np.diff(bounds))
    data = np.insert(data, bounds[filled], 32)
    sizes = np.diff(bounds)[filled] + 1
    begin = np.cumsum(sizes) - sizes
    before, after = np.concatenate([[32], data[:-1]]).astype(np.uint8), np.concatenate([data[1:], [32]]).astype(np.uint8)
    cut = (data == 32) & (before != 32) & (_SOLID[before] | _SOLID[after])
    cut[begin] = True
    starts = np.flatnonzero(cut)
    ends = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
    out = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_links")} | {"groups_sha256": [""] * len(texts)}
    if not len(starts):
        return out | {"links": np.zeros(0, np.int64), "pairs": np.zeros(0, np.int64), "counts": np.zeros(0, np.int64)}
    found = tokens.units(data, starts, ends)
    row = tokens.rows[found]
    text = np.searchsorted(begin, starts, "right") - 1
    broken = np.zeros(len(filled), bool)
    broken[text[(row[:, 1] == 0) | (row[:, 3] == 0)]] = True
    row, text = row[~broken[text]], text[~broken[text]]
    a_ids = tokens.a_ids[_spread(row[:, 0], row[:, 1])]
    b_ids = tokens.b_ids[_spread(row[:, 2], row[:, 3])]
    a_text, b_text = np.repeat(text, row[:, 1]), np.repeat(text, row[:, 3])
    a_end, b_end = np.cumsum(tokens.a_bytes[a_ids]), np.cumsum(tokens.b_bytes[b_ids])
    a, b = overlaps(a_end - tokens.a_bytes[a_ids], b_end - tokens.b_bytes[b_ids])
    closed = a_end[a] == b_end[b]
    last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    last[0][a[closed]] = last[1][b[closed]] = 1
    a, b = np.flatnonzero(last[0]), np.flatnonzero(last[1])  # both ends rise together
    a_group, b_group = (np.cumsum(side) - side for side in last)
    written, group_ends = _group_texts(a_ids, b_ids, a_group, b_group, len(a))
    counts = [np.bincount(of, minlength=len(filled)) for of in (a_text, b_text, a_text[a])]
    for name, count in zip(("n_a", "n_b", "n_links"), counts):
        out[name][filled] = count
    stop = np.cumsum(counts[2])
    for at, first, last in zip(filled.tolist(), (stop - counts[2]).tolist(), stop.tolist()):
        if last > first:
            low = int(group_ends[first - 1]) if first else 0
            out["groups_sha256"][at] = hashlib.sha256(written[low : int(group_ends[last - 1]) - 1]).hexdigest()
    links, pairs = pd.factorize(a_ids[a].astype(np.int64) << 32 | b_ids[b])
    number = np.bincount(links, minlength=len(pairs))
    order = np.argsort(-number, kind="stable")  # frequent pairs get small numbers, which pack well
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return out | {"links": rank[links], "pairs": pairs[order], "counts": number[order]}


def _packed(links: np.ndarray) -> bytes:
    planes = links.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: pa.Buffer, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, "zstd"), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


_HELD: dict[tuple[str, bytes], TokenPair] = {}  # the worker's tokenizers, kept from task to task


def _blocks(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    if files.value not in _HELD:
        _HELD.clear()
        _HELD[files.value] = TokenPair(*files.value)
    tokens, block = _HELD[files.value], 0
    for batch in batches:
        for rows in text_slices(batch, "text", BLOCK_BYTES):
            found = align(rows.column("text"), tokens)
            found |= {"links": _packed(found["links"]), "part": rows.column("part")[0].as_py(), "block": block,
                      "doc_id": rows.column("doc_id").to_pylist()}
            block += 1
            yield pa.RecordBatch.from_pylist([found], pa.schema([
                ("part", pa.int32()), ("block", pa.int64()),
                *[(name, pa.list_(pa.int64())) for name in ("doc_id", "n_a", "n_b", "n_links")],
                ("groups_sha256", pa.list_(pa.string())), ("links", pa.binary()),
                ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            held = {name: batch.column(name)[row].values for name in ("doc_id", "n_a", "n_b", "n_links", "groups_sha256")}
            n_links = held["n_links"].to_numpy()
            stop = np.cumsum(n_links)
            links = _unpacked(batch.column("links")[row].as_buffer(), int(stop[-1]))
            totals = batch.column("totals")[row].values
            total, best = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
            if totals is not None and len(links):
                of = {name: np.zeros(len(totals), np.int64) for name in ("total", "best")}
                place = totals.field("place").to_numpy()
                for name, values in of.items():
                    values[place] = totals.field(name).to_numpy()
                total, best = of["total"][links], of["best"][links]
            sums = [np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], stop])]) for values in (best, total)]
            yield pa.record_batch([
                held["doc_id"], held["n_a"], held["n_b"], held["n_links"], held["n_links"], pa.array(sums[0]), pa.array(sums[1]),
                held["groups_sha256"],
            ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_blocks(docs: DataFrame, path: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align every text of ``docs(doc_id, text, ...)``; writes the blocks to a new
    table at ``path`` and returns it."""
    spark = docs.sparkSession
    first, second = tokenizer_files(first, second)
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().alias("part"))
    rows.mapInArrow(partial(_blocks, files=files), _BLOCK).write.parquet(path)
    return spark.read.schema(_BLOCK).parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How often each pair of vocabulary entries is linked: ``a``, ``b``,
    ``total``, and ``best``, whether no other ``a`` has more links with this ``b``."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.counts").alias("total"))
    pairs = pairs.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    most = pairs.groupBy(F.col("b").alias("_b")).agg(F.max("total").alias("most"))  # one row for each entry at most
    joined = pairs.join(F.broadcast(most), F.col("b") == F.col("_b"))
    return joined.select("pair", F.shiftright("pair", 32).alias("a"), "b", "total", (F.col("total") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id``, tokens of each side
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links of a pair that is
    the most frequent one of its second entry, ties included), ``count_sum`` (corpus-wide
    counts of the links' pairs, added up) and ``groups_sha256`` (of the groups' ids,
    written ``a1,a2|b1;a3|b2,b3``).

    ``first`` is the path of a byte-level tokenizer, which reads the text with a
    space before it, ``second`` that of a piece model, which adds the space itself.
    Special tokens written in a text are plain text.  A null or empty text, and one
    whose bytes a tokenizer doesn't give back, has no tokens: zeros and an empty
    string.  Repeated rows are texts of their own, and ``doc_id`` may be null."""
    spark = docs.sparkSession
    work = Workspace.for_job(spark, "llm/token_alignment")
    blocks = aligned_blocks(docs, work.path("blocks"), first, second)
    counts = work.write(pair_counts(blocks).select("pair", "total", F.col("best").cast("long").alias("best")), "pairs")
    used = blocks.select("part", "block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
    totals = used.groupBy("part", "block").agg(  # as many as the block has distinct pairs
        F.collect_list(F.struct("place", "total", "best")).alias("totals"))
    rows = blocks.drop("pairs", "counts").join(totals, ["part", "block"], "left")
    return rows.mapInArrow(_documents, _RESULT)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Both tokenizers' tokens of every text of ``documents``, aligned."""
    return token_alignment(spark.read.parquet(table_path(folder, "documents")))
