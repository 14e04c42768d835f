"""Compressing blocks of token ids with an adaptive range coder.

A block's ids are coded by predictions of three orders, mixed into one
distribution: the id that last followed the previous two ids (order 2), the id
that last followed the previous one (order 1), and the frequencies of single ids
so far (order 0).  How much weight a prediction gets is learned from how often
predictions of the same age have held in this block.

The block is cut into lanes that are coded side by side, one id of each lane at
a time, with one model learning from all of them.  This turns the coder's steps
into numpy operations on whole lanes.  All arithmetic is on integers, so any
machine decodes what another one has coded.  Blocks share nothing: each starts
with an empty model and can be read on its own, and carries a CRC-32 of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
LANES = 8192
LEAST_STEPS = 64  # a small block gets fewer lanes, of at least so many ids
_HEADER = "<4sIIII"  # magic, ids, lanes, vocabulary, CRC-32 of the ids

_SINGLES = 1 << 20  # what the order-0 frequencies add up to, about
_PAIRS = 1 << 18  # hashed contexts of order 2
_AGES = 16
_TOP, _BOTTOM, _WORD = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)


class _Model:
    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.last = np.zeros(lanes, np.int64)
        self.before_last = np.zeros(lanes, np.int64)
        # By context: the id that followed it last, plus 1, times 16, plus how often in a row.
        self.followed = np.zeros(vocabulary, np.int32), np.zeros(_PAIRS, np.int32)
        self.held = np.ones((2, _AGES), np.int64)
        self.failed = np.full((2, _AGES), 4, np.int64)
        self.counts = np.zeros(vocabulary, np.int64)
        self.seen: list[np.ndarray] = []
        self.step, self.refresh = 0, 1
        self._count()

    def _count(self) -> None:
        """Bring the order-0 frequencies up to date."""
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.vocabulary)
            self.seen = []
        share = self.counts * max(_SINGLES - self.vocabulary, self.vocabulary) // max(1, int(self.counts.sum()))
        self.start = np.concatenate([[0], np.cumsum(share + 1)])
        self.width, self.at = share + 1, None

    def predict(self) -> None:
        """Set each lane's guesses and the widths of their intervals."""
        contexts = self.last, (self.last * 0x9E3B + self.before_last * 0x5BD1E995 >> 7) & (_PAIRS - 1)
        self.contexts = contexts
        found = [table[at] for table, at in zip(self.followed, contexts)]
        self.one, self.two = [(f >> 4) - 1 for f in found]
        self.ages = [f & (_AGES - 1) for f in found]
        odds = np.minimum((self.held << 16) // self.failed, 1 << 21)
        self.single = int(self.start[-1])
        self.width_one = (self.single * odds[0] >> 16)[self.ages[0]] * ((self.one >= 0) & (self.one != self.two))
        self.width_two = ((self.single + self.width_one) * odds[1][self.ages[1]] >> 16) * (self.two >= 0)
        self.total = self.single + self.width_one + self.width_two

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each lane's id lies in the lane's distribution, and its width."""
        start = self.start[ids] + self.width_one + self.width_two
        width = self.width[ids]
        self.right = ids == self.one, ids == self.two
        one, two = (np.flatnonzero(right & (guess > 0)) for right, guess in zip(self.right, (self.width_one, self.width_two)))
        start[one], width[one] = self.width_two[one], self.width_one[one]
        start[two], width[two] = 0, self.width_two[two]
        return start, width

    def id_at(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``value``."""
        if self.at is None:
            self.at = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.width)
        single = value - self.width_one - self.width_two
        ids = self.at[np.maximum(single, 0)].astype(np.int64)
        return np.where(value < self.width_two, self.two, np.where(single < 0, self.one, ids))

    def learn(self, ids: np.ndarray) -> None:
        for order, guess in enumerate((self.one, self.two)):
            right, context, age = self.right[order], self.contexts[order], self.ages[order]
            if self.step % 4 == 0 or self.step < 16:
                tries = np.bincount(age[guess >= 0], minlength=_AGES)
                held = np.bincount(age[right], minlength=_AGES)
                self.held[order] += held
                self.failed[order] += tries - held
            self.followed[order][context] = (ids + 1 << 4) + np.minimum(age + 1, _AGES - 1) * right
        self.before_last, self.last = self.last, ids
        self.seen.append(ids)
        self.step += 1
        if self.step == self.refresh:
            self._count()
            self.refresh += min(self.step, 32)


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, width: np.ndarray, total: np.ndarray):
    unit = span // total.astype(np.uint64)
    return low + unit * start.astype(np.uint64), unit * width.astype(np.uint64)


def _settled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose first 16 bits are out; ``span`` is cut where it is too
    narrow to go on across such a border."""
    same = (low ^ (low + span)) < _TOP
    narrow = ~same & (span < _BOTTOM)
    if narrow.any():
        span[narrow] = (~low[narrow] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
    return np.flatnonzero(same | narrow)


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block of ``ids``, each from 0 to below ``vocabulary``."""
    ids = np.ascontiguousarray(ids, np.uint32)
    lanes = max(1, min(LANES, len(ids) // LEAST_STEPS))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.uint32)
    table[: len(ids)] = ids
    model = _Model(lanes, vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    lane_log, word_log = [], []
    for now in np.ascontiguousarray(table.reshape(lanes, steps).T):
        now = now.astype(np.int64)
        model.predict()
        low, span = _narrow(low, span, *model.interval(now), model.total)
        model.learn(now)
        while len(out := _settled(low, span)):
            lane_log.append(out.astype(np.uint16))
            word_log.append((low[out] >> np.uint64(48)).astype("<u2"))
            low[out] <<= _WORD
            span[out] <<= _WORD
    for _ in range(4):
        lane_log.append(np.arange(lanes, dtype=np.uint16))
        word_log.append((low >> np.uint64(48)).astype("<u2"))
        low <<= _WORD
    lane = np.concatenate(lane_log)
    words = np.concatenate(word_log)[np.argsort(lane, kind="stable")]
    header = struct.pack(_HEADER, MAGIC, len(ids), lanes, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()))
    return header + np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + words.tobytes()


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if the block is damaged."""
    magic, count, lanes, vocabulary, checksum = struct.unpack_from(_HEADER, block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    lengths = np.frombuffer(block, "<u4", lanes, struct.calcsize(_HEADER)).astype(np.int64)
    words = np.frombuffer(block, "<u2", -1, struct.calcsize(_HEADER) + 4 * lanes).astype(np.uint64)
    words = np.concatenate([words, np.zeros(4, np.uint64)])
    at = np.cumsum(lengths) - lengths
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << _WORD | words[np.minimum(at, len(words) - 1)]
        at += 1
    steps = -(-count // lanes)
    out = np.empty((steps, lanes), np.uint32)
    model = _Model(lanes, vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    for step in range(steps):
        model.predict()
        unit = span // model.total.astype(np.uint64)
        now = model.id_at(np.minimum((code - low) // unit, model.total.astype(np.uint64) - np.uint64(1)).astype(np.int64))
        low, span = _narrow(low, span, *model.interval(now), model.total)
        model.learn(now)
        out[step] = now
        while len(due := _settled(low, span)):
            code[due] = code[due] << _WORD | words[np.minimum(at[due], len(words) - 1)]
            at[due] += 1
            low[due] <<= _WORD
            span[due] <<= _WORD
    ids = out.T.ravel()[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("token ids do not match their checksum")
    return ids
