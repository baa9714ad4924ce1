"""Compression of token ids: context mixing and range coding.

A block of ids is cut into lanes of equal length, which advance together, one id a step. Three
models predict each lane's next id: how often each id has occurred (order 0), what last followed
the lane's previous id (order 1), and what last followed its previous two ids (order 2). Each
model's part of the coding range follows from how often predictions with the same record came
true. The models are shared by the lanes of a block and start afresh with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STEPS = 512         # ids in a lane, at most
PAIR_BITS = 18      # log2 of the number of id pairs that order 2 remembers
RUN_BITS = 3
LONG_RUN = (1 << RUN_BITS) - 1  # predictions that came true more often in a row count as this often
REFRESH = 32        # steps between updates of the shares, once a block is under way
MOST_ODDS = 1 << 12

_U64 = np.uint64
_TOP, _BOTTOM, _WORD = _U64(1 << 48), _U64(1 << 32), _U64(16)


def _either(chosen: np.ndarray, one: np.ndarray | np.uint64, other: np.ndarray) -> np.ndarray:
    """numpy.where for whole numbers, which is slow where the choice is hard to foresee."""
    return other + (one - other) * chosen


class _Followers:
    """The id that last followed each context, and how often in a row it did."""

    def __init__(self, contexts: int):
        self.seen = np.zeros(contexts, np.int32)    # the id, then RUN_BITS for the run

    def recall(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = at.astype(np.intp)
        seen = self.seen.take(at, mode="clip")
        self.at, self.run = at, seen & LONG_RUN
        return seen >> RUN_BITS, self.run

    def learn(self, ids: np.ndarray, came_true: np.ndarray) -> None:
        self.seen[self.at] = ids << RUN_BITS | np.minimum(self.run * came_true + 1, LONG_RUN)


class _Mixture:
    """Divides each lane's range among its possible next ids.

    A range begins with a span for every id (order 0), then come one for the id that order 1
    predicts and one for that of order 2.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.singles, self.pairs = _Followers(vocabulary), _Followers(1 << PAIR_BITS)
        self.last = self.before_last = np.zeros(lanes, np.int32)
        # By the records of both predictions: how often order 0, 1 and 2 were needed.
        self.needed = np.ones((3, 2 * (LONG_RUN + 1) ** 2), np.int64)
        self.recent_ids, self.recent_needs = [self.last[:0]], [self.last[:0]]
        self.step = 0
        self._share_out()

    def _share_out(self) -> None:
        vocabulary = len(self.counts)
        self.counts += np.bincount(np.concatenate(self.recent_ids), minlength=vocabulary)
        self.needed += np.bincount(np.concatenate(self.recent_needs), minlength=self.needed.size).reshape(3, -1)
        self.recent_ids, self.recent_needs = [], []
        sizes = 1 + self.counts * (3 * vocabulary) // max(1, int(self.counts.sum()))
        self.sizes, self.starts = sizes.astype(_U64), (np.cumsum(sizes) - sizes).astype(_U64)
        self.owners = np.repeat(np.arange(vocabulary, dtype=np.int32), sizes)
        usual, single, pair = self.needed
        self.single_sizes = np.minimum(len(self.owners) * single // usual, len(self.owners) * MOST_ODDS).astype(_U64)
        self.pair_sizes = np.minimum(len(self.owners) * pair // usual, len(self.owners) * MOST_ODDS).astype(_U64)

    def totals(self) -> np.ndarray:
        """Predict the lanes' next ids; returns the sizes of their ranges."""
        self.single, single_run = self.singles.recall(self.last)
        hashed = self.before_last.view(np.uint32) * np.uint32(0x9E3779B1) + self.last.view(np.uint32) * np.uint32(0x85EBCA6B)
        pair_at = (hashed >> np.uint32(9)) & np.uint32((1 << PAIR_BITS) - 1)
        self.pair, pair_run = self.pairs.recall(pair_at)
        self.record = (pair_run * (LONG_RUN + 1) + single_run) * 2 + (self.single == self.pair)
        record = self.record.astype(np.intp)
        self.single_size = self.single_sizes.take(record, mode="clip")
        self.pair_start = self.single_size + len(self.owners)
        self.pair_size = self.pair_sizes.take(record, mode="clip")
        return self.pair_start + self.pair_size

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the span that codes each lane's id."""
        by_pair = (ids == self.pair) & (self.pair_size > 0)
        by_single = (ids == self.single) & (self.single_size > 0)
        at = ids.astype(np.intp)
        start = _either(by_single, _U64(len(self.owners)), self.starts.take(at, mode="clip"))
        size = _either(by_single, self.single_size, self.sizes.take(at, mode="clip"))
        return _either(by_pair, self.pair_start, start), _either(by_pair, self.pair_size, size)

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        """The ids whose spans hold the given places of the lanes' ranges."""
        usual = self.owners.take(places.view(np.int64), mode="clip")
        return _either(places >= self.pair_start, self.pair, _either(places >= _U64(len(self.owners)), self.single, usual))

    def learn(self, ids: np.ndarray) -> None:
        pair_true, single_true = ids == self.pair, ids == self.single
        order = np.maximum(pair_true * np.int32(2), single_true)
        self.recent_needs.append(order * self.needed.shape[1] + self.record)
        self.pairs.learn(ids, pair_true)
        self.singles.learn(ids, single_true)
        self.recent_ids.append(ids)
        self.before_last, self.last = self.last, ids
        self.step += 1
        if self.step % REFRESH == 0 or self.step in (1, 2, 4, 8, 16):
            self._share_out()


class _Ranges:
    """The coding range of each lane, as in a carry-less range coder with 16-bit words."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, _U64)
        self.width = np.full(lanes, (1 << 64) - 1, _U64)

    def narrow(self, unit: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        self.low += unit * start
        self.width = unit * size

    def settled(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lanes whose highest word is settled, with that word, until none is left."""
        at, low, width = None, self.low, self.width
        while True:
            same = (low ^ (low + width)) < _TOP
            shift = np.flatnonzero(same | (width < _BOTTOM))
            if not len(shift):
                return
            at = shift if at is None else at.take(shift)
            low, width, same = (x.take(shift, mode="clip") for x in (low, width, same))
            word = low >> _U64(48)
            # A narrow range across a border of words is cut off at the border.
            if not same.all():
                width = np.where(same, width, (~low + _U64(1)) & (_BOTTOM - _U64(1)))
            width <<= _WORD
            low <<= _WORD
            self.low[at], self.width[at] = low, width
            yield at, word


def _shape(n: int) -> tuple[int, int]:
    lanes = -(-n // STEPS)
    return lanes, -(-n // lanes)


def encode(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to the block's vocabulary, which is its largest id plus one."""
    if not len(ids):
        return b""
    lanes, steps = _shape(len(ids))
    vocabulary = int(ids.max()) + 1
    table = np.zeros(lanes * steps, np.int32)
    table[:len(ids)] = ids
    columns = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model, ranges, at, words = _Mixture(vocabulary, lanes), _Ranges(lanes), [], []

    def keep(settled):
        for lane, word in settled:
            at.append(lane.astype(np.min_scalar_type(lanes)))  # 16 bits are sorted fastest
            words.append(word.astype("<u2"))

    for column in columns:
        unit = ranges.width // model.totals()
        ranges.narrow(unit, *model.spans(column))
        keep(ranges.settled())
        model.learn(column)
    everyone = np.arange(lanes)
    keep((everyone, ranges.low >> _U64(shift) & _U64(0xFFFF)) for shift in (48, 32, 16, 0))
    lane = np.concatenate(at)
    in_lanes = np.concatenate(words)[np.argsort(lane, kind="stable")]
    lengths = np.bincount(lane, minlength=lanes).astype("<u4")
    return np.array([vocabulary], "<u4").tobytes() + lengths.tobytes() + in_lanes.tobytes()


def decode(data: bytes, n: int) -> np.ndarray:
    """The n ids that encode() was given."""
    if not n:
        return np.zeros(0, np.int32)
    lanes, steps = _shape(n)
    vocabulary, lengths = int(np.frombuffer(data, "<u4", 1)[0]), np.frombuffer(data, "<u4", lanes, 4).astype(np.int64)
    words = np.frombuffer(data, "<u2", offset=4 + 4 * lanes).astype(_U64)
    following = np.cumsum(lengths) - lengths
    model, ranges, code = _Mixture(vocabulary, lanes), _Ranges(lanes), np.zeros(lanes, _U64)

    def read(lane):
        code[lane] = code[lane] << _WORD | words.take(following[lane])
        following[lane] += 1

    for _ in range(4):
        read(slice(None))
    columns = np.empty((steps, lanes), np.int32)
    for column in columns:
        unit = ranges.width // model.totals()
        column[:] = model.ids_at((code - ranges.low) // unit)
        ranges.narrow(unit, *model.spans(column))
        for lane, _ in ranges.settled():
            read(lane)
        model.learn(column)
    return columns.T.reshape(-1)[:n]
