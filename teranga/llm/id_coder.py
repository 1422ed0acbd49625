"""Compression of token ids by mixed predictions and a range coder.

Ids are cut into blocks. Every block starts with empty order-1 and order-2
memories: the id that last followed the one or two ids before. How often such
guesses came true, by how often they did in a row, gives their weights; what is
left goes to order 0. Its start is the share of each id in the whole run of blocks;
within a block, groups of ids gain or lose by how often they occur there. The
mixture drives a range coder with 48-bit bounds. All blocks of a run are coded side
by side with numpy, one id of each at a time.

A run is laid out as: the numbers of ids, table entries and blocks; the table that
order 0 starts from (ids and frequencies) and for each block its checksum and length;
then the coded blocks. Each checksum covers the table and the block's ids. All
numbers are little-endian.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Ids of a block.
BLOCK = 1024
#: Most blocks coded side by side.
LANES = 2048
_MEMORY = 2048
_FRAME = np.uint64(1 << 30)
_FRAME_BITS = np.uint64(30)
#: Order 0 starts from shares in units of 2 to this negative power.
_ORDER_0 = 20
#: Groups of ids that order 0 adapts, and the weight each starts with, in ids.
_GROUPS = 16
_START = 32
#: Ids after which the groups' shares are worked out again.
_PAUSE = 32
_TOP = np.uint64(48)
_LEAST = np.uint64(1 << 32)
_WORD = np.uint64(16)
_LOW_BITS = np.uint64((1 << 32) - 1)
_U = np.uint64


class _Model:
    """Predictions of the next id in every lane."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.one = np.zeros((lanes * _MEMORY,), np.int32)
        self.two = np.zeros((lanes * _MEMORY,), np.int32)
        self.trust = np.full((2, lanes * 16), 1 << 15, np.int32)
        self.before = np.zeros(lanes, np.int64)
        self.at_one = self.lane * _MEMORY
        self.at_two = self.lane * _MEMORY
        self.counts = np.full(lanes * _GROUPS, _START)
        self.seen: list[np.ndarray] = []
        self.adapt()

    def adapt(self) -> None:
        """Give each group of ids its share of order 0: the bounds of all groups, in units of 1 / 65536."""
        for places in self.seen:
            self.counts[places] += 1
        self.seen = []
        sums = np.cumsum(self.counts.reshape(-1, _GROUPS), axis=1)
        bounds = np.zeros((len(sums), _GROUPS + 1), np.uint64)
        bounds[:, 1:] = (sums << 16) // sums[:, -1:]
        self.bounds, self.flat = bounds, bounds.reshape(-1)

    def predict(self, n: int) -> tuple[np.ndarray, ...]:
        """Guesses of order 2 and 1 for the first ``n`` lanes, and their shares of the frame."""
        self.entry_one, self.entry_two = self.one[self.at_one[:n]], self.two[self.at_two[:n]]
        self.guess_one, self.guess_two = self.entry_one >> 2, self.entry_two >> 2
        self.state = self.lane[:n] * 16 + (self.entry_two & 3) * 4 + (self.entry_one & 3)
        two = self.trust[0, self.state].astype(np.uint64) * _U(14336)
        one = (self.trust[1, self.state].astype(np.uint64) * (_FRAME - two - _U(1 << 27))) >> _WORD
        one[self.guess_one == self.guess_two] = 0
        return two, one

    def learn(self, ids: np.ndarray, group: np.ndarray) -> None:
        n = len(ids)
        self.seen.append(self.lane[:n] * _GROUPS + group)
        if len(self.seen) == _PAUSE:
            self.adapt()
        hit_two, hit_one = self.guess_two == ids, self.guess_one == ids
        trust = self.trust[0, self.state]
        self.trust[0, self.state] = trust + ((np.where(hit_two, 65472, 64) - trust) >> 4)
        trust = self.trust[1, self.state]
        step = (np.where(hit_one, 65472, 64) - trust) >> 4
        self.trust[1, self.state] = trust + np.where(hit_two, 0, step)
        self.one[self.at_one[:n]] = np.where(hit_one, np.minimum(self.entry_one | 3, self.entry_one + 1), ids << 2)
        self.two[self.at_two[:n]] = np.where(hit_two, np.minimum(self.entry_two | 3, self.entry_two + 1), ids << 2)
        ids = ids.astype(np.int64)
        self.at_one = self.lane[:n] * _MEMORY + (ids & (_MEMORY - 1))
        self.at_two = self.lane[:n] * _MEMORY + ((ids * 40503 + self.before[:n] * 30011) >> 3 & (_MEMORY - 1))
        self.before = ids


@dataclass
class _Shares:
    """What order 0 starts from: the ids that occur, the bounds of their shares, and groups of them with equal shares, about."""

    kinds: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        self.group = ((self.bounds[:-1] * _U(_GROUPS)) >> _U(_ORDER_0)).astype(np.int64)
        starts = self.bounds[np.searchsorted(self.group, np.arange(_GROUPS + 1))]
        first, size = starts[self.group], np.diff(starts)[self.group]
        # Where each id begins and ends in its group, in units of 2 ** -_ORDER_0.
        self.left = ((self.bounds[:-1] - first) << _U(_ORDER_0)) // size
        self.right = ((self.bounds[1:] - first) << _U(_ORDER_0)) // size
        self.order = (self.group.astype(np.uint64) << _U(_ORDER_0)) + self.left

    @classmethod
    def of(cls, ids: np.ndarray) -> _Shares:
        kinds, counts = np.unique(ids, return_counts=True)
        parts = 1 + counts * ((1 << _ORDER_0) - len(kinds)) // max(1, len(ids))
        if len(parts):
            parts[np.argmax(parts)] += (1 << _ORDER_0) - parts.sum()
        return cls(kinds.astype(np.int32), np.concatenate([[0], np.cumsum(parts)]).astype(np.uint64))

    def table(self) -> bytes:
        return self.kinds.astype("<u4").tobytes() + np.diff(self.bounds).astype("<u4").tobytes()


def _split(model: _Model, two: np.ndarray, one: np.ndarray, place: np.ndarray, group: np.ndarray, shares: _Shares, which: tuple) -> tuple:
    """Start and width in the frame of what each lane codes."""
    rest = _FRAME - two - one
    at = model.lane[: len(place)] * (_GROUPS + 1) + group
    low = (model.flat[at] * rest) >> _WORD
    size = ((model.flat[at + 1] * rest) >> _WORD) - low
    start = (shares.left[place] * size) >> _U(_ORDER_0)
    width = ((shares.right[place] * size) >> _U(_ORDER_0)) - start
    hit_two, hit_one = which
    start = np.where(hit_two, _U(0), np.where(hit_one, two, two + one + low + start))
    return start, np.where(hit_two, two, np.where(hit_one, one, width))


def encode(ids: np.ndarray) -> bytes:
    """Code ids (0 to 2**29) as one run."""
    ids = ids.astype(np.int32)
    shares = _Shares.of(ids)
    table = shares.table()
    blocks = -(-len(ids) // BLOCK)
    coded = []
    for first in range(0, blocks, LANES):
        coded += _encode_lanes(ids[first * BLOCK : (first + LANES) * BLOCK], shares)
    sums = _checksums(ids, blocks, table)
    head = np.array([len(ids), len(shares.kinds), blocks], "<u8").tobytes()
    lengths = np.array([len(c) for c in coded], "<u4").tobytes()
    return b"".join([head, table, sums.tobytes(), lengths, *[c.astype("<u2").tobytes() for c in coded]])


def _checksums(ids: np.ndarray, blocks: int, table: bytes) -> np.ndarray:
    plain, start = ids.astype("<u4"), zlib.crc32(table)
    return np.array([zlib.crc32(plain[k * BLOCK : (k + 1) * BLOCK].tobytes(), start) for k in range(blocks)], "<u4")


def _encode_lanes(ids: np.ndarray, shares: _Shares) -> list[np.ndarray]:
    lanes = -(-len(ids) // BLOCK)
    spare = lanes * BLOCK - len(ids)
    # Row t holds the t-th id of every lane; only the last lane can be shorter.
    ids = np.ascontiguousarray(np.pad(ids, (0, spare)).reshape(lanes, BLOCK).T)
    places = np.minimum(np.searchsorted(shares.kinds, ids), len(shares.kinds) - 1)
    model, low, size = _Model(lanes), np.zeros(lanes, np.uint64), np.full(lanes, 1 << 48, np.uint64)
    out, at = np.zeros((lanes, 2 * BLOCK + 8), np.uint16), np.zeros(lanes, np.int64)
    for t in range(BLOCK):
        n = lanes if t < BLOCK - spare else lanes - 1
        if n == 0:
            break
        now = ids[t, :n]
        place = places[t, :n]
        group = shares.group[place]
        two, one = model.predict(n)
        which = (model.guess_two == now, model.guess_one == now)
        start, width = _split(model, two, one, place, group, shares, which)
        model.learn(now, group)
        unit = size[:n] >> _FRAME_BITS
        low[:n] += unit * start
        size[:n] = unit * width
        over = np.flatnonzero(low[:n] >> _TOP)
        if len(over):
            low[over] &= _U((1 << 48) - 1)
            back = at[over] - 1
            while len(over):
                out[over, back] += 1
                more = out[over, back] == 0
                over, back = over[more], back[more] - 1
        while len(small := np.flatnonzero(size[:n] < _LEAST)):
            out[small, at[small]] = low[small] >> _U(32)
            low[small] = (low[small] & _LOW_BITS) << _WORD
            size[small] <<= _WORD
            at[small] += 1
    for shift in (32, 16, 0):
        out[np.arange(lanes), at] = (low >> _U(shift)) & _U(0xFFFF)
        at += 1
    return [out[k, : at[k]].copy() for k in range(lanes)]


def decode(run: bytes) -> np.ndarray:
    """The ids of a run; raises ``ValueError`` if a block's checksum is wrong."""
    total, n_kinds, blocks = np.frombuffer(run, "<u8", 3).astype(int).tolist()
    at, tables = 24, []
    for n in (n_kinds, n_kinds, blocks, blocks):
        tables.append(np.frombuffer(run, "<u4", n, at))
        at += 4 * n
    kinds, parts, sums, lengths = tables
    words = np.frombuffer(run, "<u2", int(lengths.sum()), at)
    shares = _Shares(kinds.astype(np.int32), np.concatenate([[0], np.cumsum(parts.astype(np.uint64))]).astype(np.uint64))
    starts = np.concatenate([[0], np.cumsum(lengths.astype(np.int64))])
    ids = [np.zeros(0, np.int32)]
    for first in range(0, blocks, LANES):
        last = min(blocks, first + LANES)
        ids.append(_decode_lanes(words, starts[first:last], min(total, last * BLOCK) - first * BLOCK, shares))
    ids = np.concatenate(ids)
    wrong = np.flatnonzero(_checksums(ids, blocks, run[24 : 24 + 8 * n_kinds]) != sums)
    if len(wrong):
        raise ValueError(f"block {wrong[0]} is damaged")
    return ids


def _decode_lanes(words: np.ndarray, at: np.ndarray, total: int, shares: _Shares) -> np.ndarray:
    lanes = len(at)
    spare = lanes * BLOCK - total
    words = np.append(words, np.zeros(4, np.uint16)).astype(np.uint64)
    code = (words[at] << _U(32)) | (words[at + 1] << _WORD) | words[at + 2]
    at = at + 3
    model, size = _Model(lanes), np.full(lanes, 1 << 48, np.uint64)
    out = np.zeros((BLOCK, lanes), np.int32)
    for t in range(BLOCK):
        n = lanes if t < BLOCK - spare else lanes - 1
        if n == 0:
            break
        two, one = model.predict(n)
        unit = size[:n] >> _FRAME_BITS
        value = np.minimum(code[:n] // unit, _FRAME - _U(1))
        hit_two, hit_one = value < two, (value >= two) & (value < two + one)
        place, group = _find(model, two, one, value, shares)
        now = np.where(hit_two, model.guess_two, np.where(hit_one, model.guess_one, shares.kinds[place])).astype(np.int32)
        start, width = _split(model, two, one, place, group, shares, (hit_two, hit_one))
        guessed = np.flatnonzero(hit_two | hit_one)
        group[guessed] = shares.group[np.minimum(np.searchsorted(shares.kinds, now[guessed]), len(shares.kinds) - 1)]
        model.learn(now, group)
        out[t, :n] = now
        code[:n] -= unit * start
        size[:n] = unit * width
        while len(small := np.flatnonzero(size[:n] < _LEAST)):
            code[small] = (code[small] << _WORD) | words[np.minimum(at[small], len(words) - 1)]
            size[small] <<= _WORD
            at[small] += 1
    return out.T.reshape(-1)[:total]


def _find(model: _Model, two: np.ndarray, one: np.ndarray, value: np.ndarray, shares: _Shares) -> tuple[np.ndarray, np.ndarray]:
    """Place in the table, and group, of the id whose share of order 0 holds each value of the frame."""
    rest = _FRAME - two - one
    beyond = value - np.minimum(value, two + one)
    # The last bound at or below a value: bounds are rounded down when they are laid out.
    weight = (((beyond + _U(1)) << _WORD) - _U(1)) // rest
    group = np.minimum((model.bounds[: len(value), 1:] <= weight[:, None]).sum(axis=1), _GROUPS - 1)
    at = model.lane[: len(value)] * (_GROUPS + 1) + group
    low = (model.flat[at] * rest) >> _WORD
    size = ((model.flat[at + 1] * rest) >> _WORD) - low
    share = (((beyond - np.minimum(beyond, low) + _U(1)) << _U(_ORDER_0)) - _U(1)) // np.maximum(size, _U(1))
    share = np.minimum(share, _U((1 << _ORDER_0) - 1))
    place = np.searchsorted(shares.order, (group.astype(np.uint64) << _U(_ORDER_0)) + share, "right") - 1
    return np.maximum(place, 0), group
