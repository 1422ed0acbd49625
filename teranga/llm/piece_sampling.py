"""Sampled segmentations into SentencePiece pieces, and their lossless decoding.

All ways to cut a text into pieces form a lattice. A forward pass adds up the
probability of all ways to reach each place; then pieces are drawn backwards from
the end, each in proportion to the ways that lead through it. This draws whole
segmentations exactly by their probability. The random numbers come from a hash
of the row's key, so a row is always cut alike.

Pieces never cross the start of a run of spaces, so the lattice falls apart there.
Each distinct stretch of text is filtered once per batch and drawn from as often
as it occurs. Any byte can also be a piece of its own, which makes every text
representable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

from .words import hash_spans, mix, slices, text_bytes

#: Log-probability of a single byte that stands for itself.
BYTE_SCORE = -25.0
_SPACE = "▁"
#: Bytes of text cut at once; a task needs about a hundred times as much memory.
_SLICE = 250_000


class Pieces:
    """The pieces of a SentencePiece model as bytes, in a tree of their prefixes."""

    def __init__(self, model_file: str, flatness: float = 1.0):
        """``flatness`` from 0 (all pieces alike) up: how much more likely the frequent pieces are.

        A pair-merging model scores its pieces by rank. Ranks are read as frequencies
        by Zipf's law, so a piece of rank r has a weight of r ** -flatness.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.bytes_of: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        children: list[dict[int, int]] = [{}]
        ends, score = {}, {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                content = piece.replace(_SPACE, " ").encode()
                self.bytes_of.append(content)
                node = 0
                for byte in content:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                ends[node] = i
                score[node] = -flatness * np.log(1 + min(-model.get_score(i), model.vocab_size()))
        edges = [(node * 256 + byte, child) for node, own in enumerate(children) for byte, child in own.items()]
        self.edges = np.array(edges, np.int64).T
        self.nodes = len(children)
        self.piece = np.full(self.nodes, -1, np.int32)
        self.score = np.zeros(self.nodes)
        self.piece[list(ends)] = list(ends.values())
        self.score[list(score)] = list(score.values())

    def tree(self) -> np.ndarray:
        """The child for each node and byte; 0 for none."""
        table = np.zeros(self.nodes * 256, np.uint16 if self.nodes <= 1 << 16 else np.int32)
        table[self.edges[0]] = self.edges[1]
        return table


def _lattice(data: np.ndarray, offsets: np.ndarray, pieces: Pieces, tree: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pieces in some stretches of text, grouped by the place where they end.

    Places are numbered by their distance from the start of their stretch. Returned
    are the number of each place, the first piece of each number, and for each piece
    its length, its id, and the share of ways of it and the pieces before it in the group.
    """
    n = len(data)
    start = np.repeat(offsets[:-1], np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    # A byte stands for itself where no piece is that byte alone.
    own = np.flatnonzero(pieces.piece[tree[data]] < 0).astype(np.int32)
    begins, lengths = [own], [np.ones(len(own), np.int32)]
    ids, scores = [pieces.byte_ids[data[own]]], [np.full(len(own), BYTE_SCORE)]
    at, node, depth = np.arange(n, dtype=np.int32), np.zeros(n, tree.dtype), 0
    while len(at):
        node = tree[node.astype(np.int64) * 256 + data[at + depth]]
        depth += 1
        whole = np.flatnonzero(pieces.piece[node] >= 0)
        begins.append(at[whole])
        lengths.append(np.full(len(whole), depth, np.int32))
        ids.append(pieces.piece[node[whole]])
        scores.append(pieces.score[node[whole]])
        on = (node > 0) & (left[at] > depth)
        at, node = at[on], node[on]
    begins, lengths, ids, scores = map(np.concatenate, (begins, lengths, ids, scores))

    distance = np.arange(n) - start
    order = np.argsort(distance, kind="stable")
    number = np.empty(n, np.int64)
    number[order] = np.arange(n)
    levels = np.searchsorted(distance[order], np.arange(distance.max() + 2 if n else 1))
    last = number[begins + lengths - 1].astype(np.int32)
    by_end = np.argsort(last, kind="stable")
    begins, lengths, ids, scores, last = (x[by_end] for x in (begins, lengths, ids, scores, last))
    first = np.searchsorted(last, np.arange(n + 1))
    # The ways to the place before a piece; a piece at the start of a stretch has one.
    before = np.where(begins > start[begins], number[np.maximum(begins - 1, 0)], n)
    ways = np.zeros(n + 1)
    share = np.empty(len(last))
    for a, b in zip(levels[:-1].tolist(), levels[1:].tolist()):
        part = slice(first[a], first[b])
        value = ways[before[part]] + scores[part]
        groups, group = first[a:b] - first[a], last[part] - a
        most = np.maximum.reduceat(value, groups)
        value = np.exp(value - most[group])
        total = np.add.reduceat(value, groups)
        ways[a:b] = most + np.log(total)
        running = np.cumsum(value)
        share[part] = (running - (running[groups] - value[groups])[group]) / total[group]
    return number, first, lengths, ids, share


def sample(texts: pa.Array, keys: np.ndarray, pieces: Pieces, tree: np.ndarray, block: int = _SLICE) -> pa.ListArray:
    """One drawn segmentation of each text; a text's key decides the draw. Stretches are cut in blocks of ``block`` bytes, about."""
    data, offsets = text_bytes(texts)
    full = np.diff(offsets) > 0
    # A space stands before every text, as the model expects.
    data = np.insert(data, offsets[:-1][full], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(full)])
    space = data == 32
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[offsets[:-1][full]] = True
    starts = np.flatnonzero(starts)
    ends = np.append(starts[1:], len(data))
    row = np.searchsorted(offsets, starts, "right") - 1
    seeds = mix(keys[row] ^ mix((starts - offsets[row]).astype(np.uint64)))
    drawn, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // block)) + 1):
        ids, n = _draw(data, starts[part], ends[part], seeds[part], pieces, tree)
        drawn.append(ids)
        counts.append(n)
    bounds = np.append(0, np.cumsum(np.concatenate(counts)))[np.searchsorted(row, np.arange(len(texts) + 1))]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(drawn)))


def _draw(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray, pieces: Pieces, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drawn pieces of some stretches, one stretch after the other, and how many each has."""
    _, first, which = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
    sizes = (ends - starts)[first]
    own = np.concatenate([[0], np.cumsum(sizes)])
    stretches = data[np.repeat(starts[first] - own[:-1], sizes) + np.arange(own[-1])]
    number, group, lengths, ids, shares = _lattice(stretches, own, pieces, tree)

    active, place, begin = np.arange(len(starts)), own[1:][which] - 1, own[:-1][which]
    drawn, step = [], 0
    while len(active):
        chance = (mix(seeds[active] + np.uint64(step)) >> np.uint64(12)).astype(np.float64) / (1 << 52)
        now = number[place]
        piece, last = group[now], group[now + 1] - 1
        on = np.flatnonzero((shares[piece] <= chance) & (piece < last))
        while len(on):
            piece[on] += 1
            on = on[(shares[piece[on]] <= chance[on]) & (piece[on] < last[on])]
        drawn.append((active, ids[piece]))
        place = place - lengths[piece]
        on = place >= begin
        active, place, begin, step = active[on], place[on], begin[on], step + 1
    counts = np.zeros(len(starts), np.int64)
    for who, _ in drawn:
        counts[who] += 1
    after = np.cumsum(counts)
    out = np.zeros(after[-1] if len(after) else 0, np.int32)
    for step, (who, piece) in enumerate(drawn):
        out[after[who] - 1 - step] = piece
    return out, counts


def _encoder(pieces: Pieces) -> Callable[[pa.Array, pa.Array], Iterator[tuple[pa.RecordBatch, pa.ListArray]]]:
    """A function that cuts a column of texts, given their keys, slice by slice."""
    held = {}

    def encode(texts: pa.Array, keys: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        if "tree" not in held:
            held["tree"] = pieces.tree()
        for part in slices(pa.RecordBatch.from_arrays([texts, keys], names=["text", "key"]), size=_SLICE):
            cut = sample(part.column(0), part.column(1).to_numpy().view(np.uint64), pieces, held["tree"])
            yield part, cut.cast(pa.list_(pa.int32()))

    return encode


def encode_sampled(text: Column, key: Column, pieces: Pieces) -> Column:
    """Ids of a sampled segmentation, reproducible by ``key`` (any type); an empty or NULL text has none."""
    cut = _encoder(pieces)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *[ids for _, ids in cut(texts, keys)]])

    # So marked, the optimizer doesn't cut a text again for each use of the column.
    return encode.asNondeterministic()(text, F.xxhash64(key))


def encode_checked(text: Column, key: Column, pieces: Pieces) -> Column:
    """A struct of ``ids``, as ``encode_sampled`` gives them, and ``lossless``: whether they decode to the text (NULL: an empty one)."""
    cut, contents = _encoder(pieces), _Contents(pieces)

    @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids, same = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.bool_())]
        for part, own in cut(texts, keys):
            ids.append(own)
            same.append(pc.equal(contents.decode(own), part.column(0).fill_null("").cast(pa.large_string())))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(same)], names=["ids", "lossless"])

    return encode.asNondeterministic()(text, F.xxhash64(key))


class _Contents:
    """The bytes of all pieces in one row."""

    def __init__(self, pieces: Pieces):
        self.bytes = np.frombuffer(b"".join(pieces.bytes_of), np.uint8)
        self.lengths = np.array([len(b) for b in pieces.bytes_of])
        self.firsts = np.cumsum(self.lengths) - self.lengths

    def decode(self, lists: pa.ListArray) -> pa.LargeStringArray:
        lists = lists.fill_null([]) if lists.null_count else lists
        bounds = lists.offsets.to_numpy()
        own = lists.values.to_numpy()[bounds[0] : bounds[-1]]
        ends = np.append(0, np.cumsum(self.lengths[own]))
        data = self.bytes[np.repeat(self.firsts[own] - ends[:-1], self.lengths[own]) + np.arange(ends[-1])]
        at = ends[bounds - bounds[0]]
        full = np.diff(at) > 0
        # The space before every text goes again.
        data = np.delete(data, at[:-1][full])
        at = at - np.append(0, np.cumsum(full))
        return pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(at), pa.py_buffer(data))


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """The text of a list of piece ids; exactly the text that was encoded, and an empty one for no ids."""
    contents = _Contents(pieces)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return contents.decode(lists).cast(pa.string())

    return decode(ids)
