"""Scoring texts with a log-bilinear neural language model.

Tokens are the words of a text and one end. The network predicts a symbol from
the two before it: the most frequent words have symbols of their own, all other
words share one for each last letter, within which a word has its smoothed
relative frequency. Its score for a symbol is the dot product of the predicted
vector and the symbol's own, plus a bias.

Word counts come from all training texts. The network is trained by
noise-contrastive estimation in numpy: briefly on a bounded sample on the
driver, so that all tasks begin alike, then on every training text where it
lies; the tasks' parameters are averaged, weighted by tokens. Batched matrix
products normalise the scores over all symbols, once for each pair of symbols
that a task meets.

Only a fixed number of words is sent to the tasks. The others meet their counts
in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .expressions import sampled
from .storage import stored
from .words import SPACES, hash_spans, slices, text_bytes, word_spans

#: The hash that stands for the end of a text.
END = np.uint64(1)
#: Words with a symbol of their own.
OWN_SYMBOLS = 1_000
#: Symbols shared by the other words, by their last byte.
SHARED_SYMBOLS = 32
#: Words whose counts every task gets.
FREQUENT_WORDS = 200_000
#: Tokens that the driver trains on before the tasks do.
SAMPLE_TOKENS = 200_000
DIMENSIONS = 24
_NOISE = 128
_BATCH = 1024
_SLICE = 8_000_000
_LN10 = np.log(10.0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, a group from 0 to 31 for each, and the first token of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets, SPACES)
    hashes = np.insert(hash_spans(data, starts, ends), rows[1:], END)
    last = (data[ends - 1] if len(ends) else np.zeros(0, np.uint8)) % SHARED_SYMBOLS
    return hashes, np.insert(last, rows[1:], 0), rows + np.arange(len(rows))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(token, letter, n)`` over all rows of ``text``; each text has one end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=_SLICE):
                hashes, last, _ = tokens(part.column(0))
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(last[first].astype(np.int32)), pa.array(n)],
                    names=["token", "letter", "n"],
                )

    counted = texts.select("text").mapInArrow(count, "token long, letter int, n long")
    return counted.groupBy("token").agg(F.min("letter").alias("letter"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the frequent words, by ascending hash, and how words map to symbols."""

    words: np.ndarray
    counts: np.ndarray
    symbol: np.ndarray
    total: int
    distinct: int
    shared_mass: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """``counts`` is read four times; only sums and at most ``FREQUENT_WORDS`` rows come to the driver."""
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = counts.where(F.col("n") >= _least_count(counts, FREQUENT_WORDS)).toArrow().sort_by([("n", "descending"), ("token", "ascending")])
        words = top.column("token").to_numpy().view(np.uint64)
        n, letter = top.column("n").to_numpy(), top.column("letter").to_numpy()
        own = np.arange(len(words)) < OWN_SYMBOLS
        symbol = np.where(own, np.arange(len(words)) + SHARED_SYMBOLS, letter).astype(np.int32)
        # An unseen word counts as half a token of each shared symbol's group.
        mass, group_counts = np.full(SHARED_SYMBOLS, 0.5), np.zeros(SHARED_SYMBOLS)
        for row in counts.groupBy("letter").agg(F.sum("n"), F.count("*")).collect():
            mass[row[0]] += row[1] + 0.5 * row[2]
            group_counts[row[0]] = row[1]
        np.subtract.at(mass, letter[own], n[own] + 0.5)
        np.subtract.at(group_counts, letter[own], n[own])
        order = np.argsort(words)
        return cls(
            words[order], n[order], symbol[order], total, distinct, mass, np.concatenate([group_counts, n[own]]) + 0.5
        )

    def look_up(self, hashes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0: not a frequent word) and symbol of each token."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), last.astype(np.int32)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.counts[at], 0), np.where(known, self.symbol[at], last).astype(np.int32)


def _least_count(counts: DataFrame, words: int) -> int:
    """The smallest count that no more than ``words`` words reach."""
    # Few counts are different: n of them need a text of about n * n / 2 words.
    alike = counts.groupBy("n").agg(F.count("*").alias("words"))
    reached = F.sum("words").over(Window.orderBy(F.desc("n")))
    return alike.select("n", reached.alias("reached")).where(F.col("reached") <= words).agg(F.coalesce(F.min("n"), F.lit((1 << 63) - 1))).first()[0]


class LogBilinearModel:
    """Vectors of context and target symbols, one weight vector for each context place, and biases."""

    def __init__(self, symbol_counts: np.ndarray, dimensions: int = DIMENSIONS):
        draw = np.random.default_rng(1)
        n = len(symbol_counts)
        self.noise = np.log(symbol_counts / symbol_counts.sum()).astype(np.float32)
        self.context = draw.normal(0, 0.1, (2, n, dimensions)).astype(np.float32)
        self.target = draw.normal(0, 0.1, (n, dimensions)).astype(np.float32)
        self.bias = self.noise.copy()
        self.squares = [np.full_like(p, 1e-3) for p in self.parameters()]

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.target, self.bias]

    def train(self, symbols: np.ndarray, before: np.ndarray, rate: float) -> None:
        """One pass of noise-contrastive estimation over targets and the two symbols before each.

        Each batch shares its noise symbols, so that scores and gradients are matrix products.
        """
        draw = np.random.default_rng(len(symbols))
        cumulative = np.cumsum(np.exp(self.noise.astype(np.float64)))
        for at in range(0, len(symbols), _BATCH):
            word, (one, two) = symbols[at : at + _BATCH], before[:, at : at + _BATCH]
            noise = np.minimum(np.searchsorted(cumulative, draw.random(_NOISE) * cumulative[-1]), len(self.bias) - 1)
            predicted = self.context[0, one] + self.context[1, two]
            shift = np.float32(np.log(_NOISE))
            true = np.einsum("ij,ij->i", predicted, self.target[word]) + self.bias[word] - self.noise[word] - shift
            false = predicted @ self.target[noise].T + (self.bias[noise] - self.noise[noise] - shift)
            pull = 1 / (1 + np.exp(np.clip(true, -30, 30)))
            push = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
            towards = pull[:, None] * self.target[word] + push @ self.target[noise]
            n = len(self.bias)
            target = _row_sums(n, word, pull[:, None] * predicted)
            bias = np.bincount(word, pull, n).astype(np.float32)
            np.add.at(target, noise, push.T @ predicted)
            np.add.at(bias, noise, push.sum(axis=0))
            context = np.stack([_row_sums(n, one, towards), _row_sums(n, two, towards)])
            # Steps shrink with the gradients seen so far (Adagrad).
            for parameter, squares, gradient in zip(self.parameters(), self.squares, (context, target, bias)):
                squares += gradient**2
                parameter += rate * gradient / np.sqrt(squares)

    def log_probabilities(self, symbols: np.ndarray, before: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Natural log of the normalised probability of each symbol.

        ``totals`` keeps the log of the sum over all symbols for each pair of
        symbols before; what is not there yet (NaN) is filled in.
        """
        n = len(self.bias)
        pair = before[0].astype(np.int64) * n + before[1]
        missing = np.unique(pair[np.isnan(totals[pair])])
        for at in range(0, len(missing), 2048):
            part = missing[at : at + 2048]
            scores = (self.context[0, part // n] + self.context[1, part % n]) @ self.target.T + self.bias
            most = scores.max(axis=1)
            totals[part] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
        out = np.empty(len(symbols), np.float32)
        for at in range(0, len(symbols), 100_000):
            part = slice(at, at + 100_000)
            predicted = self.context[0, before[0, part]] + self.context[1, before[1, part]]
            out[part] = np.einsum("ij,ij->i", predicted, self.target[symbols[part]]) + self.bias[symbols[part]]
        return out - totals[pair]


def _row_sums(n: int, place: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the rows that belong to each of ``n`` places."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    order = np.argsort(place, kind="stable")
    places, firsts = np.unique(place[order], return_index=True)
    out[places] = np.add.reduceat(rows[order], firsts, axis=0)
    return out


def _before(symbols: np.ndarray, firsts: np.ndarray, end: int) -> np.ndarray:
    """The two symbols before each token; ends stand before a text."""
    out = np.full((2, len(symbols)), end, np.int32)
    out[0, 1:], out[1, 2:] = symbols[:-1], symbols[:-2]
    out[:, firsts[:-1]] = end
    second = firsts[:-1] + 1
    out[1, second[second < firsts[1:]]] = end
    return out


def train(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinearModel:
    """A model trained on every row of ``text``."""
    model = LogBilinearModel(vocabulary.symbol_counts)
    end = int(vocabulary.look_up(np.array([END]), np.zeros(1, np.uint8))[1][0])
    sample, seen = [], 0
    # As many texts as hold about that many tokens, if they are of mean length.
    key, share = F.col("doc_id" if "doc_id" in texts.columns else "text"), SAMPLE_TOKENS / max(vocabulary.total, 1)
    n_texts = texts.count()
    for row in sampled(texts, int(n_texts * share) + 10, key, n_texts).where("text is not null").select("text").toLocalIterator():
        sample.append(row[0])
        seen += len(row[0]) // 8 + 1
        if seen > SAMPLE_TOKENS:
            break
    hashes, last, firsts = tokens(pa.array(sample, pa.string()))
    symbols = vocabulary.look_up(hashes, last)[1]
    for rate in (0.1, 0.1, 0.1):
        model.train(symbols, _before(symbols, firsts, end), rate)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            for part in slices(batch, size=_SLICE):
                hashes, last, firsts = tokens(part.column(0))
                symbols = vocabulary.look_up(hashes, last)[1]
                model.train(symbols, _before(symbols, firsts, end), 0.05)
                seen += len(symbols)
        values = np.concatenate([p.ravel() for p in model.parameters()]).astype(np.float64)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values * seen), pa.array(np.full(len(values), seen))],
                names=["place", "value", "weight"],
            )

    refined = texts.select("text").mapInArrow(refine, "place int, value double, weight long")
    mean = refined.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow()
    values = np.zeros(sum(p.size for p in model.parameters()), np.float32)
    values[mean.column("place").to_numpy()] = mean.column("value").to_numpy()
    if mean.num_rows:
        at = 0
        for parameter in model.parameters():
            parameter[...] = values[at : at + parameter.size].reshape(parameter.shape)
            at += parameter.size
    return model


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``documents`` has ``doc_id`` and ``text``, ``training`` has ``text``; other
    columns are ignored. Scores are log10 probabilities of a whole text with its
    end: ``base_score`` from smoothed word counts alone, ``score`` from the model.
    A NULL or empty text is an end alone. ``n_known`` counts tokens that occur in
    training. Repeated rows each get their result. Without any training text
    every word is unseen.
    """
    counts = stored(count_tokens(training))
    vocabulary = Vocabulary.of(counts)
    model = train(training, vocabulary)
    end = int(vocabulary.look_up(np.array([END]), np.zeros(1, np.uint8))[1][0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.full(len(model.bias) ** 2, np.nan, np.float32)
        base_total = np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))
        for batch in batches:
            for part in slices(batch, size=_SLICE):
                hashes, last, firsts = tokens(part.column(2))
                n, symbols = vocabulary.look_up(hashes, last)
                known = n > 0
                weight = np.where(known, np.log10(n + 0.5), 0.0)
                neural = model.log_probabilities(symbols, _before(symbols, firsts, end), totals) / _LN10
                shared = symbols < SHARED_SYMBOLS
                neural = neural + np.where(shared, weight - np.log10(vocabulary.shared_mass)[np.minimum(symbols, SHARED_SYMBOLS - 1)], 0)
                size = np.diff(firsts)
                text = np.repeat(np.arange(part.num_rows), size)
                # A row for each text, under a key that is no word's; then one for each of its rare words.
                yield _rows(
                    part,
                    np.arange(part.num_rows),
                    token=hashes[firsts[:-1]] ^ part.column(1).to_numpy().view(np.uint64),
                    times=np.zeros(part.num_rows, np.int64),
                    n_tokens=size,
                    n_known=np.add.reduceat(known, firsts[:-1], dtype=np.int64),
                    base=np.add.reduceat(weight, firsts[:-1]) - size * base_total,
                    score=np.add.reduceat(neural, firsts[:-1], dtype=np.float64),
                )
                rare = np.flatnonzero(~known)
                rare = rare[np.lexsort((hashes[rare], text[rare]))]
                new = np.ones(len(rare), bool)
                new[1:] = (np.diff(text[rare]) != 0) | (hashes[rare][1:] != hashes[rare][:-1])
                first = np.flatnonzero(new)
                yield _rows(part, text[rare[first]], token=hashes[rare[first]], times=np.diff(np.append(first, len(rare))))

    schema = "doc_id long, text_key long, token long, times long, n_tokens long, n_known long, base double, score double"
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    scored = keyed.mapInArrow(score, schema).join(counts.select("token", "n"), "token", "left")
    found = F.coalesce("n", F.lit(0))
    rare = F.when(F.col("times") > 0, F.col("times") * F.log10(found + 0.5)).otherwise(0.0)
    rows = F.sum(F.when(F.col("times") == 0, 1))
    # Equal rows add up to a multiple of one row's sums.
    summed = scored.groupBy("doc_id", "text_key").agg(
        rows.cast("int").alias("rows"),
        (F.sum("n_tokens") / rows).cast("long").alias("n_tokens"),
        ((F.sum("n_known") + F.sum(F.when(found > 0, F.col("times")).otherwise(0))) / rows).cast("long").alias("n_known"),
        ((F.sum("base") + F.sum(rare)) / rows).alias("base_score"),
        ((F.sum("score") + F.sum(rare)) / rows).alias("score"),
    )
    return summed.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _rows(part: pa.RecordBatch, rows: np.ndarray, token: np.ndarray, times: np.ndarray, **sums: np.ndarray) -> pa.RecordBatch:
    keys = [part.column(k).take(pa.array(rows)) for k in (0, 1)]
    columns = [pa.array(token.view(np.int64)), pa.array(times.astype(np.int64))]
    for name, kind in (("n_tokens", np.int64), ("n_known", np.int64), ("base", np.float64), ("score", np.float64)):
        columns.append(pa.array(sums.get(name, np.zeros(len(rows))).astype(kind)))
    return pa.RecordBatch.from_arrays([*keys, *columns], names=["doc_id", "text_key", "token", "times", "n_tokens", "n_known", "base", "score"])
