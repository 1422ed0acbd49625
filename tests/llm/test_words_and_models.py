"""Word hashing, language models and the id coder against plain Python."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from teranga.llm import id_coder, language_id, words
from teranga.llm.language_model import LogBilinearModel

# Made-up texts with odd cases: NULL, empty, blank, capitals, a very long word, non-ASCII letters, control characters.
TEXTS = ["The cat  sat", None, "", " \t\n", "THE\x0bCat", "x" * 5000, "é ü\x00a É", "one two", "one", "two"]


def test_equal_words_and_only_those_hash_alike():
    hashes, rows = words.hashed_words(pa.array(TEXTS))
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in TEXTS]
    plain = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in lower]
    assert np.diff(rows).tolist() == [len(own) for own in plain]
    flat = [word for own in plain for word in own]
    assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist())))


def test_slices_keep_all_rows():
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], names=["text"])
    parts = [row for part in words.slices(batch, size=10) for row in part.column(0).to_pylist()]
    assert parts == TEXTS


def _code_length(text: bytes, training: list[bytes], order: int) -> float:
    """Code length by counting contexts for each byte anew; the training texts hold every byte of the text."""
    total = 0.0
    for at in range(len(text)):
        for m in range(min(order, at), -1, -1):
            context = text[at - m : at]
            after = [t[i + m] for t in training for i in range(len(t) - m) if t[i : i + m] == context]
            if not after:
                continue
            if text[at] in after:
                total += math.log((len(after) + len(set(after))) / after.count(text[at]))
                break
            total += math.log((len(after) + len(set(after))) / len(set(after)))
    return total


def test_code_lengths_match_counting():
    training = {"x": [b"abracadabra", b"abc"], "y": [b"cabbage dcr", b"bad"]}
    models = language_id.train(training, order=3)
    texts = [b"abra", b"", b"cab", b"dabba"]
    offsets = np.cumsum([0, *map(len, texts)])
    got = models.code_lengths(np.frombuffer(b"".join(texts), np.uint8), offsets)
    for row, text in enumerate(texts):
        seen = {name: _code_length(text, own, 3) for name, own in training.items()}
        assert got[row].tolist() == pytest.approx([seen["x"], seen["y"]], rel=1e-5)


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (100, 3), (id_coder.BLOCK, 5), (3 * id_coder.BLOCK + 7, 40_000)])
def test_coded_ids_come_back(n, kinds):
    ids = np.random.default_rng(n).integers(0, kinds, n)
    assert id_coder.decode(id_coder.encode(ids)).tolist() == ids.tolist()


def test_damaged_block_is_noticed():
    coded = bytearray(id_coder.encode(np.arange(1000) % 37))
    coded[-40] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode(bytes(coded))


def test_network_probabilities_sum_to_one_and_learn_order():
    symbols = np.tile(np.arange(5, dtype=np.int32), 2000)
    before = np.stack([np.roll(symbols, 1), np.roll(symbols, 2)])
    model = LogBilinearModel(np.full(5, 2000.0))
    for _ in range(3):
        model.train(symbols, before, 0.1)
    every = np.arange(5, dtype=np.int32)
    after_zero = model.log_probabilities(every, np.array([[0] * 5, [4] * 5]), np.full(25, np.nan, np.float32))
    assert np.exp(after_zero).sum() == pytest.approx(1, abs=1e-4)
    assert after_zero.argmax() == 1 and np.exp(after_zero[1]) > 0.8
