"""Benchmark passages against a plain version that tries every place, on small and on repetitive texts."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from teranga.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_result(documents, benchmark):
    """Hit words and items of each text, by comparing every place with every window."""
    holders = {}
    for item_id, text in benchmark:
        item = words(text)
        size = min(13, len(item))
        for at in range(len(item) - size + 1 if item else 0):
            holders.setdefault(tuple(item[at : at + size]), set()).add(str(item_id))
    out = {}
    for doc_id, text in documents:
        own, hit, items = words(text), set(), set()
        for size in {len(window) for window in holders}:
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in holders:
                    hit |= set(range(at, at + size))
                    items |= holders[tuple(own[at : at + size])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        out[doc_id] = (len(own), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(own))
    return out


def made_texts():
    """Texts and items over few words, so that windows repeat within and between items."""
    draw = random.Random(5)
    items = [(n, " ".join(draw.choices("abc", [8, 1, 1], k=draw.randint(1, 60)))) for n in range(12)]
    template = " ".join(f"t{n}" for n in range(30))
    items += [(100 + n, f"{template} own{n} {template}") for n in range(5)] + [(200, None), (201, "..."), (202, "É x"), (100, "q " * 20)]
    texts = [None, "", "!?", "a", "a " * 400, template.upper(), "é X", "É x", f"x {template} own3, {template}"]
    texts += [" ".join(draw.choices(["a", "b", "c", "z", items[draw.randrange(12)][1]], [9, 1, 1, 1, 1], k=80)) for _ in range(40)]
    return [*enumerate(texts), (900, "a " * 400)], items


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 60])
def test_documents_and_items_equal_trying_every_place(spark, tmp_path, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    documents, items = made_texts()
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {row[0]: tuple(row[1:]) for row in queries.benchmark_passages(spark, str(tmp_path)).collect()}
    want = plain_result(documents, items)
    assert got.keys() == want.keys()
    for doc_id in want:
        n_words, n_hit, n_items, digest, contaminated = want[doc_id]
        assert got[doc_id] == (n_words, n_hit, n_items, digest, contaminated), doc_id


def test_passages_are_verbatim_and_as_long_as_can_be(spark):
    documents, items = made_texts()
    rows = decontamination.find_passages(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).select("text", F.inline("matches.passages")).collect()
    by_id = {}
    for item_id, text in items:
        by_id.setdefault(str(item_id), []).append(words(text))
    assert rows
    for row in rows:
        own = words(row.text)
        part = own[row.start : row.start + row.length]

        def fits(item):
            end = row.item_start + row.length
            longer = row.item_start > 0 and row.start > 0 and item[row.item_start - 1] == own[row.start - 1]
            longer |= end < len(item) and row.start + row.length < len(own) and item[end] == own[row.start + row.length]
            return item[row.item_start : end] == part and not longer

        assert any(fits(item) for item in by_id[row.item_id])


def test_memory_follows_the_text_and_not_all_pairs_of_places():
    item, text = pa.array(["same " * 500]), pa.array(["same " * 80_000])
    block = decontamination.BenchmarkBlock.of(["1"], item, 13)
    tracemalloc.start()
    found = decontamination._matches(text, block, 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert found.field("items").to_pylist() == [["1"]]
    assert np.sum([m["length"] for m in found.field("passages")[0].as_py()]) >= 80_000
