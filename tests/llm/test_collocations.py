"""Collocations compared with counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from teranga.llm import collocations, queries
from teranga.llm.words import cut_long_texts


def by_hand(rows: list[tuple], longest: int, least: int, first: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        own = counts.setdefault(lang, Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                covered |= {p[i : i + k] for i in range(len(p) - k + 1) if own[p[i : i + k]] == a}
        listed = []
        for p, a in phrases.items():
            if p in covered:
                continue
            n = totals[lang]
            score, _, l, r = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), l, r, n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(listed)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def mined(frame, **how) -> list[tuple]:
    return sorted(tuple(r) for r in collocations.collocations(frame, **how).collect())


def test_same_as_counting_every_phrase(spark):
    draw = random.Random(5)
    words = ["the", "The", "big", "Été", "cat", "cat", "x", "日本", "a-b"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "\x0b"]) for _ in range(draw.randrange(60)))
    rows = [(text(), draw.choice(["en", "fr", None, "und", ""])) for _ in range(120)] + [(None, "en"), ("", "fr"), (" .,", None)]
    rows += [("one day we will see the cat again", "en")] * 30
    frame = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("clash")).repartition(5)
    want = by_hand(rows, 5, 12, 40)
    assert len(want) > 40
    assert mined(frame, least=12, first=40) == want
    assert mined(frame, longest=3, least=300, first=10_000) == by_hand(rows, 3, 300, 10_000)


def test_windows_are_added_up_within_a_task(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_WINDOWS", 20)
    rows = [("a b c d a b c", "en"), ("a b, d c b a", None)] * 30
    frame = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    assert mined(frame, least=30) == by_hand(rows, 5, 30, 2000) != []


def test_tables_without_phrases(spark):
    assert mined(spark.createDataFrame([], "text string, lang string")) == []
    assert mined(spark.createDataFrame([(None, None), ("one", "en")], "text string, lang string"), least=1) == []


def test_query_over_documents(spark, odd_dir):
    got = sorted(tuple(r) for r in queries.document_collocations(spark, odd_dir).collect())
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()]
    assert got == by_hand(rows, 5, 100, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 98_765_432_109, 9_876_543_210_987, 98_765_432_111, 123_456_789_012
    frame = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert frame.select(collocations.cut_score()).first()[0] == 1000 * a * n // (l * r)


def test_long_texts_are_cut_at_breaks():
    texts = ["", "aa.bb,cc" * 20, None, "é" * 50, "x.y", ""]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(list(range(6)))], names=["text", "row"])
    cut = cut_long_texts(batch, b".,", size=16)
    joined = {}
    for text, row in zip(cut.column(0).to_pylist(), cut.column(1).to_pylist()):
        joined[row] = joined.get(row, "") + text
    assert joined == {k: t or "" for k, t in enumerate(texts)}
    assert max(len(t) for t, row in zip(cut.column(0).to_pylist(), cut.column(1).to_pylist()) if row == 1) <= 32
