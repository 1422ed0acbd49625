"""Rules that reject texts of poor quality, cheapest rejections first.

All measures are column expressions. A text is kept if no rule rejects it, so the
order of the rules changes the work and not the result. It is chosen on a sample:
each rule's time per row and share of rejected rows are measured there, and the
rules with the most rejections for their time come first in a chain that stops
at the first rejection.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, functions as F

from .expressions import SPACE_CLASS, bind, sampled, words
from .storage import stored

#: Characters that stand for markup and decoration rather than prose.
SYMBOLS = "#*$%&|<>"
#: Rows that the rules are timed on.
SAMPLE_ROWS = 2_000
#: How often each of them is judged to time a rule.
REPEATS = 20


def length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("long")


def repeated_words(words_: Column, width: int = 3) -> Column:
    """How many words lie in runs of ``width`` words that occur twice or more in the text."""

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            places,
            start,
            lambda done, i: F.struct((done.n + i + width - F.greatest(i, done.end)).alias("n"), (i + width).alias("end")),
            lambda done: done.n,
        )

    def places(ordered: Column) -> Column:
        again = F.filter(
            ordered, lambda run, j: (F.get(ordered, j - 1).hash == run.hash) | (F.get(ordered, j + 1).hash == run.hash)
        )
        return F.sort_array(F.transform(again, lambda run: run.i))

    def runs(own: Column) -> Column:
        firsts = F.slice(own, 1, F.greatest(F.size(own) - (width - 1), F.lit(0)))
        return F.transform(firsts, lambda _, i: F.xxhash64(*[F.get(own, i + k) for k in range(width)]))

    def among(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            covered(bind(ordered, places))
        )

    return bind(bind(words_, runs), among).cast("long")


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the counts that the rules are made of; all are 0 for a NULL text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that repeat an earlier line; and
    ``n_repeat_words``, the words in three-word runs found twice or more. Columns
    with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(SPACE_CLASS.replace("[", "[^")))
    of_words = bind(
        words(whole), lambda own: F.struct(F.size(own).cast("long").alias("n"), repeated_words(own).alias("repeated"))
    )
    counted = documents.withColumns(
        {
            "word_chars": length_without(whole, "\x20\x09\x0a\x0b\x0c\x0d"),
            "n_symbols": F.length(whole) - length_without(whole, SYMBOLS),
            "n_dup_lines": bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
            "_of_words": of_words,
        }
    )
    return counted.withColumns({"n_words": F.col("_of_words.n"), "n_repeat_words": F.col("_of_words.repeated")}).drop("_of_words")


def prose_rules(text: str = "text") -> dict[str, Column]:
    """Rejecting conditions over the columns of ``measures`` and the text itself."""
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.size(F.split(text, "\n")),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        # Scripts without capitals equal their upper case too.
        "shouting": (F.upper(text) == F.col(text)) & (F.lower(text) != F.col(text)),
        # These two read the text again, so the cascade saves most where it gets by without them.
        "letter_runs": F.col(text).rlike(r"(\p{L})\1{29}"),
        "few_kinds": 20 * F.size(F.array_distinct(words(F.col(text)))) < F.col("n_words"),
        "few_letters": 10 * F.length(F.regexp_replace(text, r"\P{L}+", "")) < 6 * F.col("word_chars"),
    }


def order_rules(documents: DataFrame, rules: dict[str, Column], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, those with the most rejections per second first.

    ``documents`` has ``doc_id`` and all columns that the rules need. About ``rows`` rows are timed,
    each ``REPEATS`` times over, so that a rule's own time outweighs that of starting a job.
    """
    sample = stored(sampled(documents, rows, F.col("doc_id")))
    again = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
    worth = {}
    for name, rejects in {"": F.lit(False), **rules}.items():
        started = time.perf_counter()
        rejected = again.agg(F.count_if(rejects)).first()[0]
        worth[name] = (rejected, time.perf_counter() - started)
    # The first entry rejects nothing; its time is that of starting a job and reading the rows.
    idle = worth.pop("")[1]
    return sorted(rules, key=lambda name: (-worth[name][0] / max(worth[name][1] - idle, 1e-3), name))


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """True if no rule rejects; a rule is only worked out for rows that all earlier ones let pass."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(False)).otherwise(verdict)
    return verdict
