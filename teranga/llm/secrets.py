"""Secrets in texts: fixed patterns, and a character model for random strings.

The patterns find what looks like a named credential, an access key or a long
hexadecimal string. The model finds more: two Markov models, one of random
strings and one of ordinary words and identifiers, each give the probability of a character after
the one before it. A string whose log-likelihood ratio speaks for chance is a
finding. Places count code points from 0, and ends are exclusive.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, functions as F

from .expressions import bind, sampled, words

_NAMED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
#: For each kind: a quick test, the pattern, and how long its inner group has to be.
PATTERNS = {
    "assign": (f"(?i){_NAMED}", rf"""(?i:{_NAMED}\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6),
    "access": (r"AKIA[A-Z0-9]{16}", r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"[0-9a-f]{24}", r"([0-9a-f]{24,})", 24),
}
#: Strings that the model judges: long runs in which letters and digits meet.
MIXED = r"[0-9][A-Za-z]|[A-Za-z][0-9]"
CANDIDATE = r"([A-Za-z0-9+/_=-]{16,})"
#: Kinds in the order in which spans with equal starts are listed.
KINDS = [*PATTERNS, "random"]
#: Log-likelihood ratio per character from which a string counts as random.
MIN_RATIO = 0.5
#: Documents whose words are samples of ordinary text.
SAMPLE_DOCUMENTS = 2_000
#: Share of characters that follow no pattern, so that a pair which the samples lack proves little.
UNFORESEEN = 0.01
#: What stands between the words and numbers of an identifier.
JOINTS = ["-", "_", "/", ""]

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def find_spans(text: Column, kind: str, test: str, pattern: str, shortest: int) -> Column:
    """Leftmost, non-overlapping matches whose inner group has ``shortest`` characters or more.

    Each match is read together with the text before it, so that lengths add up
    to places. Texts that fail the quick test are not searched.
    """
    whole = F.lit(rf"\G((?s:.*?))({pattern})")
    groups = [F.regexp_extract_all(text, whole, F.lit(k)) for k in (1, 2, 3)]
    matches = F.zip_with(
        F.zip_with(groups[0], groups[1], lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))),
        groups[2],
        lambda m, value: F.struct(m.gap.alias("gap"), m["size"].alias("size"), value.alias("value")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    spans = F.aggregate(
        matches,
        start,
        lambda done, m: F.struct(
            (done.at + m.gap + m["size"]).alias("at"),
            F.when(F.length(m.value) < shortest, done.spans)
            .otherwise(
                F.concat(
                    done.spans,
                    F.array(
                        F.struct(
                            (done.at + m.gap).alias("start"),
                            F.lit(KINDS.index(kind)).alias("kind"),
                            (done.at + m.gap + m["size"]).alias("end"),
                            m.value.alias("value"),
                        )
                    ),
                )
            )
            .alias("spans"),
        ),
        lambda done: done.spans,
    )
    return F.when(text.rlike(test), spans).otherwise(F.array().cast(_SPAN))


def learn_ratios(samples: DataFrame) -> Column:
    """Log-likelihood ratios of all character pairs, from samples ``text`` labelled by ``random``.

    One flat array; characters outside letters and digits share a place. Without
    samples all ratios are 0.
    """
    place = F.expr("transform(sequence(1, length(text) - 1), i -> substring(text, i, 2))")
    pairs = samples.where("length(text) > 1").select("random", F.explode(place).alias("pair"))
    counts = {True: {}, False: {}}
    for row in pairs.groupBy("random", "pair").count().collect():
        key = tuple(_ALPHABET.find(c) + 1 for c in row["pair"])
        counts[row["random"]][key] = counts[row["random"]].get(key, 0) + row["count"]
    n = len(_ALPHABET) + 1
    seen = {label: [sum(own.get((i, j), 0) for i in range(n)) for j in range(n)] for label, own in counts.items()}
    after = {label: [sum(own.get((i, j), 0) for j in range(n)) for i in range(n)] for label, own in counts.items()}

    def share(label: bool, i: int, j: int) -> float:
        # After a rare character, the next one is as likely as anywhere.
        anywhere = (seen[label][j] + 0.5) / (sum(seen[label]) + 0.5 * n)
        seen_here = (counts[label].get((i, j), 0) + 5 * anywhere) / (after[label][i] + 5)
        return UNFORESEEN / n + (1 - UNFORESEEN) * seen_here

    ratios = [log(share(True, i, j) / share(False, i, j)) for i in range(n) for j in range(n)]
    return F.expr(f"array({','.join(f'{r:.4f}D' for r in ratios)})")


def identifier(word: Column, place: Column) -> Column:
    """An identifier like ``-word_2019word``, whose number and joints depend on the word and its place; some are in capitals."""
    draw = lambda k, n: F.pmod(F.xxhash64(word, place, F.lit(k)), F.lit(n)).cast("int")
    joint = lambda k: F.get(F.array(*map(F.lit, JOINTS)), draw(k, len(JOINTS)))
    number = F.substring(draw(0, 10_000).cast("string"), F.lit(1), draw(1, 4) + 1)
    spelled = F.when(draw(2, 8) == 0, F.upper(word)).otherwise(word)
    return F.concat(joint(3), spelled, joint(4), number, joint(5), spelled)


def labelled_samples(documents: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Ordinary text from about ``rows`` documents, and as many digests in three spellings as random strings.

    Ordinary are all words that no fixed pattern matches, with or without digits,
    and identifiers made of their letters and short numbers: candidates hold
    digits, and many texts have too few of them to learn from.
    """
    some = sampled(documents, rows, F.col("doc_id"))
    own = some.select(F.posexplode(words(F.col("text"))).alias("place", "word"))
    for test, _, _ in PATTERNS.values():
        own = own.where(~F.col("word").rlike(test))
    letters = F.regexp_replace("word", "[^A-Za-z]", "")
    made = F.when((letters != "") & ~F.col("word").rlike("[0-9]"), identifier(letters, F.col("place")))
    ordinary = own.select(F.explode(F.array("word", made)).alias("text")).where("text is not null")
    digest = F.sha2(F.col("id").cast("string"), 256)
    spelled = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.base64(F.unhex(digest))))
    drawn = documents.sparkSession.range(rows).select(F.explode(spelled).alias("text"))
    return ordinary.withColumn("random", F.lit(False)).unionByName(drawn.withColumn("random", F.lit(True)))


def random_ratio(value: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio over the character pairs of a string."""
    n = len(_ALPHABET) + 1
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    pairs = bind(codes, lambda own: F.transform(F.slice(own, 2, F.size(own)), lambda code, i: F.get(own, i) * n + code))
    total = F.aggregate(F.transform(pairs, lambda pair: F.get(ratios, pair)), F.lit(0.0), lambda done, ratio: done + ratio)
    return total / (F.length(value) - 1)


def find_secrets(documents: DataFrame, ratios: Column, text: str = "text", into: str = "secrets") -> DataFrame:
    """The documents with a column ``into``: structs of start, kind (a place in ``KINDS``), end and value, in order.

    A string that only the model finds is listed if it doesn't overlap a pattern's
    match. A NULL or empty text has no secrets. An existing column ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    fixed = F.concat(*[find_spans(whole, kind, *how) for kind, how in PATTERNS.items()])
    candidates = find_spans(whole, "random", MIXED, CANDIDATE, 16)
    found = documents.withColumns({"_fixed": fixed, "_candidates": candidates})
    more = F.filter(
        "_candidates",
        lambda c: c.value.rlike(MIXED)
        & ~F.exists("_fixed", lambda f: (f.start < c.end) & (c.start < f.end))
        & (random_ratio(c.value, ratios) >= MIN_RATIO),
    )
    return found.withColumn(into, F.array_sort(F.concat("_fixed", more))).drop("_fixed", "_candidates")


def spelled_out(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of every span; overlapping spans share one."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, s: F.struct(
            F.greatest(done.at, s.end).alias("at"),
            F.when(s.start < done.at, done.text)
            .otherwise(F.concat(done.text, F.substring(text, done.at + 1, s.start - done.at), F.lit(mark)))
            .alias("text"),
        ),
        lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)
