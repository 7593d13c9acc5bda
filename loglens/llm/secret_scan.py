"""Secrets in texts: known forms by pattern, and other random strings by how their characters follow each other.

Two Markov models give the chance of each character after the one before it, in
random strings and in ordinary words and identifiers.  A long token is reported
if the first model explains it better by a wide margin.  Everything is built-in
SQL: patterns find tokens, and a token's score is a sum of looked-up log ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
ANY_FORM = f"{ASSIGNED}|{ACCESS_KEY}|{HEX}"
#: Kinds of spans, in the order in which those of the same start are listed.
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 8
#: Every span has one of these words or a run of characters like this; few other texts do.
ASSIGNED_WORDS = ("passwd", "password", "secret", "token", "apikey", "api_key")
LONG_RUN = "[A-Za-z0-9+/_-]{16}"
#: A token that the models judge: long enough that a word seldom is one.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}"
WORD = r"([A-Za-z0-9+/_=-]{8,})"
#: Characters of tokens lie from "+" to "z" in ASCII.
FIRST, LETTERS = ord("+"), ord("z") - ord("+") + 1
#: Log-likelihood ratio from which on a token counts as random: odds of over 20,000 to 1.
SURE = 10.0
#: Documents that show what ordinary words look like, at most about so many.
TRAINING_DOCUMENTS = 5_000
DRAWN_STRINGS = 5_000
#: The overall mix of characters weighs as much as so many observed pairs.
PRIOR_WEIGHT = 10
SPANS = "array<struct<start: long, kind: int, end: long>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, even where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def total(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0).cast("long"), lambda done, part: done + part)


def running_totals(parts: Column, block: int = 256) -> Column:
    """Totals up to and with each element, by blocks, so that long arrays take little more than linear time."""
    def within(blocks: Column) -> Column:
        return let(F.transform(blocks, total), lambda sums: F.flatten(F.transform(blocks, lambda part, b: let(
            total(F.slice(sums, 1, b)), lambda before: F.transform(part, lambda _, i: before + total(F.slice(part, 1, i + 1)))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(block))
    return let(parts, lambda held: let(F.transform(starts, lambda s: F.slice(held, s, block)), within))


def spans(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    """Where ``pattern`` matches and ``valid`` holds for the match: leftmost matches that don't overlap, in code points."""
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.zip_with(pieces, matches, lambda piece, match: F.struct(
        (F.length(piece) + F.length(match)).cast("long").alias("step"), F.length(match).alias("size"), valid(match).alias("valid"))), lambda s: s["step"].isNotNull())
    ends = let(steps, lambda held: F.zip_with(held, running_totals(F.transform(held, lambda s: s["step"])), lambda s, end: F.when(s["valid"], F.struct(
        (end - s["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))))
    return F.filter(ends, lambda span: span.isNotNull())


def known_forms(text: Column) -> Column:
    """Spans of assigned values, access keys and long hexadecimal numbers."""
    def holds(match: Column) -> Column:
        return F.lit(True)

    return F.concat(spans(text, ASSIGNED, "assign", lambda match: F.length(F.regexp_extract(match, ASSIGNED, 1)) >= LEAST_VALUE),
                    spans(text, ACCESS_KEY, "access", holds), spans(text, HEX, "hex", holds))


def may_hold_secrets(text: Column) -> Column:
    """A quick test that is true for every text with a span, so that only few texts are searched in full."""
    test, lower = text.rlike(LONG_RUN), F.lower(text)
    for word in ASSIGNED_WORDS:
        test = test | F.contains(lower, F.lit(word))
    return test


def without_known_forms(text: Column) -> Column:
    """The text with spaces in place of all known forms, so that places stay the same."""
    parts = F.zip_with(F.split(text, ANY_FORM, -1), F.regexp_extract_all(text, F.lit(ANY_FORM), F.lit(0)),
                       lambda piece, match: F.concat(piece, F.coalesce(F.repeat(F.lit(" "), F.length(match)), F.lit(""))))
    return F.when(text.rlike(ANY_FORM), F.array_join(parts, "")).otherwise(text)


def labelled_strings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Samples to train on: ``sample`` and whether it is ``random``.

    Secrets of known forms in ``docs`` are random, and so are strings drawn from
    hashes as hexadecimal, Base64 and upper-case text.  All other long words of
    ``docs`` are ordinary.
    """
    text = F.col(text_column)
    secrets = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({ASSIGNED}|{ACCESS_KEY}|{HEX})"), F.lit(1))).alias("sample"))
    secrets = secrets.select(F.regexp_replace("sample", r"""^.*[:=]\x20*["']?""", "").alias("sample")).where(F.length("sample") >= LEAST_VALUE)
    words = docs.select(F.explode(F.regexp_extract_all(without_known_forms(text), F.lit(WORD), F.lit(1))).alias("sample"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.base64(F.unhex(digest))
    drawn = docs.sparkSession.range(DRAWN_STRINGS).select(F.explode(F.array(digest, plain, F.upper(F.translate(plain, "+/=", "")))).alias("sample"))
    return secrets.union(drawn).withColumn("random", F.lit(True)).union(words.withColumn("random", F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log ratio of each pair of characters: how much likelier the second follows the first in random strings.

    ``samples`` has the columns ``sample`` and ``random``.  Only pair counts
    reach the driver, at most two for each pair of token characters.  After a
    character that samples seldom have, their overall mix of characters decides;
    without samples all ratios are 0.
    """
    pairs = samples.select("random", F.explode(F.regexp_extract_all("sample", F.lit("(?=([A-Za-z0-9+/_=-]{2}))"), F.lit(1))).alias("pair"))
    counts = np.zeros((2, LETTERS, LETTERS))
    for row in pairs.groupBy("random", "pair").count().toLocalIterator():
        counts[int(row["random"]), ord(row["pair"][0]) - FIRST, ord(row["pair"][1]) - FIRST] += row["count"]
    mix = counts.sum(axis=1, keepdims=True) + 1
    chance = counts + PRIOR_WEIGHT * mix / mix.sum(axis=2, keepdims=True)
    chance /= chance.sum(axis=2, keepdims=True)
    return np.log(chance[1] / chance[0]).ravel().tolist()


def log_ratio(token: Column, model: Sequence[float]) -> Column:
    """Log-likelihood ratio of a token of the characters in TOKEN."""
    # One text that the optimizer turns into a constant array, instead of thousands of literals.
    ratios = F.split(F.lit(",".join(f"{ratio:.5f}" for ratio in model)), ",").cast("array<double>")
    pairs = F.regexp_extract_all(token, F.lit("(?=(..))"), F.lit(1))
    return F.aggregate(pairs, F.lit(0.0), lambda score, pair: score + F.get(
        ratios, (F.ascii(pair) - FIRST) * LETTERS + F.ascii(F.substring(pair, 2, 1)) - FIRST))


def find_secrets(docs: DataFrame, model: Sequence[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every document: its id and ``spans``, each with ``start``, ``kind`` (a place in KINDS) and ``end``.

    Spans count code points, exclude their end and are sorted.  Spans of kind
    ``random`` never overlap those of known forms.  A null or empty text has no
    spans; repeated rows give repeated results, other columns are left out, and
    an empty table gives an empty result.
    """
    text = F.col(text_column)
    random = let(without_known_forms(text), lambda rest: spans(rest, TOKEN, "random", lambda token: log_ratio(token, model) >= SURE))
    found = F.when(may_hold_secrets(text), F.sort_array(F.concat(known_forms(text), random)))
    return docs.select(F.col(id_column), F.coalesce(found, F.array().cast(SPANS)).alias("spans"))


def train_on(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id") -> list[float]:
    """A model from at most about TRAINING_DOCUMENTS documents, chosen by a hash of their ids."""
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    return train(labelled_strings(docs.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))))
