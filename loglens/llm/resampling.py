"""Choosing texts that resemble a target by importance resampling.

Two generative models describe hashed word n-grams: one of the target texts
and one of all raw texts.  A text's weight is the log of how much likelier the
target model makes it.  Adding Gumbel noise to the weights and taking the
largest sums draws texts without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm import ragged
from loglens.llm.bpe import normal

BUCKETS = 1 << 14
#: Occurrences that each bucket starts with in either model.
SMOOTHING = 1.0


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and buckets of all words and pairs of neighbouring words."""
    flat, begins = ragged.characters([normal(t) for t in texts])
    starts, ends = ragged.runs(np.where(ragged.character_kinds()[flat] == ragged.SPACE, ragged.SPACE, ragged.OTHER).astype(np.uint8))
    text = np.searchsorted(begins, starts, side="right") - 1
    words = ragged.span_hashes(flat, starts, ends)
    pairs = ragged.window_hashes(words, 2)
    together = text[1:] == text[:-1] if len(text) > 1 else np.zeros(0, bool)
    both = np.concatenate([words, pairs[together]]) if len(pairs) else words
    return np.concatenate([text, text[1:][together]]), (both % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """For each bucket, the log of its share in target texts over its share in all texts.

    Every text counts in the raw model.  ``target_ids`` names the target texts
    and must be small enough to send to every task.
    """
    marked = target_ids.select(F.col(id_column).alias("id"), F.lit(True).alias("target")).dropDuplicates(["id"])
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    rows = rows.join(F.broadcast(marked), "id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS))
        for batch in batches:
            texts, target = batch["text"].tolist(), batch["target"].to_numpy()
            for part in ragged.slices(texts):
                text, bucket = ngrams(texts[part])
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[target[part][text]], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": total[0], "target": total[1]})

    sums = rows.mapInPandas(counts, "bucket int, raw double, target double").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    raw[sums["bucket"]] += sums["raw"]
    target[sums["bucket"]] += sums["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def weigh(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text", seed: int = 0) -> DataFrame:
    """One row per document: its id, ``log_weight`` and ``draw``, the weight with Gumbel noise.

    The noise depends on the id and the seed alone.  Null and empty texts hold
    no n-gram and have weight 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, out = ragged.as_text(batch), np.zeros(len(batch))
            for part in ragged.slices(texts):
                text, bucket = ngrams(texts[part])
                out[part] = np.bincount(text, weights=sent.value[bucket], minlength=part.stop - part.start)
            yield pd.Series(out)

    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_column).alias("id"), weight(F.col(text_column)).alias("log_weight"))
    return rows.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))).withColumnRenamed("id", id_column)


def largest(rows: DataFrame, column: str, k: int, tie_column: str) -> DataFrame:
    """Add ``selected`` to exactly the ``k`` rows with the largest values; ties go to smaller ``tie_column``.

    Counts in fixed steps of the value find the one step in which the limit
    falls, and only that step is ranked.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return rows.withColumn("selected", F.lit(False))
    for _ in range(4):
        width = (high - low) / 1000
        if width <= 0:
            break
        step = F.floor((F.col(column) - low) / width)
        inside = rows.where(F.col(column).between(low, high)).groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
        above = rows.where(F.col(column) > high).count()
        for r in sorted(inside.collect(), key=lambda r: -r.step):
            if above + r.n >= k:
                low, high = r.lo, r.hi
                break
            above += r.n
        else:
            return rows.withColumn("selected", F.lit(True))
        if r.n <= 10_000:
            break
    above = rows.where(F.col(column) > high).count()
    edge = rows.where(F.col(column).between(low, high))
    ranked = edge.withColumn("place", F.row_number().over(Window.orderBy(F.desc(column), tie_column)))
    ranked = ranked.withColumn("selected", F.col("place") <= k - above).drop("place")
    rest = rows.where((F.col(column) < low) | (F.col(column) > high)).withColumn("selected", F.col(column) > high)
    return rest.unionByName(ranked)


def resample(
    docs: DataFrame, target_ids: DataFrame, keep_share: float = 0.8, id_column: str = "doc_id", text_column: str = "text", seed: int = 0
) -> DataFrame:
    """One row per document: its id, ``log_weight``, ``draw`` and ``selected``.

    ``selected`` marks ``keep_share`` of the documents, drawn in favour of
    texts like the target's.  Equal draws go to the smaller id.  Without target
    texts all buckets weigh nearly the same.  Other columns are left out, and
    an empty table gives an empty result.
    """
    ratios = log_ratios(docs, target_ids, id_column, text_column)
    drawn = weigh(docs, ratios, id_column, text_column, seed).checkpoint()
    return largest(drawn, "draw", round(drawn.count() * keep_share), id_column)
