"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the character n-grams that it holds, each scaled by its
naive Bayes log-count ratio: how much more often toxic training texts hold it
than others.  A logistic regression weighs the scaled features.  N-grams that
toxic texts hold about as often as others carry no weight, so scoring looks at
few of a text's n-grams more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm import ragged
from loglens.llm.bpe import normal
from loglens.session import work_path

ORDERS = (3, 4, 5)
BUCKET_BITS = 21
#: Documents' worth of evidence that each n-gram starts with, at the overall share of toxic texts.
SMOOTHING = 10.0
#: Characters whose n-grams a task holds at once, about; a longer text stands alone.
CHARACTERS = 250_000
#: Texts from this score on count as toxic.
TOXIC_SCORE = 0.3


def buckets(flat: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order n, the bucket of the n-gram that begins at each character."""
    codes = flat.astype(np.uint32)
    value = np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        value = value[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
        if n in ORDERS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield n, mixed >> np.uint32(32 - BUCKET_BITS)


def features(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and buckets of the n-grams that the texts hold, each once; ``wanted``: only buckets marked there."""
    flat, begins = ragged.characters([normal(t) for t in texts])
    keys = []
    for n, bucket in buckets(flat):
        at = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted[bucket])
        text = np.searchsorted(begins, at, side="right") - 1
        inside = at + n < begins[text + 1]
        keys.append(text[inside] << BUCKET_BITS | bucket[at[inside]].astype(np.int64))
    keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    """Weights by bucket, already multiplied by the ratios, and the intercept.  Its size is fixed by the number of buckets."""

    weights: np.ndarray
    intercept: float


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    sample_documents: int = 12_000, least_ratio: float = 1.0, penalty: float = 1e-4,
) -> ToxicityModel:
    """Fit on at most about ``sample_documents`` labelled texts, drawn by a hash of the id.

    N-grams get a weight if the logarithm of their ratio is at least
    ``least_ratio`` above or below 0: 1.0 asks for toxic texts to hold them 2.7
    times as often as others, or as seldom.  Rows without a text or a 0/1 label
    are left out; an id with both labels counts as toxic.  Without texts of both
    labels the model gives every text the share of toxic texts seen.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    share = min(1.0, sample_documents / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    # The drawn labels are bounded by sample_documents, so they may be sent to every task.
    rows = texts.join(F.broadcast(drawn), "id").select("label", "text").checkpoint()
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not toxic or not clean:
        rate = (toxic + 0.5) / (toxic + clean + 1) if toxic else 0.0
        return ToxicityModel(weights, float(np.log(rate / (1 - rate))) if rate else -20.0)

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for part in ragged.slices(batch["text"].tolist(), CHARACTERS):
                text, bucket = features(batch["text"].iloc[part].tolist())
                label = batch["label"].to_numpy()[part][text]
                for k in (0, 1):
                    counts[k] += np.bincount(bucket[label == k], minlength=counts.shape[1]).astype(np.int32)
        held = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": held, "clean": counts[0, held], "toxic": counts[1, held]})

    base = toxic / (toxic + clean)
    ratio = F.log((F.col("toxic") + SMOOTHING * base) / toxic) - F.log((F.col("clean") + SMOOTHING * (1 - base)) / clean)
    sums = rows.mapInPandas(holders, "bucket int, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratios = sums.select("bucket", ratio.alias("ratio")).where(F.abs("ratio") >= least_ratio).toPandas().sort_values("bucket")
    bucket_ids, values = ratios["bucket"].to_numpy(), ratios["ratio"].to_numpy()
    if not len(values):
        return ToxicityModel(weights, float(np.log(base / (1 - base))))
    wanted = np.zeros(1 << BUCKET_BITS, bool)
    wanted[bucket_ids] = True
    sent = spark.sparkContext.broadcast((wanted, bucket_ids, values))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked, order, scale = sent.value
        for batch in batches:
            for part in ragged.slices(batch["text"].tolist(), CHARACTERS):
                text, bucket = features(batch["text"].iloc[part].tolist(), marked)
                place = np.searchsorted(order, bucket)
                ends = np.searchsorted(text, np.arange(part.stop - part.start + 1))
                held = [place[a:b] for a, b in zip(ends[:-1], ends[1:])]
                yield pd.DataFrame({"label": batch["label"].to_numpy()[part].astype(float), "held": held, "ratio": [scale[h] for h in held]})

    # Parquet stores a sparse vector as these four fields, so vectors need no further Python function.
    fields = [F.lit(0).cast("tinyint").alias("type"), F.lit(len(values)).alias("size"), F.col("held").alias("indices"), F.col("ratio").alias("values")]
    examples = rows.mapInPandas(vectors, "label double, held array<int>, ratio array<double>").select("label", F.struct(*fields).alias("features"))
    folder = work_path(spark, "examples")
    examples.write.parquet(folder)
    examples = spark.read.schema(StructType().add("label", "double").add("features", VectorUDT())).parquet(folder)
    fitted = LogisticRegression(regParam=penalty, maxIter=40, standardization=False).fit(examples)
    weights[bucket_ids] = fitted.coefficients.toArray() * values
    return ToxicityModel(weights, float(fitted.intercept))


def score_column(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the probability from 0 to 1 that a whole text is toxic.

    Null and empty texts hold no n-gram and get the score of the intercept alone.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, intercept = sent.value.weights, sent.value.intercept
        wanted = weights != 0
        for batch in batches:
            texts = ragged.as_text(batch)
            total = np.full(len(texts), intercept)
            for part in ragged.slices(texts, CHARACTERS):
                text, bucket = features(texts[part], wanted)
                total[part] += np.bincount(text, weights=weights[bucket], minlength=part.stop - part.start)
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return toxicity


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score`` (see ``score_column``).

    Repeated rows give repeated results, other columns are left out, and an
    empty table gives an empty result.
    """
    return docs.select(F.col(id_column), score_column(docs.sparkSession, model)(F.col(text_column)).alias("score"))
