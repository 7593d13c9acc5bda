"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns what goes on.  All stages but the last return
the columns of ``documents``.  ``run`` writes every stage's result as Parquet
and reads it again, so a stage that fails can be repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from loglens.llm.joins import join_narrow
from loglens.llm.queries import WORD_VOCABULARY
from loglens.llm.resources import tokenizer_path
from loglens.session import checkpoint_root, work_path
from loglens.sources.tables import read_table

#: Texts that a Python worker holds at a time. Workers are reused from stage to stage and keep the memory of their largest batch.
TEXTS_IN_MEMORY = "500"


def prepare(spark: SparkSession) -> None:
    """Settings that every stage needs."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_IN_MEMORY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't take for toxic."""
    prepare(spark)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score_column(spark, model)(F.col("text")) < toxicity.TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in earlier ones; a document of which nothing is left goes."""
    prepare(spark)
    cleaned = line_dedup.remove_repeated_lines(docs)
    changed = F.size("removed_lines") > 0
    cleaned = cleaned.where(~changed | (F.trim("text") != "") | F.col("text").isNull())
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    prepare(spark)
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct().checkpoint()
    return join_narrow(docs, copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    prepare(spark)
    leaks = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct().checkpoint()
    return join_narrow(docs, leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    prepare(spark)
    return packing.pack_documents(docs, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
