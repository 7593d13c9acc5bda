"""Jobs that apply the text operators to whole tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import archive, decontamination, embeddings, language, line_dedup, near_duplicates, packing, resampling, secret_scan, token_counts, toxicity
from loglens.llm.resources import tokenizer_path
from loglens.session import checkpoint_root, work_path
from loglens.sources.tables import read_table

#: Lower-casing vocabulary with word ends, used to count and pack tokens.
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Labelled texts that describe the target of resampling, at most.
TARGET_DOCUMENTS = 20_000
#: Vocabulary whose pieces language identification weighs.
PIECE_VOCABULARY = "piece_bpe_32k.model"


def fold(column: str, folds: int) -> Column:
    """A stable fold of each row, from the checksum of its id written as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path(WORD_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(WORD_VOCABULARY))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of three is held out of training."""
    docs, vocabulary = read_table(spark, folder, "documents"), tokenizer_path(PIECE_VOCABULARY)
    checkpoint_root(spark)
    held_out = fold("doc_id", 3) == 1
    model = language.train(docs.where(~held_out), vocabulary)
    return language.identify(docs, model, vocabulary).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of four is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    checkpoint_root(spark)
    held_out = fold("doc_id", 4) == 2
    model = toxicity.train(docs, labels.where(~held_out))
    scores = toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score")
    return scores.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among those of its label."""
    checkpoint_root(spark)
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of all documents, drawn in favour of those like texts labelled as good."""
    checkpoint_root(spark)
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    share = min(1.0, TARGET_DOCUMENTS / max(1, good.count()))
    target = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return resampling.resample(read_table(spark, folder, "documents"), target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from a content-addressed archive written from all pages."""
    checkpoint_root(spark)
    place = work_path(spark, "archive")
    archive.write_archive(read_table(spark, folder, "pages"), place)
    return archive.read_archive(spark, place).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among texts that share four fifths of their four-word shingles."""
    checkpoint_root(spark)
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=4)


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines it loses, and a checksum and the length of the text that is left."""
    checkpoint_root(spark)
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))
    n_removed = F.size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_lines", F.length("text").alias("n_chars"), F.crc32("text").alias("text_crc32"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in secret_scan.KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a checksum of their places, and the places of all."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train_on(spark, docs))

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == secret_scan.KINDS.index(kind))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS[:-1]]
    known = F.filter("spans", lambda span: span["kind"] < len(counts))
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
