"""Accounting for shipped files: line counts, redeliveries, listing gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.layout import file_date, is_hidden


def file_line_counts(rows: DataFrame) -> DataFrame:
    """Per shipped file (hidden ones included): date, hidden flag and counts.

    ``host`` is the smallest host name among the file's rows.

    ``n_rows`` counts delivered rows, ``n_lines`` distinct line numbers and
    ``n_conflicts`` line numbers whose copies carry different text.  Two
    aggregations, the first per (file, line_no), the second per file, both
    with partial aggregation before their shuffle.  Copies are compared by
    two independent hashes of their text (64 and 32 bits), which keeps the
    aggregation buffers fixed-width and hash-based.
    """
    per_line = rows.groupBy("file_path", "line_no").agg(
        F.min("host").alias("host"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.xxhash64("line")).alias("_lo64"), F.max(F.xxhash64("line")).alias("_hi64"),
        F.min(F.hash("line")).alias("_lo32"), F.max(F.hash("line")).alias("_hi32"),
    ).withColumn("_differs", (F.col("_lo64") != F.col("_hi64")) | (F.col("_lo32") != F.col("_hi32")))
    per_file = per_line.groupBy("file_path").agg(
        F.min("host").alias("host"),
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("max_line_no"),
        F.count_if(F.col("_differs")).alias("n_conflicts"),
    )
    return per_file.select(
        "file_path", "host", file_date(F.col("file_path")).alias("log_date"),
        is_hidden(F.col("file_path")).alias("is_hidden"), "n_rows", "n_lines", "max_line_no", "n_conflicts",
    )


def file_listing_reconciliation(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Files in the listing, in the shipped lines, or both, with their status."""
    shipped = rows.groupBy("file_path").agg(F.count_distinct("line_no").alias("n_lines"))
    listed = listing.select("file_path", "size_bytes", "modified_at", F.lit(True).alias("_listed"))
    both = listed.join(shipped.withColumn("_shipped", F.lit(True)), "file_path", "full_outer")
    status = (F.when(F.col("_listed") & F.col("_shipped"), "both")
              .when(F.col("_listed"), "listed_only").otherwise("shipped_only"))
    return both.select(
        "file_path", status.alias("status"), "size_bytes", "modified_at",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )
