"""A content-addressed archive of web records.

Every page becomes a WARC record.  The archive keeps the payload bytes of each
distinct payload once, under their SHA-256, and the exact header bytes of every
record apart from them.  Joining the two by digest gives back the original
records.  Both parts are Parquet tables, so writing and reading are ordinary
Spark jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are stored with each page's own record, as a revisit would not be shorter.
LEAST_SHARED_BYTES = 100
CRLF = "\r\n"
#: Says of a revisit that its payload equals that of the record it refers to, and is left out.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_header(record_type: Column, page: Column, url: Column, refers_to: Column, digest: Column, size: Column, written: dt.datetime) -> Column:
    """Header text of a record, up to and with the blank line before its content; a revisit has none."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    def identifier(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))

    # A line break inside a URL would end the header line early.
    uri = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]+", "%0A")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", record_type),
        line("WARC-Record-ID", F.coalesce(identifier(page), F.lit("<urn:page:>"))),
        line("WARC-Date", F.lit(f"{written.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}")),
        line("WARC-Target-URI", uri),
        F.coalesce(F.concat(line("WARC-Refers-To", identifier(refers_to)), line("WARC-Profile", F.lit(SAME_PAYLOAD))), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(refers_to.isNull(), size).otherwise(0).cast("string")),
        F.lit(CRLF),
    )


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                  written: dt.datetime | None = None) -> None:
    """Write ``<folder>/headers`` and ``<folder>/payloads``; both must not exist yet.

    ``written`` becomes the date of all records; by default it is the time of the call.

    Of the pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes,
    the one with the smallest id is a ``response`` and the others are
    ``revisit`` records that refer to it.  Pages with smaller payloads are all
    responses.  A null payload counts as empty, a null URL is written as empty
    text, and rows that repeat a whole page become records of their own, all of
    the same type.  An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    narrow = rows.select("page", "url", "digest", "size").checkpoint()

    # One small row per digest: the tasks find their own minimum first, so a payload that fills the web is no hot key.
    first = narrow.groupBy("digest").agg(F.min("page").alias("first"))
    copies = narrow.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").drop("n").join(first, "digest")
    shared = F.col("size") >= LEAST_SHARED_BYTES
    refers_to = F.when(shared & (F.col("first") != F.col("page")), F.col("first"))
    record_type = F.when(refers_to.isNull(), "response").otherwise("revisit")
    records = narrow.join(copies, "digest", "left").withColumns({"record_type": record_type, "refers_to": refers_to})
    header = record_header(F.col("record_type"), F.col("page"), F.col("url"), F.col("refers_to"), F.col("digest"), F.col("size"),
                           written or dt.datetime.now(dt.timezone.utc))
    records.select("page", "digest", header.cast("binary").alias("header")).write.parquet(f"{folder}/headers")

    # Only the first page of each repeated payload, and every page whose payload stands alone, stores its bytes.
    repeated = narrow.join(copies, "digest").where(F.col("page") != F.col("first")).select("page", "digest")
    stored = rows.join(repeated, ["page", "digest"], "left_anti").select("digest", "size", "payload")
    stored.write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: one row per record, from its header and the payload it names.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``header``
    and ``payload`` as stored, and ``payload_digest`` and ``payload_bytes``
    measured anew from the stored bytes.  A payload whose bytes don't give the
    digest it is stored under stops the job, and so does a header without payload.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    measured = F.sha2("payload", 256)
    checked = F.when(measured == F.col("digest"), measured).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    payloads = payloads.select("digest", "payload", checked.alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    # A page whose whole row was repeated stored its payload as often.
    payloads = payloads.dropDuplicates(["digest"])
    text = F.col("header").cast("string")

    def field(name: str) -> Column:
        return F.regexp_extract(text, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{name}: <urn:page:([^>]*)>", 1), F.lit("")).cast("long")

    headers = spark.read.parquet(f"{folder}/headers").select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), F.substring(field("WARC-Payload-Digest"), 8, 64).alias("digest"), "header",
    )
    missing = F.raise_error(F.concat(F.lit("missing payload "), F.col("digest")))
    return headers.join(payloads, "digest", "left").withColumn("payload_digest", F.coalesce("payload_digest", missing)).drop("digest")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records from ``read_archive`` as plain WARC files, each record followed by two line breaks.

    Revisits have no content: readers find it in the record that they refer to.
    """
    content = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    record = F.concat(F.col("header"), content).cast("string")
    records.select(record.alias("value")).write.option("lineSep", CRLF * 2).text(folder)
