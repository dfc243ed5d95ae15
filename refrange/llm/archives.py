"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from refrange.llm.frames import column, text_column
from refrange.llm.warc_source import SCHEMA, register_warc
from refrange.operators.joins import join_salted
from refrange.sources.filesystem import Folder
from refrange.sources.workspace import materialize

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Append one WARC record per page to ``folder``. The payload is the UTF-8 HTML, or empty if the HTML is null.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the smallest key is written
    as a ``response``, and the others as ``revisit`` records that reference it and store no payload. Rows tied for the
    smallest key are all responses, and null keys sort last. The header for a null key or URL is omitted. Records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    register_warc(pages.sparkSession)
    payload = text_column(html).cast("binary")
    df = pages.select(
        column(key).alias("page_id"),
        column(url).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    by_digest = df.where(F.octet_length("payload") >= least_revisit_bytes).groupBy(
        "sha1"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    ).where("copies > 1")
    df = join_salted(df, materialize(duplicates), ["sha1"], "left", spread_by="page_id")

    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("target_uri"),
        F.concat(F.lit("sha1:"), base32_digest(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, _record_id("first_id")).alias("refers_to"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        _header_map({PAGE_ID_HEADER: F.col("page_id")}).alias("headers"),
        F.lit("HTTP/1.1 200 OK").alias("http_line"),
        _header_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(
        Folder(pages.sparkSession, folder).qualified()
    )


def read_archives(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    where: Column | str = "true",
) -> DataFrame:
    """Read ``columns`` from a WARC file or folder, filtered by a ``where`` predicate on those columns.

    The predicate is pushed down, and payloads are decoded only for matching records and only if a selected column
    needs them. Pushdown of later filters is blocked (see ``warc_source``), so the result is safe to reuse across
    queries. A path without a scheme resolves against Spark's default file system.
    """
    register_warc(spark)
    schema = from_arrow_schema(SCHEMA)
    records = spark.read.load(
        Folder(spark, location).qualified(),
        "warc",
        StructType([schema[name] for name in columns]),
        payloads=not {"payload", "http_line", "http_headers"}.isdisjoint(columns),
        partitionBytes=spark._jconf.filesMaxPartitionBytes(),
    )
    return records.where(where).select(F.inline(F.array(F.struct(*columns))))


def read_pages(spark: SparkSession, folder: str, **payload_exprs: Column) -> DataFrame:
    """Read ``archive_pages`` output as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    Each revisit is resolved to its response's payload, with that response's ``page_id`` in ``refers_to``. Keys are
    returned as strings. Any ``payload_exprs`` are computed from ``payload`` and returned instead of it, to avoid
    shuffling payloads.
    """
    page_cols = [
        F.col("headers")[PAGE_ID_HEADER.lower()].alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]
    payload_cols = payload_exprs or {"payload": F.col("payload")}

    def read_records(record_type: str, *columns: str) -> DataFrame:
        selected_cols = ["headers", "target_uri", "record_type", *columns]
        return read_archives(
            spark, folder, selected_cols, F.col("record_type") == record_type
        )

    responses = read_records("response", "record_id", "payload").withColumns(
        payload_cols
    )
    responses = materialize(responses.select(*page_cols, "record_id", *payload_cols))
    revisits = materialize(
        read_records("revisit", "refers_to").select(
            *page_cols, F.col("refers_to").alias("record_id")
        )
    )
    revisited = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals = revisited.dropDuplicates(["record_id"]).selectExpr(
        "record_id", "page_id AS refers_to", *payload_cols
    )
    resolved = join_salted(
        revisits, materialize(originals), ["record_id"], "left", spread_by="page_id"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def base32_digest(sha1: Column) -> Column:
    """Convert a 40-digit hex SHA-1 to RFC 4648 Base32, the digest encoding used in WARC files."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(key: str) -> Column:
    """Build a name-based UUID from the key and payload digest, so a revisit needs no join to get its response's ID."""
    digest = F.md5(F.concat_ws(" ", "sha1", F.col(key).cast("string")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _header_map(headers: dict[str, Column]) -> Column:
    return F.create_map(
        *(
            part
            for name, value in headers.items()
            for part in (F.lit(name), value.cast("string"))
        )
    )
