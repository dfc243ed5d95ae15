"""Test WARC round trips, standard compliance, filter pushdown and column pruning."""

import base64
import gzip
import hashlib
import io
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from refrange.llm.archives import archive_pages, read_archives, read_pages
from refrange.llm.warc_records import encode_record, read_records
from refrange.llm.warc_source import WarcReader
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import values

# A payload crafted to look like a record boundary.
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
RANDOM_BYTES = random.Random(1).randbytes(50_000)


def record(kind, block=b"", level=6, **headers):
    return encode_record({"WARC-Type": kind, **headers}, block, level)


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    pages = [
        (i, f"http://example.org/{i}", html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER])
    ]
    pages += [
        (20, None, FAKE_RECORD_HEADER),
        (None, "http://example.org/a\r\nWARC-Type: forged", FAKE_RECORD_HEADER),
        (21, "é", "x"),
        pages[4],
    ]
    archive_pages(
        table(spark, "page_id long, url string, html string", pages),
        str(tmp_path),
        least_revisit_bytes=2,
    )

    actual_df = read_pages(spark, str(tmp_path)).selectExpr(
        "bigint(page_id)", "url", "string(payload)", "refers_to"
    )
    original_ids = {20: "10", None: "10"}
    assert set(values(actual_df)) == {
        (key, url and url.replace("\r\n", "%0D%0A"), html or "", original_ids.get(key))
        for key, url, html in pages
    }
    raw = b"".join(gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir())
    digest = base64.b32encode(hashlib.sha1(FAKE_RECORD_HEADER.encode()).digest())
    assert raw.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(pages)
    assert (
        raw.count(FAKE_RECORD_HEADER.encode()),
        raw.count(b"WARC-Payload-Digest: sha1:" + digest),
    ) == (1, 3)


def test_header_filter_pushdown_preserves_semantics(spark, tmp_path):
    # Corrupt this record's payload so that a read succeeds only if it skips the payload.
    corrupt_record = bytearray(record("resource", RANDOM_BYTES))
    corrupt_record[-20] ^= 255
    responses = [
        record("response", b"body", **{"WARC-Target-URI": uri})
        for uri in ("http://a/", "https://b/", None)
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join([corrupt_record, *responses]))
    uri = F.col("target_uri")
    is_response = F.col("record_type") == "response"
    for condition, expected in [
        (is_response & ~uri.startswith("https"), ["http://a/"]),
        (F.col("record_type").isin("response", "revisit") & uri.isNull(), [None]),
        (uri.contains("b/") & (F.length("payload") == 4), ["https://b/"]),
    ]:
        assert (
            values(read_archives(spark, str(tmp_path), where=condition), "target_uri")
            == expected
        )
    assert read_archives(spark, str(tmp_path), ["record_type"]).count() == 4
    with pytest.raises(Exception, match="one.warc.gz, the record at byte 0 is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a é.warc").write_bytes(
        record("request", level=0) + record("response", level=0)
    )
    with ThreadPoolExecutor(1) as pool:
        records_df = pool.submit(
            read_archives, spark, f"file:{tmp_path}/a é.warc", ["record_type"]
        ).result()
    assert values(records_df.filter("record_type = 'request'")) == ["request"]
    assert values(records_df) == ["request", "response"]


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress], ids=["plain", "members without a stated length"]
)
def test_reads_or_skips_records_from_other_writers(pack):
    folded = b"WARC/1.0\r\nwarc-type: note\r\nX-Long: one\r\n\ttwo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    skipped = pack(record("resource", RANDOM_BYTES, level=0))
    records = read_records(
        io.BufferedReader(io.BytesIO(skipped + pack(folded))),
        lambda headers: "x-long" in headers,
    )
    assert [
        (offset, headers.get("x-long"), block) for offset, headers, block in records
    ] == [
        (0, None, None),
        (len(skipped), "one two", b"hi"),
    ]
    with pytest.raises(ValueError, match="damaged"):
        list(
            read_records(
                io.BufferedReader(io.BytesIO(skipped[:-9])), lambda headers: False
            )
        )


def test_small_files_share_a_partition_and_draft_files_are_ignored(tmp_path):
    for name, size in {
        "a.warc": 150,
        "b.warc.gz": 60,
        "c.warc": 30,
        "d.warc": 20,
        "e.draft": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), [], False, partition_bytes=100).partitions()
    assert [
        "".join(path.rpartition("/")[2][0] for path in part.paths)
        for part in partitions
    ] == ["a", "bc", "d"]
