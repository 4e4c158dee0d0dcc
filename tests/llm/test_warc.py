import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from riskframes.llm import warc
from riskframes.llm.queries import archived_pages
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic test data: a payload that resembles a WARC record, and a URL that attempts header injection.
NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né😀\x00"
PAGES = [
    (1, "http://a.example/", "same"),
    (7, "http://b.example/\r\nWARC-Type: revisit", "same"),
    (-3, None, "same"),
    (-3, None, "same"),
    (4, "http://c.example/", None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/é", NESTED_WARC_PAYLOAD),
    (8, "http://f.example/", "long " * 700_000),
    (None, "http://g.example/", "same"),
]


def compute_length_and_digest(html):
    payload = html.encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Note: one\r\n two\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_pages(spark, tmp_path):
    with_clashing_columns(spark.createDataFrame(PAGES, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_tuples(archived_pages(spark, str(tmp_path))) == [
        (None, *compute_length_and_digest("same"), "response", None),
        (-3, *compute_length_and_digest("same"), "revisit", 7),
        (-3, *compute_length_and_digest("same"), "revisit", 7),
        (1, *compute_length_and_digest("same"), "revisit", 7),
        (4, *compute_length_and_digest(""), "revisit", 5),
        (5, *compute_length_and_digest(""), "response", None),
        (6, *compute_length_and_digest(NESTED_WARC_PAYLOAD), "response", None),
        (7, *compute_length_and_digest("same"), "response", None),
        (8, *compute_length_and_digest("long " * 700_000), "response", None),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_skips_deduplication_below_min_revisit_bytes(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame(PAGES[:6], PAGE_SCHEMA),
        f"{tmp_path}/in",
        min_revisit_bytes=4,
    )
    index_df = warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_tuples(index_df.groupBy("record_type").count()) == [
        ("response", 3),
        ("revisit", 3),
    ]


def test_normalises_external_archive_losslessly_to_one_gzip_member_per_record(
    spark, tmp_path
):
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", bytes(range(256)) * 9_000),
        make_warc_record("metadata", b"\r\n\r\n"),
    ]
    source_dir = tmp_path / "crawl 1%"
    target_dir = f"{tmp_path}/out put"
    source_dir.mkdir()
    (source_dir / "a b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    index_df = warc.normalise_archives(spark, str(source_dir), target_dir)

    entries = index_df.orderBy("offset").collect()
    archive = Path(entries[0].archive).read_bytes()
    assert [
        gzip.decompress(archive[entry.offset : entry.offset + entry.length])
        for entry in entries
    ] == records
    assert gzip.decompress(archive) == b"".join(records)
    assert len(list(Path(target_dir).iterdir())) == 2
    (metadata_record,) = warc.read_records(
        index_df.filter("record_type = 'metadata'")
    ).collect()
    assert (metadata_record.payload, metadata_record.headers["x-note"]) == (
        b"\r\n\r\n",
        "one two",
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source_dir), target_dir)


def test_truncated_archive_raises_and_leaves_index_empty(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", b"0123456789")[:-9])
    )
    with pytest.raises(PythonException, match="ends inside"):
        warc.normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
    assert warc.read_index(spark, f"{tmp_path}/out").isEmpty()


def test_round_trip_preserves_very_long_url(spark, tmp_path):
    url = "data:," + "x" * 3_000_000
    warc.write_archives(
        spark.createDataFrame([(1, url, "a")], PAGE_SCHEMA), f"{tmp_path}/whole"
    )
    index_df = warc.normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/split")
    assert collect_sorted_tuples(
        warc.describe_captures(warc.read_records(index_df)),
        "target_uri",
        "payload_bytes",
    ) == [(url, 1)]
