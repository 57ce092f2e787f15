"""Test that WARC archives round-trip exactly, regardless of split boundaries."""

import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_matches_sql, collect_tuples
from thermocast.llm import jobs
from thermocast.llm.warc import extract_page_metadata, read_archives, write_archives
from thermocast.llm.warc_format import GZIP_MAGIC, ArchiveReader, encode_record

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def resource(block):
    return encode_record({"WARC-Type": "resource"}, block)


def read_in_ranges(content, split_bytes):
    reader = ArchiveReader(pa.BufferReader(content))
    starts = range(0, len(content), split_bytes)
    return [
        record
        for start in starts
        for record in reader.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 10**6])
def test_each_record_is_read_by_exactly_one_split(split_bytes):
    blocks = [
        b"",
        b"x",
        b"\r\n\r\nWARC/1.1\r\n",
        GZIP_MAGIC * 5,
        generate_text(0, 300).encode(),
    ]
    assert [
        record.block
        for record in read_in_ranges(b"".join(map(resource, blocks)), split_bytes)
    ] == blocks


@pytest.mark.parametrize("split_bytes", [1000, 30_000, 70_001])
def test_archive_nested_in_payload_is_not_parsed_as_records(split_bytes):
    rng = random.Random(0)
    inner_records = [resource(rng.randbytes(500)) for _ in range(300)]
    outer_record = gzip.compress(
        gzip.decompress(resource(b"".join(inner_records))), compresslevel=0
    )
    assert inner_records[5] in outer_record
    records = read_in_ranges(
        resource(b"first") + outer_record + resource(b"last"), split_bytes
    )
    assert [record.block for record in records] == [
        b"first",
        b"".join(inner_records),
        b"last",
    ]


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    rng = random.Random(0)
    members = [resource(rng.randbytes(20_000)) for _ in range(12)]
    # Deliberately corrupt two gzip members: remove bytes from inside one and truncate the last.
    members[2], members[-1] = members[2][:500] + members[2][600:], members[-1][:-9]
    (tmp_path / "broken.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    with pytest.raises(PythonException, match="is damaged at"):
        read_archives(spark, str(tmp_path)).collect()
    expected = [
        ("damaged" if i in (2, 11) else "resource", len(member))
        for i, member in enumerate(members)
    ]
    for split_bytes in (9000, 10**6):
        records = read_archives(spark, str(tmp_path), split_bytes, strict=False)
        assert (
            collect_tuples(records.sort("offset").select("record_type", "length"))
            == expected
        )


def test_edge_case_pages_round_trip(spark, tmp_path):
    folder = tmp_path / "odd %20 [name]"
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = generate_text(1, 400_000)
    pages = [
        (5, "http://example.org/a b", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (9, "http://example.org/\r\nWARC-Type: forged", large_html),
        (None, "", large_html),
        (10, "http://example.org/ü", small_html),
        (11, "http://example.org/", small_html),
        (12, "http://example.org/", None),
        (13, "http://example.org/", ""),
        (14, "http://example.org/", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (15, "http://example.org/", long_html),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(pages, SCHEMA), "payload", "original"
    )
    assert sum(
        file.n_records for file in write_archives(pages_df, str(folder)).collect()
    ) == len(pages)
    records = read_archives(spark, str(folder), split_bytes=50_000)

    def build_expected_metadata(page_id, html):
        type_and_original = ("revisit", 3) if page_id in (5, 9) else ("response", None)
        return (
            page_id,
            len(html.encode()),
            hashlib.sha256(html.encode()).hexdigest(),
            *type_and_original,
        )

    assert Counter(collect_tuples(extract_page_metadata(records))) == Counter(
        build_expected_metadata(page_id, html or "") for page_id, _, html in pages
    )
    assert (
        collect_tuples(records.filter("record_type = 'revisit'").select("payload"))
        == [(b"",)] * 2
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.iterdir()
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: ") == len(pages)
        and b"example.org/a%20b" in decompressed
    )
    with pytest.raises(ValueError, match="already holds"):
        write_archives(pages_df, str(folder))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], SCHEMA), str(tmp_path / "none")
        ).collect()
        == []
    )
    assert (
        extract_page_metadata(read_archives(spark, str(tmp_path / "none"))).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.archive_round_trip(spark, sample_dir), jobs.ARCHIVED_PAGES_SQL, sample_dir
    )
