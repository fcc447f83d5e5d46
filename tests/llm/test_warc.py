import gzip
import random
import zlib
from hashlib import sha256
from pathlib import Path

from pricewright.llm import joins, warc
from pricewright.llm.queries import archived_pages, read_table
from pricewright.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_records(rows: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    result = []
    for page_id, payload in payloads:
        ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        is_revisit = len(payload) >= 100 and page_id is not None and page_id != min(ids)
        type_and_original_id = (
            ("revisit", min(ids)) if is_revisit else ("response", None)
        )
        result.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_original_id)
        )
    return result


def read_file_bytes(uri: str) -> bytes:
    return Path(uri.removeprefix("file:")).read_bytes()


def make_external_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_generated_pages_round_trip(spark, sample_dir):
    rows = collect_rows(read_table(spark, sample_dir, "pages"))
    assert_same_rows(archived_pages(spark, sample_dir), expected_records(rows))


def test_edge_case_pages_round_trip_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    # Synthetic page content and URL that imitate WARC record framing.
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (5, "u", "é" * 50),
        (3, None, "é" * 50),
        (3, None, "é" * 50),
        (9, "", "é" * 50),
        (10, "u", "x" * 99),
        (11, "u", "x" * 99),
        (12, "u", None),
        (13, "u", ""),
        (14, f"http://a{fake_header}", fake_header),
        (15, "u", "long " * 2_000_000),
        (None, "u", "é" * 50),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA),
        "payload",
        "digest",
        "original",
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected_records(rows))


def test_handles_empty_input(spark, tmp_path):
    create_small_dataframe(spark, [], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_archives_are_single_gzip_streams_of_bounded_size(spark, tmp_path):
    pages = create_small_dataframe(
        spark, [(n, "u", f"{n:0600}") for n in range(10)], PAGES_SCHEMA
    ).coalesce(1)
    archives = collect_rows(
        warc.write_archives(pages, str(tmp_path), archive_bytes=4000)
    )
    assert sorted(n_records for _, n_records in archives) == [2, 4, 4]
    for path, n_records in archives:
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(read_file_bytes(path)).count(b"WARC/1.1\r\n")
            == n_records
        )
        assert decompressor.eof and not decompressor.unused_data


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        make_external_record("warcinfo", b""),
        make_external_record("resource", b"\r\n\r\nWARC/1.0\xff"),
    ]
    (tmp_path / "crawl 1.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    archives = warc.list_archives(spark, f"{tmp_path}/*.gz")
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        (report,) = warc.normalise_archives(archives, output_dir).collect()
    index = warc.read_index(spark, output_dir)
    data = read_file_bytes(report.path)
    members = [
        data[row.offset : row.offset + row.length]
        for row in index.sort("offset").collect()
    ]
    assert [gzip.decompress(member) for member in members] == records
    assert b"".join(members) == data
    resource_records = warc.read_records(index.where("record_type = 'resource'"))
    assert collect_rows(resource_records.select("payload")) == [
        (b"\r\n\r\nWARC/1.0\xff",)
    ]


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    # These archives are deliberately corrupted.
    small_record = make_external_record("resource", b"fine")
    large_record = make_external_record("resource", random.Random(0).randbytes(500_000))
    (tmp_path / "cut.gz").write_bytes(
        gzip.compress(small_record + large_record)[:-1000]
    )
    (tmp_path / "junk.gz").write_bytes(gzip.compress(small_record * 2 + b"junk"))
    (tmp_path / "plain.gz").write_bytes(b"not gzip")
    reports = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path)), f"{tmp_path}/out"
    )
    assert collect_rows(reports.dropna().sort("source").select("n_records")) == [
        (1,),
        (2,),
        (0,),
    ]
    assert warc.read_records(warc.read_index(spark, f"{tmp_path}/out")).count() == 3
