import base64
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.samples import create_df, random_text, stored, with_conflicting_columns
from viewmart.llm import queries, sql, warc, warc_format

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic pages, including a URL and a payload that attempt WARC header injection.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (3, "http://c.example/\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, "http://c.example/again", "<p>same</p>"),
    (None, "http://d.example/", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://e.example/", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀\r\n\r\n"),
    (8, "http://f.example/", random_text(1, 200_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip(cluster_like, tmp_path):
    warc.write_archives(
        with_conflicting_columns(create_df(cluster_like, PAGES, PAGE_SCHEMA)),
        str(tmp_path / "out"),
    )
    records_df = warc.read_archives(cluster_like, str(tmp_path / "out"))
    refers_to = {1: 7, 3: 7, 4: 5}
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, _, html in PAGES
    ]
    actual_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(rows_of(actual_df), expected)
    escapes = str.maketrans({"\r": "%0D", "\n": "%0A", " ": "%20"})
    expected_pages = [
        (page_id, (url or "about:blank").translate(escapes), html or "")
        for page_id, url, html in PAGES
    ]
    assert_same_rows(rows_of(warc.restore_pages(records_df)), expected_pages)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.write_archives(
        create_df(spark, PAGES[:7], PAGE_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=11,
    )
    revisits_df = warc.read_archives(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert sorted(row.page_id for row in revisits_df.collect()) == [1, 3, 3]


def test_empty_input_writes_no_archives(spark, tmp_path):
    warc.write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).count() == 0
    assert not list(tmp_path.rglob("*.warc.zst"))


@pytest.mark.parametrize("pages", [0, 7])
def test_archives_round_trip_with_rename_disabled(spark, tmp_path, pages):
    warc.write_archives(
        create_df(spark, PAGES[:pages], PAGE_SCHEMA),
        str(tmp_path / "out"),
        rename=False,
    )
    records_df = warc.read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "payload_digest"
    )
    assert_same_rows(
        rows_of(records_df),
        [(page_id, digest(html)) for page_id, _, html in PAGES[:pages]],
    )
    assert not list(tmp_path.rglob("*.warc.zst"))


def test_records_decompress_independently_with_embedded_dictionary(
    spark, small_folder, tmp_path
):
    pages_df = spark.read.parquet(f"{small_folder}/pages.parquet")
    warc.write_archives(
        pages_df, str(tmp_path / "out"), archive_bytes=150_000, dictionary_bytes=8192
    )
    archives = {
        path.name: path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")
    }
    assert len(archives) > 1
    size_without_dictionary = 0
    for row in warc.read_archives(spark, str(tmp_path / "out")).collect():
        content = archives[Path(row.archive).name]
        magic, length = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(content[row.offset :]).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            content[row.offset :]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(map(len, archives.values())) < 0.85 * size_without_dictionary


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: data[:-1] + bytes([data[-1] ^ 1])]
)
def test_corrupt_archive_raises_error(damage):
    # Simulate corruption by truncating the archive or flipping a bit.
    (archive,) = warc_format.build_archives(
        [warc_format.compose_record({}, random_text(2, 300).encode())], 1 << 20, 4096, 3
    )
    with pytest.raises(warc_format.ArchiveError):
        list(warc_format.read_records(memoryview(damage(archive))))


def test_query_returns_all_pages(spark, small_folder):
    records = queries.archive_pages(spark, small_folder).toArrow()
    assert_matches_sql(
        records.drop_columns(["payload_digest"]), sql.ARCHIVED_PAGES_SQL, small_folder
    )
    expected = [
        (page_id, digest(html))
        for page_id, html in stored(small_folder, "pages", "page_id", "html")
    ]
    assert_same_rows(rows_of(records.select(["page_id", "payload_digest"])), expected)
