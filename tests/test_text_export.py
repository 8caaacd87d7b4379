"""Tests for loading CSV and JSON Lines exports. All names and malformed records are synthetic."""

import csv
import gzip
import io
import json
from collections import Counter
from datetime import date

import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.tables import HANDWRITTEN_ROWS
from viewmart import StarStore
from viewmart.cli import main
from viewmart.model import (
    DAMAGED_RECORDS,
    DIM_DEVICE,
    DIM_USER,
    EXPORTS,
    FACT_VIEW,
    Table,
)
from viewmart.plans.load import load_text_export
from viewmart.sources import csv_records
from viewmart.sources.tables import SchemaError
from viewmart.sources.text_export import TEXT_FORMATS, read_text_export, read_text_table

USERS = EXPORTS[DIM_USER]
DEVICES = EXPORTS[DIM_DEVICE]
DAY = date(2025, 1, 2)
TEXTS = [
    None,
    "",
    " padded\t",
    'say "hi"',
    '"',
    "a,b",
    "two\nlines",
    "\r",
    "a\r\n\r\nb\r\n",
    "\n",
    "\\",
    r"\N",
    "null",
]
TEXTS += [
    "é́😀\x00￿ ",
    "x" * 50_000,
    '"' * 20_000,
    "\n7,7,Bo,30,Lumia,free,2025-01-02\n",
]


def record(table: Table, row: tuple, text_format: str) -> str:
    if text_format == "json":
        return json.dumps(
            dict(zip(table.columns, row)), default=str, ensure_ascii=False
        )
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_STRINGS, lineterminator="").writerow(row)
    return buffer.getvalue()


def user(line_id: int, text: str | None = "Lia") -> tuple:
    return line_id, line_id, text, 30, text, "free", DAY


def read(
    spark, folder, table: Table, text_format: str, content: bytes
) -> tuple[list[tuple], list[tuple]]:
    (folder / f"{table.name}.{text_format}").write_bytes(content)
    valid_df, malformed_df = read_text_table(spark, str(folder), table, text_format)
    return rows_of(valid_df), rows_of(
        malformed_df.select("line_id", "failed_rules", "raw_text")
    )


@pytest.mark.parametrize("text_format", TEXT_FORMATS)
def test_strings_round_trip_across_input_splits(spark, tmp_path, text_format):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    rows = [
        user(line_id, text) for line_id, text in enumerate([*TEXTS, "line\n" * 9000])
    ] + [(99, *[None] * 6)]
    lines = [",".join(USERS.columns)] * (text_format == "csv") + [
        record(USERS, row, text_format) for row in rows
    ]
    valid, malformed = read(
        session,
        tmp_path,
        USERS,
        text_format,
        "\r\n".join([*lines, "", ""]).encode("utf-8-sig"),
    )
    assert_same_rows(valid, rows)
    assert malformed == []


MALFORMED_RECORDS = {
    "csv": [
        (1, "structure", '1,1,"Cut insi'),
        (2, "structure", "2"),
        (3, "structure", "3,3,Lia,30,Lumia,free,2025-01-02,surplus"),
        (4, "structure", '4,4,O"Hara,30,Lumia,free,2025-01-02'),
        (None, "structure", 'its end",30,Lumia,free,2025-01-02'),
        (5, "type:age,type:user_id", "5,x,Lia,2147483648,Lumia,free,2025-01-02"),
        (6, "type:signup_date", '6,6,"two\nlines",30,Lumia,free,2025'),
        (None, "null:line_id", ",7,Lia,30,Lumia,free,2025-01-02"),
        (8, "unique:line_id", "8,8,Lia,30,Lumia,free,2025-01-02"),
        (8, "unique:line_id", "8,9,Rui,30,Lumia,free,2025-01-02"),
        (9, "encoding", "9,9,L�a,30,Lumia,free,2025-01-02"),
    ],
    "json": [
        (1, "structure", '{"line_id": 1, "user_name": "Cut insi'),
        (2, "structure", '{"line_id": 2}{"line_id": 3}'),
        (4, "structure", '{"line_id": 4, "age": thirty}'),
        (None, "structure", "[1, 2]"),
        (
            5,
            "type:age,type:signup_date",
            '{"line_id": 5, "age": 1.5, "signup_date": "2025-02-30"}',
        ),
        (None, "null:line_id", "{}"),
        (9, "encoding", '{"line_id": 9, "user_name": "L�a"}'),
    ],
}


@pytest.mark.parametrize("text_format", TEXT_FORMATS)
def test_quarantines_malformed_records_with_raw_text_and_keeps_adjacent_rows(
    cluster_like, tmp_path, text_format
):
    bad_records = MALFORMED_RECORDS[text_format]
    rows = [
        user(100 + i, ["Lia", "\ntwo\nlines"][i % 2]) for i in range(len(bad_records))
    ]
    text = "".join(
        f"{raw}\n{record(USERS, row, text_format)}\n"
        for (_, _, raw), row in zip(bad_records, rows)
    )
    content = text.encode().replace("�".encode(), b"\xff")
    valid, malformed = read(cluster_like, tmp_path, USERS, text_format, content)
    assert_same_rows(valid, rows)
    assert Counter(malformed) == Counter(bad_records)


def test_multiline_csv_record_end_is_not_parsed_as_record_start(spark, tmp_path):
    content = b'1,1,"a\n,",x\n2,2,",\nb",y\n3,3,"\n9,9,",z\n4,4,",q\n8,8,",w\n5,5,",r\nend",v\n'
    expected = [
        (int(line_id), int(key), *rest)
        for line_id, key, *rest in csv.reader(io.StringIO(content.decode()))
    ]
    valid, malformed = read(spark, tmp_path, DEVICES, "csv", content)
    assert (sorted(valid), malformed) == (expected, []) and len(expected) == 5


def test_valid_single_line_csv_skips_sort_and_malformed_record_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_records, "number_rows", lambda *_: pytest.fail("the lines were sorted")
    )
    rows = [
        user(line_id, text)
        for line_id, text in enumerate(TEXTS)
        if "\n" not in (text or "")
    ]
    (tmp_path / "raw_user.csv").write_bytes(
        "\r\n\n".join(record(USERS, row, "csv") for row in rows).encode()
    )
    valid_df, malformed_df = read_text_table(spark, str(tmp_path), USERS, "csv")
    assert_same_rows(rows_of(valid_df), rows)
    assert malformed_df.inputFiles() == [] and malformed_df.columns == [
        *DAMAGED_RECORDS.columns,
        "failed_rules",
    ]


@pytest.mark.parametrize("text_format", TEXT_FORMATS)
def test_line_counts_exclude_null_and_duplicate_ids_and_include_empty_tables(
    spark, tmp_path, text_format
):
    rows_by_table = {
        DEVICES: [
            (1, None, None, ""),
            (2, 1, "TV", "A"),
            (2, 1, "TV", "A"),
            (None, 2, "TV", "B"),
        ]
    }
    for raw in EXPORTS.values():
        text = "\n".join(
            record(raw, row, text_format) for row in rows_by_table.get(raw, [])
        )
        (tmp_path / f"{raw.name}.{text_format}").write_text(text)
    export = read_text_export(spark, str(tmp_path), text_format)
    assert export.line_counts == dict.fromkeys(EXPORTS, 0) | {DIM_DEVICE: 1}
    assert rows_of(export.lines[DIM_DEVICE]) == [(1, None, None, "")]
    reasons = Counter(rows_of(export.damaged.select("line_id", "failed_rules")))
    assert reasons == {(2, "unique:line_id"): 2, (None, "null:line_id"): 1}


def test_load_samples_each_table_once_and_never_calls_count(
    cluster_like, tmp_path, monkeypatch
):
    for table, raw in EXPORTS.items():
        rows = [(line_id, *row) for line_id, row in enumerate(HANDWRITTEN_ROWS[table])]
        (tmp_path / f"{raw.name}.json").write_text(
            "\n".join(record(raw, row, "json") for row in rows), "utf-8"
        )
    df_class, calls = type(cluster_like.range(0)), []
    count, sample = df_class.count, df_class.sample
    monkeypatch.setattr(
        df_class, "count", lambda df: calls.append("count") or count(df)
    )
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda *args, **kwargs: calls.append("sample") or sample(*args, **kwargs),
    )
    store = StarStore(cluster_like, str(tmp_path / "star"))
    load_text_export(store, str(tmp_path), "json")
    assert calls == ["sample"] * len(EXPORTS)
    assert_same_rows(rows_of(store.open().fact_view), HANDWRITTEN_ROWS[FACT_VIEW])


def test_load_fails_on_header_mismatch_or_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="must have the columns"):
        read(
            spark,
            tmp_path,
            DEVICES,
            "csv",
            b"line_id,device_id,os,device_type\n1,1,Alpha,TV\n",
        )
    with pytest.raises(SchemaError, match="raw_user is missing"):
        load_text_export(
            StarStore(spark, str(tmp_path / "star")), str(tmp_path), "json"
        )
    assert not (tmp_path / "star").exists()


def test_views_of_malformed_user_are_rejected_and_valid_reload_clears_quarantine(
    spark, tmp_path
):
    for table, raw in EXPORTS.items():
        rows = [(line_id, *row) for line_id, row in enumerate(HANDWRITTEN_ROWS[table])]
        (tmp_path / f"{raw.name}.json").write_text(
            "\n".join(record(raw, row, "json") for row in rows), "utf-8"
        )
        (tmp_path / f"{raw.name}.csv").mkdir()
        text = "\n".join(record(raw, row, "csv") for row in rows).replace(
            '"Rui"', '"Rui'
        )
        (tmp_path / f"{raw.name}.csv" / "part.gz").write_bytes(
            gzip.compress(text.encode())
        )
    store = StarStore(spark, str(tmp_path / "star"))
    report = {
        name: counts
        for name, *counts in rows_of(load_text_export(store, str(tmp_path), "csv"))
    }
    assert (report["dim_user"], report["fact_view"], report["dim_date"]) == (
        [4, 0, 1],
        [6, 1, 0],
        [5, 0, 0],
    )
    (malformed,) = store.quarantined(DAMAGED_RECORDS).collect()
    assert malformed.table_name == "raw_user" and malformed.file.endswith(
        "raw_user.csv/part.gz"
    )
    assert (
        store.quarantined(EXPORTS[FACT_VIEW]).first().failed_rules
        == "reference:user_id"
    )

    main(["load", "--input", str(tmp_path), "--star", store.folder, "--format", "json"])
    for table, rows in HANDWRITTEN_ROWS.items():
        assert_same_rows(rows_of(store.open().table(table)), rows)
    assert store.quarantined(DAMAGED_RECORDS).isEmpty()
