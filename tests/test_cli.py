"""End-to-end CLI tests, from loading an export to publishing results."""

import os
import time

import pyarrow.parquet as pq
import pytest

from tests.comparing import fetch_rows
from tests.tables import append_feed_file, form, signup_form
from viewmart.cli import available_queries, main
from viewmart.model import SUBMISSIONS


def test_star_schema_workflow_end_to_end(spark, hand_folder, tmp_path, capsys):
    star_dir, input_dir, output_dir = (
        str(tmp_path / name) for name in ("star", "inbox", "out")
    )
    main(["adopt", "--input", hand_folder, "--star", star_dir])
    append_feed_file(
        tmp_path / "inbox", SUBMISSIONS, [form(1), signup_form(2), form(3, rating="9")]
    )
    main(["append", "--input", input_dir, "--star", star_dir])
    assert "accepted 2, rejected 1, 9 views stored" in capsys.readouterr().out
    main(["retry", "--star", star_dir])
    assert "recovered 0, still rejected 1" in capsys.readouterr().out

    append_feed_file(tmp_path / "inbox", SUBMISSIONS, [form(4, user_id=6)])
    main(["ingest", "--input", input_dir, "--star", star_dir, "--output", output_dir])
    main(["summarize", "--star", star_dir, "--output", output_dir])
    assert fetch_rows(output_dir, "SELECT sum(view_count) FROM title_month_totals") == [
        (10,)
    ]

    main(
        [
            "reports",
            "--star",
            star_dir,
            "--output",
            output_dir,
            "--only",
            "top_titles",
            "--format",
            "csv",
        ]
    )
    (report,) = (tmp_path / "out" / "top_titles").glob("*.csv")
    assert report.read_text(encoding="utf-8").splitlines()[:2] == [
        "title_id,title,genre,view_count",
        "1,Alfa,Ação,6",
    ]

    capsys.readouterr()
    main(
        [
            "follow",
            "reject_monitor",
            "--input",
            input_dir,
            "--star",
            star_dir,
            "--output",
            output_dir,
        ]
    )
    assert "0.25" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [["append"], ["append", "--by-month"], ["ingest", "--files-per-batch", "1"]],
)
def test_all_ingest_modes_accept_forms_from_new_account(
    spark, hand_folder, tmp_path, command
):
    star_dir = str(tmp_path / "star")
    main(["adopt", "--input", hand_folder, "--star", star_dir])
    append_feed_file(
        tmp_path, SUBMISSIONS, [form(1, user_id=6), signup_form(2), form(3, user_id=6)]
    )
    os.utime(tmp_path / "submissions.parquet" / "000.parquet", (time.time() - 60,) * 2)
    append_feed_file(tmp_path, SUBMISSIONS, [form(4, "2026-02-02", user_id=6)])
    output_args = ["--output", str(tmp_path / "out")] * (command[0] == "ingest")
    main([*command, "--input", str(tmp_path), "--star", star_dir, *output_args])
    assert dict(
        fetch_rows(star_dir, "SELECT view_id, user_id FROM fact_view WHERE view_id > 7")
    ) == {8: 6, 9: 6, 10: 6}


def test_rebuild_lists_batch_directories_from_previous_load(
    spark, tiny_folder, tmp_path, capsys
):
    main(["load", "--input", tiny_folder, "--star", str(tmp_path / "star")])
    assert "batch=" not in capsys.readouterr().out
    main(["rebuild", "--input", tiny_folder, "--output", str(tmp_path)])
    captured = capsys.readouterr()
    assert "count their rows too" in captured.err
    batch_dirs = {line for line in captured.out.splitlines() if "batch=" in line}
    assert batch_dirs and batch_dirs == set(
        map(str, tmp_path.glob("star/**/*.parquet/batch=0"))
    )


def test_run_accepts_only_supported_query_parameters(spark, hand_folder, tmp_path):
    path_args = ["--star", hand_folder, "--output", str(tmp_path)]
    main(["run", "titles_in_genre", "--genre", "Drama", *path_args])
    assert set(pq.read_table(tmp_path / "titles_in_genre")["genre"].to_pylist()) == {
        "Drama"
    }
    main(["run", "best_rated_titles", "--k", "1", "--min-ratings", "1", *path_args])
    main(["run", "weighted_sample", "--n", "3", "--seed", "7", *path_args])
    assert [
        pq.read_table(tmp_path / name).num_rows
        for name in ("best_rated_titles", "weighted_sample")
    ] == [1, 3]
    with pytest.raises(SystemExit, match="top_titles takes k, not genre"):
        main(["run", "top_titles", "--genre", "Drama", *path_args])


def test_query_prints_preview(spark, hand_folder, capsys):
    main(["query", "kpi_totals", "--input", hand_folder])
    assert "28.6" in capsys.readouterr().out


def test_missing_input_exits_with_message_instead_of_traceback(spark, tmp_path):
    with pytest.raises(SystemExit, match="raw_user is missing"):
        main(["load", "--input", str(tmp_path), "--star", str(tmp_path / "star")])
    assert not any(tmp_path.iterdir())


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in available_queries())
