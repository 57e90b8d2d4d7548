"""Tests for the command-line interface."""

import json

import pytest

from classreel import cli
from classreel.plans.outputs import Outputs
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_job_receives_options_and_writes_output_tables(spark, small_dir, tmp_path):
    cli.main(
        [
            "watch_next",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--list-length",
            "2",
        ]
    )
    expected = [
        row for row in run_sql_definition(small_dir, "watch_next") if row[1] <= 2
    ]
    assert_same_rows(Outputs(spark, str(tmp_path))["watch_next"].read(), expected)


def test_report_is_written_under_job_name(spark, small_dir, tmp_path):
    cli.main(["unmapped_tags", "--input", small_dir, "--output", str(tmp_path)])
    assert_same_rows(
        Outputs(spark, str(tmp_path))["unmapped_tags"].read(),
        run_sql_definition(small_dir, "unmapped_tags"),
    )


def test_nested_config_fields_are_exposed_as_options(small_dir, tmp_path):
    cli.main(
        [
            "stream_rating_summary",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--batches",
            "2",
        ]
    )
    assert (
        len(
            list((tmp_path / "stream_rating_summary/checkpoint/commits").glob("[0-9]*"))
        )
        == 2
    )


def test_export_forwards_writer_options_to_sink(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "store")
    sink_dir = tmp_path / "target"
    sink = [
        "--sink-format",
        "parquet",
        "--sink-options",
        json.dumps({"path": str(sink_dir), "compression": "gzip"}),
    ]
    cli.main(
        [
            "catalog_documents_export",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            *sink,
        ]
    )
    assert list(sink_dir.glob("*.gz.parquet"))
    assert_same_rows(
        spark.read.parquet(str(sink_dir)),
        Outputs(spark, output_dir)["catalog_documents"].read(),
    )


@pytest.mark.parametrize(
    "sink",
    [["--sink-options", '{"path": "x"}'], ["--sink-format=json", "--sink-options=[]"]],
)
def test_invalid_sink_options_are_rejected_before_writing(awkward_dir, tmp_path, sink):
    with pytest.raises(ValueError, match="sink_options"):
        cli.main(
            [
                "catalog_documents_export",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
                *sink,
            ]
        )
    assert not list(tmp_path.iterdir())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
