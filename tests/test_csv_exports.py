"""Tests for the three CSV dialects and landing files. The malformed files are synthetic test data."""

import random

import pytest

from classreel.sources import csv_exports
from classreel.sources.tables import MissingColumnsError
from tests.support import assert_same_rows

DETAILS_HEADER = "id,description,duration,publishedAt"


def test_read_export_raises_on_missing_required_columns(spark, tmp_path):
    (tmp_path / "tags.csv").write_text("id,label\n1,a\n")
    with pytest.raises(MissingColumnsError, match="tag"):
        csv_exports.read_export(spark, str(tmp_path / "tags.csv"), "talk_tags")


def test_read_csv_table_handles_different_column_order_per_file(spark, tmp_path):
    file_contents = {
        "a [1].csv": "id,tag\n1,x\n",
        "b%20.csv": "\ntag,more,id\r\ny,,2\r\n",
        "c": "id,tag\n3,z",
        "d": "",
    }
    (tmp_path / "talk_tags.csv").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "talk_tags.csv" / name).write_text(text)
    assert_same_rows(
        csv_exports.read_csv_table(spark, str(tmp_path), "talk_tags"),
        list(zip("123", "xyz")),
    )
