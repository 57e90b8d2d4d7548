"""Tests for building, storing and updating the catalog."""

import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col

from classreel.operators.catalog import seed_ratings
from classreel.plans import catalog, tags
from classreel.plans.outputs import Outputs
from classreel.sources.tables import MissingColumnsError
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    to_sorted_tuples,
    write_tables,
)


def expected_documents(data_dir, **tables):
    """Build catalog documents from ``tables`` with the SQL definition and return them keyed by id."""
    return {
        row[0]: row
        for row in run_sql_definition(write_tables(data_dir, **tables), "catalog_build")
    }


def talks_file(*lines):
    return (0, "talks", "\n".join(["id,slug,title,speakers,url", *lines]))


def test_build_quarantines_rejected_rows_and_reports_unmapped_tags(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        talks=[("1", "a", None, "x", None)] * 2
        + [("1", None, "s", "x", None)] * 3
        + [(None, "b", None, None, None)],
        talk_details=[
            ("1", "z  z", None, None),
            ("1", " z z", None, None),
            ("1", "zz", "1", None),
        ],
        talk_images=[("1", None), ("1", "i")],
        talk_tags=[(None, "misc"), ("1", None), ("1", "rome")],
        taxonomy=[(0, "history", "rome")],
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    for file_format in ("parquet", "json"):
        catalog_df = catalog.catalog_build(spark, data_dir, outputs.folder, file_format)
        assert_same_rows(
            catalog_df,
            [
                (
                    "1",
                    "a",
                    None,
                    "x",
                    None,
                    "z z",
                    None,
                    None,
                    "i",
                    ["rome"],
                    ["history"],
                    None,
                )
            ],
        )
        assert_same_rows(outputs["catalog"].read(), catalog_df)
    assert_same_rows(
        outputs["set_aside"]
        .read()
        .select(
            "dataset", "reason", coalesce("speakers", "description", "tag"), "copies"
        ),
        [
            ("talks", "losing_version", "s", 3),
            ("talks", "null_id", None, 1),
            ("talk_details", "losing_version", "zz", 1),
            ("talk_images", "losing_version", None, 1),
            ("talk_tags", "null_id", "misc", 1),
        ],
    )
    assert_same_rows(outputs["unmapped_tags"].read(), [(None, 1, 2), ("misc", 1, 2)])


def test_build_fails_when_export_is_missing_required_column(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pq.read_table(tmp_path / "talk_images.parquet").drop("url"),
        tmp_path / "talk_images.parquet",
    )
    with pytest.raises(MissingColumnsError, match="url"):
        catalog.catalog_build(spark, data_dir)


def test_rated_catalog_adds_only_rating_columns(spark, awkward_dir):
    rated = catalog.rated_catalog_build(spark, awkward_dir)
    assert_same_rows(
        rated.drop("avg_rating", "num_votes"),
        run_sql_definition(awkward_dir, "catalog_build"),
    )
    expected = seed_ratings(spark.createDataFrame([("7",)], "_id string"))
    assert_same_rows(rated.filter("_id = '7'").select(expected.columns), expected)


def test_seed_ratings_are_uniform_independent_and_vary_by_seed(spark):
    talks = spark.range(20_000).selectExpr("string(id) AS _id")
    _, means, counts = zip(*to_sorted_tuples(seed_ratings(talks)))
    _, other_means, _ = zip(*to_sorted_tuples(seed_ratings(talks, seed=43)))
    assert set(means) == {tenths / 10 for tenths in range(10, 101)}
    assert set(counts) == set(range(51))
    assert statistics.mean(means) == pytest.approx(5.5, abs=0.07)
    assert statistics.mean(counts) == pytest.approx(25, abs=0.4)
    assert abs(statistics.correlation(means, counts)) < 0.03
    assert abs(statistics.correlation(means, other_means)) < 0.03


def test_builds_catalog_from_csv_files(spark, tmp_path):
    csv_contents = {
        "talks": 'id,slug,speakers,title,url\n1,a,s,"""t""",u\n',
        "talk_details": 'publishedAt,id,description,duration\np,1,"two\nlines",9\n',
        "talk_images": "id,url\n",
        "talk_tags": 'id,tag\n1,rome\n1,"\\"q\\""\n',
        "related_videos": "slug,id\na,1\n",
    }
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    data_dir = write_tables(tmp_path / "in", taxonomy=[(0, "history", "rome")])
    card = ("1", '"t"', "a", "u", "s", None)
    expected = (
        "1",
        "a",
        "s",
        '"t"',
        "u",
        "two lines",
        "9",
        "p",
        None,
        ['"q"', "rome"],
        ["history"],
        [card],
    )
    assert_same_rows(
        catalog.catalog_from_csv(spark, data_dir, csv_dir=str(tmp_path)), [expected]
    )


def test_upsert_is_idempotent(spark, small_dir, tmp_path):
    first, second = (
        catalog.catalog_upsert(spark, small_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second.drop("action"), first.drop("action"))
    assert_same_rows(second.select("action").distinct(), [("kept",), ("unchanged",)])


def test_refresh_after_upsert_matches_refresh_only(spark, tables_dir, tmp_path):
    catalog.catalog_upsert(spark, tables_dir, str(tmp_path))
    after_upsert, refresh_only = (
        catalog.catalog_refresh(spark, tables_dir, output_dir)
        for output_dir in (str(tmp_path), None)
    )
    assert_same_rows(after_upsert.drop("change_kind"), refresh_only.drop("change_kind"))


def test_upsert_preserves_ratings_and_format_and_does_not_store_action_column(
    spark, tmp_path
):
    talks = [(talk_id, talk_id, None, "old", None) for talk_id in "12"]
    data_dir = write_tables(
        tmp_path, talks=talks, export_files=[talks_file("2,2,new", "3,3,new")]
    )
    rated = catalog.rated_catalog_build(spark, data_dir, data_dir, file_format="json")
    catalog.catalog_upsert(spark, data_dir, data_dir)
    stored = Outputs(spark, data_dir)["catalog"]
    rating_columns = ["_id", "avg_rating", "num_votes"]
    assert (stored.latest().file_format, stored.read().columns) == (
        "json",
        rated.columns,
    )
    assert_same_rows(
        stored.read().select(rating_columns),
        [*to_sorted_tuples(rated.select(rating_columns)), ("3", None, None)],
    )


def test_taxonomy_change_propagates_to_all_stored_talks(spark, tmp_path):
    tables = {
        "talks": [(key, key, None, None, None) for key in "12"],
        "talk_tags": [("1", "x"), ("2", "x")],
    }
    tables["export_files"] = [talks_file("2,2,new"), (1, "talk_tags", "id,tag\n2,x")]
    data_dir = write_tables(tmp_path, **tables)
    catalog.catalog_build(spark, data_dir, data_dir)
    write_tables(tmp_path, **tables, taxonomy=[(0, "arte", "x")])
    assert_same_rows(
        tags.talk_subjects(spark, data_dir),
        [("1", ["arte"], False), ("2", ["arte"], False)],
    )
    catalog.catalog_refresh(spark, data_dir, data_dir)
    assert_same_rows(
        Outputs(spark, data_dir)["catalog"].read().select("subjects"), [(["arte"],)] * 2
    )


def test_rollout_adds_supported_tags_once_and_reports_recommendation_changes(
    spark, tmp_path
):
    tags_by_talk = {
        "1": "paint oil",
        "2": "paint oil",
        "3": "oil rare",
        "4": "rome oil",
        "5": "rare",
    }
    data_dir = write_tables(
        tmp_path,
        talks=[(key, key, None, None, None) for key in tags_by_talk],
        talk_tags=[
            (key, tag)
            for key, tag_names in tags_by_talk.items()
            for tag in tag_names.split()
        ],
        related_videos=[("1", "3"), ("1", "5")],
        talk_ratings=[("5", 9.0, 1)],
        taxonomy=[(0, "arte", "paint"), (1, "storia", "rome")],
    )
    fallback = ["Interdisciplinare"]
    expected = [
        ("1", ["arte"], ["arte"], "same", ["5", "3"], ["3", "5"]),
        ("2", ["arte"], ["arte"], "same", [], []),
        ("3", fallback, ["arte"], "rescued", [], []),
        ("4", ["storia"], ["arte", "storia"], "extended", [], []),
        ("5", fallback, fallback, "same", [], []),
    ]
    for _ in range(2):
        assert_same_rows(
            tags.taxonomy_rollout(
                spark, data_dir, data_dir, min_talks=2, min_share=0.6
            ),
            expected,
        )
    assert_same_rows(
        tags.talk_subjects(spark, data_dir).drop("is_fallback"),
        [(row[0], row[2]) for row in expected],
    )
    assert_same_rows(tags.unmapped_tags(spark, data_dir), [("rare", 2, 1)])


def test_refreshes_are_cumulative(spark, tmp_path):
    def refresh(name, line):
        data_dir = write_tables(
            tmp_path / name,
            talks=[(talk_id, f"s{talk_id}", None, "old", None) for talk_id in "123"],
            related_videos=[("3", "s1"), ("3", "s2")],
            export_files=[talks_file(line)],
        )
        refreshed = catalog.catalog_refresh(spark, data_dir, str(tmp_path / "out"))
        return refreshed.select(
            "title", col("related_videos_data.title").alias("cards"), "change_kind"
        )

    refresh("first", "1,s1,one")
    expected = [
        ("one", None, "same"),
        ("two", None, "updated"),
        ("old", ["one", "two"], "cards"),
    ]
    assert_same_rows(refresh("second", "2,s2,two"), expected)
    assert_same_rows(
        refresh("again", "2,s2,two"),
        [(title, cards, "same") for title, cards, _ in expected],
    )


def test_duration_quantiles_are_observed_values_within_rank_tolerance(
    spark, tables_dir
):
    durations = {}
    for *_, subjects, _, seconds in run_sql_definition(tables_dir, "talk_pages"):
        for subject in subjects if seconds is not None else []:
            durations.setdefault(subject, []).append(seconds)
    result = to_sorted_tuples(catalog.approx_duration_quantiles(spark, tables_dir))
    assert [row[:2] for row in result] == sorted(
        (subject, len(values)) for subject, values in durations.items()
    )
    for subject, count, *quantiles in result:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert value in durations[subject]
            assert (
                sum(duration <= value for duration in durations[subject])
                >= (probability - 0.005) * count
            )
            assert (
                sum(duration < value for duration in durations[subject])
                <= (probability + 0.005) * count
            )
