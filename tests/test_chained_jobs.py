"""Tests that jobs sharing a directory read the outputs of upstream jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from classreel.jobs import JOBS
from classreel.plans import catalog, classrooms, publishing, ratings, teaching, votes
from classreel.plans.outputs import Outputs
from classreel.sources import schemas
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_tables,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def folder(awkward_dir, tmp_path):
    """Return a writable copy of the edge-case tables."""
    return write_tables(tmp_path / "shared", **read_tables(awkward_dir))


@pytest.fixture(scope="module")
def catalog_only_dir(spark, awkward_dir, tmp_path_factory):
    """Return a copy of the edge-case tables with a stored catalog in place of the five exports."""
    non_export_tables = {
        name: rows
        for name, rows in read_tables(awkward_dir).items()
        if name not in schemas.EXPORTS
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("catalog-only"), **non_export_tables
    )
    catalog.catalog_build(spark, awkward_dir, data_dir)
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "watch_next",
        "watch_next_requests",
        "talk_subjects",
        "talk_detail_lookup",
        "talk_document_lookup",
        "talk_stats_lookup",
        "search_talks",
        "tag_subject_suggestions",
        "subject_year_profile",
        "class_home_feed",
    ],
)
def test_stored_catalog_gives_same_results_as_exports(
    spark, awkward_dir, catalog_only_dir, name
):
    assert_same_rows(
        JOBS[name](spark, catalog_only_dir), run_sql_definition(awkward_dir, name)
    )


def test_temporarily_missing_talk_keeps_its_rating(spark, tmp_path):
    requests = [
        (seq, None, "submit_rating", None, f'{{"id":{seq},"rating":9}}')
        for seq in (1, 2)
    ]
    for count, expected in [
        (1, [("1", 9.0, 1, 1)]),
        (2, [("1", 9.0, 1, 0), ("2", 7.0, 2, 1)]),
    ]:
        talks = [(talk_id, None, None, None, None) for talk_id in "12"[:count]]
        data_dir = write_tables(
            tmp_path,
            talks=talks,
            talk_ratings=[("2", 5.0, 1)],
            write_requests=requests[:count],
        )
        assert_same_rows(ratings.submit_ratings(spark, data_dir, data_dir), expected)


def test_class_views_reflect_stored_classrooms(spark, folder, tmp_path):
    replaced = [
        row[:-1]
        for row in to_sorted_tuples(
            classrooms.replace_classrooms(spark, folder, folder)
        )
    ]
    expected = run_sql_definition(
        write_tables(tmp_path / "after", classrooms=replaced), "latest_assignments"
    )
    assert expected != run_sql_definition(folder, "latest_assignments")
    assert_same_rows(teaching.latest_assignments(spark, folder), expected)


def test_summaries_include_appended_votes(spark, folder):
    responses = to_sorted_tuples(
        votes.log_vote_append(spark, folder, folder).filter("total_votes IS NOT NULL")
    )
    latest_responses = {
        talk_id: (talk_id, mean, count) for _, talk_id, *_, mean, count in responses
    }
    assert set(latest_responses.values()) < set(
        to_sorted_tuples(votes.rating_summary(spark, folder))
    )


def write_csv_exports(csv_dir, talks, links=""):
    csv_contents = {
        "talks": f"id,slug,title,speakers,url\n{talks}",
        "talk_details": "id,description,duration,publishedAt\n1,,,2020-01-01",
        "talk_images": "id,url",
        "talk_tags": "id,tag",
        "related_videos": f"id,slug\n{links}",
    }
    csv_dir.mkdir()
    for name, text in csv_contents.items():
        (csv_dir / f"{name}.csv").write_text(text)
    return str(csv_dir)


def test_reads_csv_exports_and_taxonomy_from_input_dir(spark, tmp_path):
    data_dir = write_csv_exports(tmp_path / "in", "1,a,One\n2,b,Two")
    Path(data_dir, "talk_tags.csv").write_text("tag,id\nrome,1\nlogic,1")
    Path(data_dir, "taxonomy.csv").write_text(
        "tag,subject,subject_ord\nrome,history,10\nlogic,maths,9"
    )
    expected = [("1", ["maths", "history"], False), ("2", ["Interdisciplinare"], True)]
    assert_same_rows(JOBS["talk_subjects"](spark, data_dir), expected)


def test_pipeline_bootstraps_from_only_csv_files_taxonomy_and_requests(spark, tmp_path):
    vote = (1, None, "submit_rating", None, '{"id":"2","rating":10}')
    source_dir = write_tables(tmp_path / "source", write_requests=[vote])
    data_dir = tmp_path / "shared"
    data_dir.mkdir()
    for name in ("taxonomy", "write_requests"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"), data_dir / f"{name}.parquet"
        )
    data_dir = str(data_dir)

    initial_csv_dir = write_csv_exports(
        tmp_path / "first", "1,a,One\n2,b,Two", links="1,b"
    )
    seeded = catalog.rated_catalog_build(
        spark, data_dir, data_dir, csv_dir=initial_csv_dir
    )
    (_, *unchanged_rating), (_, mean, count) = to_sorted_tuples(
        seeded.select("_id", "avg_rating", "num_votes")
    )
    catalog.catalog_refresh(
        spark, data_dir, data_dir, write_csv_exports(tmp_path / "later", "2,b,Renamed")
    )
    updated_rating = [round((mean * count + 10) / (count + 1), 1), count + 1]

    recommendations = publishing.watch_next_from_catalog(spark, data_dir, data_dir)
    assert_same_rows(
        recommendations.select("source_id", "title", "rating"),
        [("1", "Renamed", updated_rating[0])],
    )

    publishing.catalog_documents_export(spark, data_dir, data_dir)
    files = Path(Outputs(spark, data_dir)["catalog_documents"].latest().path).glob(
        "part-*"
    )
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    first_doc, second_doc = map(json.loads, lines)
    assert [
        [doc["avg_rating"], doc["num_votes"]] for doc in (first_doc, second_doc)
    ] == [unchanged_rating, updated_rating]
    assert first_doc["publishedAt"] == "2020-01-01"
    assert first_doc["related_videos_data"] == [
        {"id": "2", "title": "Renamed", "slug": "b"}
    ]
    assert "related_videos_data" not in second_doc


def test_refresh_preserves_upserted_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "shared",
        talks=[("1", "a", None, "Old", None), ("2", "b", None, "Two", None)],
    )
    catalog.catalog_upsert(
        spark,
        data_dir,
        data_dir,
        write_csv_exports(tmp_path / "first", "1,a,New", links="1,b"),
    )
    refreshed = catalog.catalog_refresh(
        spark, data_dir, data_dir, write_csv_exports(tmp_path / "later", "2,b,Renamed")
    )
    assert_same_rows(
        refreshed.selectExpr(
            "title", "related_videos_data.title AS cards", "change_kind"
        ),
        [("New", ["Renamed"], "cards"), ("Renamed", None, "updated")],
    )
