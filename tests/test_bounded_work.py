"""Tests that jobs bound shuffle volume, storage and per-task memory without changing their results.

All test data is synthetic.
"""

import random
from itertools import count

import duckdb
import pytest

from classreel.operators import skew, vote_reports
from classreel.operators.learning import cosines, effects, similar_tags, student_picks
from classreel.operators.network import communities, links
from classreel.plans import catalog, models
from classreel.plans.tags import taxonomy_rollout
from classreel.sources.versioned import VersionedTable
from classreel.sources.workspace import materialize
from tests import test_learning as learned
from tests.support import (
    assert_same_rows,
    executed_plan,
    to_sorted_tuples,
    write_tables,
)
from tests.test_chained_jobs import write_csv_exports


def test_description_similarity_returns_exact_top_k_with_small_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cosines, "BLOCK_WORDS", 300)
    rng = random.Random(0)
    words = [first + second for first in "abcdefghijkl" for second in "mnopqrstuvwx"]
    texts = [
        " ".join(rng.choices(words, [1 / n for n in range(1, 145)], k=8))
        for _ in range(120)
    ]
    texts += [texts[0]] * 9 + ["alone"]
    data_dir = write_tables(
        tmp_path,
        talks=[(str(talk), None, None, None, None) for talk in range(len(texts))],
        talk_details=[(str(talk), text, None, None) for talk, text in enumerate(texts)],
    )
    similarity = learned.compute_description_similarities(data_dir)
    actual = learned.validate_ranked_similarities(
        models.similar_talks_by_description(spark, data_dir), similarity
    )
    assert actual == {
        source: pytest.approx(values)
        for source, values in learned.top_six_similarities(similarity).items()
    }


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each ``VersionedTable`` write, keyed by table name."""
    plans, original_write = {}, VersionedTable.write

    def spy_write(table, df, **options):
        plans.setdefault(table.path.rpartition("/")[2], []).append(executed_plan(df))
        return original_write(table, df, **options)

    monkeypatch.setattr(VersionedTable, "write", spy_write)
    return plans


def test_prunes_talk_pairs_sharing_only_their_rarest_tag(spark, monkeypatch):
    tags_by_talk = {
        "one": ["rare", *"abcde"],
        "copy": ["rare", *"abcde"],
        "other": ["rare", *"fghij"],
    }
    tags_by_talk |= {f"linked{n}": [*"abcdefghij", *"klmnopqrst"] for n in range(4)}
    tags = spark.createDataFrame(
        [(talk, tag) for talk, talk_tags in tags_by_talk.items() for tag in talk_tags],
        ["id", "tag"],
    )
    candidates = spark.createDataFrame(
        [(f"linked{n}", "one") for n in range(4)], ["source_id", "id"]
    )
    scored_pairs = set()
    original_consider = similar_tags._TopMatches.consider

    def spy_consider(top_matches, pairs):
        scored_pairs.update(
            to_sorted_tuples(pairs.filter("source_id != id").select("source_id", "id"))
        )
        original_consider(top_matches, pairs)

    monkeypatch.setattr(similar_tags._TopMatches, "consider", spy_consider)
    result = similar_tags.similar_by_tags(
        tags.select("id").distinct(), tags, candidates, list_length=1
    )
    assert_same_rows(result, [("one", "copy", 1, 1.0), ("copy", "one", 1, 1.0)])
    assert scored_pairs == {("one", "copy"), ("copy", "one")}


def test_prepartitioned_join_avoids_reshuffle_and_splits_hot_key(
    spark, large_table_plans
):
    skewed_df = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", "id")
    lookup_df = spark.range(2500).selectExpr("id AS key", "-id AS value")
    with skew.Placed(skewed_df, "key") as partitioned:
        joined = partitioned.lookup(lookup_df)
        assert_same_rows(joined, skewed_df.join(lookup_df, "key"))
        assert (
            executed_plan(joined)
            .partition("\n+- == Initial Plan ==")[0]
            .count("ENSURE_REQUIREMENTS")
            == 1
        )
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in to_sorted_tuples(
                        joined.selectExpr("key", "spark_partition_id()")
                    )
                    if key == 0
                }
            )
            > 1
        )


def test_prepartitioning_edges_does_not_change_communities(
    spark, monkeypatch, large_table_plans
):
    pairs = [
        (f"{group}{i}", f"{group}{j}")
        for group in "ab"
        for i in range(4)
        for j in range(i)
    ]
    edges = links.symmetrize_links(
        spark.createDataFrame([*pairs, ("a0", "b0")], ["source", "target"])
    )
    edges = materialize(
        communities._with_degrees(edges.selectExpr("*", "1L AS weight")), "edges"
    )
    levels = [
        communities._GraphLevel(edges, is_small, 26, 1.0, 0.002, count())
        for is_small in (True, False)
    ]
    (small_result, expected), (large_result, actual) = (
        level.settle(level.singletons(), 0.9, True) for level in levels
    )
    assert_same_rows(large_result, small_result)
    assert actual == pytest.approx(expected) and actual > 0


def test_recommendations_return_exact_top_k_when_pages_are_replicated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(student_picks, "PAGE_READERS", 3)
    monkeypatch.setattr(skew, "TASK_ROWS", 30)
    rng = random.Random(0)
    votes = [
        (n, str(rng.randrange(20)), f"s{n % 12}", float(rng.randint(1, 10)), None)
        for n in range(80)
    ]
    data_dir = write_tables(
        tmp_path,
        talks=[(str(talk), None, None, None, None) for talk in range(20)],
        vote_log=votes,
    )
    scores = learned.brute_force_scores(data_dir)
    result = models.student_recommendations(spark, data_dir).toDF(
        "source_id", "rank", "id", "similarity", "reason"
    )
    expected = {
        student: pytest.approx(values)
        for student, values in learned.top_six_similarities(scores).items()
    }
    assert learned.validate_ranked_similarities(result, scores) == expected


def test_refresh_merges_once_and_applies_stored_rating_to_new_talk(
    spark, tmp_path, stored_plans
):
    data_dir = write_tables(
        tmp_path / "in",
        talks=[("1", "a", None, "Old", None)],
        talk_ratings=[("2", 7.5, 2)],
    )
    updates_dir = write_csv_exports(tmp_path / "later", "2,b,New")
    result = catalog.catalog_refresh(
        spark, data_dir, str(tmp_path / "store"), updates_dir
    )
    assert_same_rows(
        result.select("_id", "avg_rating", "change_kind"),
        [("1", None, "same"), ("2", 7.5, "new")],
    )
    assert "Exchange" not in executed_plan(result) + stored_plans["catalog"][-1]


def test_effects_are_fitted_without_student_ids_and_mapped_back(
    spark, large_table_plans
):
    votes = spark.createDataFrame(
        [("t", "kind", 9.0), ("t", "strict", 3.0)], ["talk_id", "student_id", "rating"]
    )
    fitted = effects.fit_effects(votes, penalty=2.0)
    assert "student_id" not in fitted.cells.columns
    assert_same_rows(
        fitted.students.select("student_id", "student_effect"),
        [("kind", 1.0), ("strict", -1.0)],
    )


def test_rollout_does_not_reshuffle_documents_on_write(spark, tmp_path, stored_plans):
    data_dir = write_tables(
        tmp_path / "in",
        talks=[("1", "a", None, None, None)],
        talk_tags=[("1", "x")],
        taxonomy=[(0, "art", "x")],
    )
    result = taxonomy_rollout(spark, data_dir, str(tmp_path / "store"))
    assert_same_rows(result, [("1", ["art"], ["art"], "same", [], [])])
    assert ["rangepartitioning" in plan for plan in stored_plans["catalog"]] == [
        False,
        False,
    ]


def test_upsert_merges_once(spark, tmp_path, stored_plans):
    data_dir = write_tables(tmp_path / "in", talks=[("1", "a", None, "Old", None)])
    updates_dir = write_csv_exports(tmp_path / "later", "2,b,New")
    result = catalog.catalog_upsert(
        spark, data_dir, str(tmp_path / "store"), updates_dir
    )
    assert_same_rows(
        result.select("_id", "title", "action"),
        [("1", "Old", "kept"), ("2", "New", "inserted")],
    )
    assert "Exchange" not in executed_plan(result) + stored_plans["catalog"][-1]


def test_sessionization_partition_count_scales_with_vote_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    columns = (
        "string(id % 100) AS student_id",
        "'t' AS talk_id",
        "5D AS rating",
        "timestamp_seconds(id) AS voted_at",
    )
    sessions = vote_reports.sessionize_votes(spark.range(1300).selectExpr(*columns))
    assert sessions.rdd.getNumPartitions() == 130
    assert_same_rows(
        sessions.select("student_id", "total_votes"),
        [(str(student), 13) for student in range(100)],
    )


def test_adjusted_ratings_shuffles_votes_once_per_key_and_unpersists(
    spark, monkeypatch, large_table_plans
):
    rng, partitioned = random.Random(0), []
    votes = [
        (str(rng.randrange(5)), str(rng.randrange(9)), float(rng.randint(1, 10)))
        for _ in range(60)
    ]

    def spy_placed(df, key):
        partitioned.append(skew.Placed(df, key))
        return partitioned[-1]

    monkeypatch.setattr(effects, "Placed", spy_placed)
    result = to_sorted_tuples(
        effects.adjusted_ratings(
            spark.createDataFrame(votes, ["talk_id", "student_id", "rating"])
        )
    )
    expected = learned.exact_adjusted_ratings(votes)
    assert {talk: rating for talk, _, rating in result} == pytest.approx(
        expected, abs=0.004
    )
    assert [table._rows.is_cached for table in partitioned] == [False, False]


def test_adjusted_ratings_shuffles_student_ids_once(
    spark, large_table_plans, working_tables
):
    rng = random.Random(0)
    votes = [
        (str(rng.randrange(5)), f"s{n % 1000}", float(rng.randint(1, 10)))
        for n in range(2000)
    ]
    result = to_sorted_tuples(
        effects.adjusted_ratings(
            spark.createDataFrame(votes, ["talk_id", "student_id", "rating"])
        )
    )
    expected = learned.exact_adjusted_ratings(votes)
    assert {talk: rating for talk, _, rating in result} == pytest.approx(
        expected, abs=0.004
    )
    plan_lines = [line for plan, _ in working_tables for line in plan.splitlines()]
    assert sum("Exchange" in line and "student_id" in line for line in plan_lines) == 1


def test_hot_key_students_skip_grouping_and_get_same_effects(spark, large_table_plans):
    rng = random.Random(0)
    students = [*(f"s{n % 40}" for n in range(80)), *["busy", "busier", "busier"] * 100]
    votes = [
        (str(rng.randrange(9)), student, float(rng.randint(1, 10)))
        for student in students
    ]
    fitted = effects.fit_effects(
        spark.createDataFrame(votes, ["talk_id", "student_id", "rating"])
    )
    expected = learned.exact_adjusted_ratings(votes)
    assert {
        talk: fitted.mean + effect for talk, _, effect in to_sorted_tuples(fitted.talks)
    } == pytest.approx(expected, abs=0.004)
    student_rows = to_sorted_tuples(fitted.students)
    assert sorted(student for student, *_ in student_rows) == sorted(set(students))
    assert {
        student for student, surrogate_key, _ in student_rows if surrogate_key < 0
    } >= {"busy", "busier"}
    for student, _, effect in student_rows:
        residuals = [
            rating - expected[talk] for talk, voter, rating in votes if voter == student
        ]
        assert effect == pytest.approx(
            sum(residuals) / (len(residuals) + effects.L2_PENALTY), abs=0.004
        )
