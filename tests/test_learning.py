"""Tests for models and similarity searches, validated against exact solutions and held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from classreel.operators.learning import (
    effects,
    similar_descriptions,
    similar_tags,
    student_picks,
    subject_model,
    topics,
    vote_model,
)
from classreel.plans import models
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_tables,
    records,
    to_sorted_tuples,
    write_tables,
)

APRIL = datetime(2026, 4, 1, tzinfo=UTC)


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value, *_ in pairs:
        groups[key].add(value)
    return groups


def load_descriptions(folder):
    return {
        row[0]: row[5] for row in run_sql_definition(folder, "talk_pages") if row[5]
    }


def load_labels(folder):
    descriptions = load_descriptions(folder)
    subjects = run_sql_definition(folder, "talk_subjects")
    return {
        talk: names
        for talk, names, is_fallback in subjects
        if talk in descriptions and not is_fallback
    }


def majority_class_share(labels):
    return max(
        Counter(name for names in labels.values() for name in names).values()
    ) / len(labels)


def exact_adjusted_ratings(votes):
    mean = np.mean([rating for _, _, rating in votes])
    effect_index = {
        key: i
        for i, key in enumerate(
            {(factor, vote[factor]) for vote in votes for factor in (0, 1)}
        )
    }
    normal_matrix = 5.0 * np.eye(len(effect_index))
    rhs = np.zeros(len(effect_index))
    for talk, student, rating in votes:
        indices = [effect_index[0, talk], effect_index[1, student]]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += rating - mean
    solution = np.linalg.solve(normal_matrix, rhs)
    return {
        entity_id: mean + solution[i]
        for (factor, entity_id), i in effect_index.items()
        if factor == 0
    }


def test_adjusted_ratings_approximate_exact_solution(spark, tables_dir):
    votes = [
        row[1:4] for row in run_sql_definition(tables_dir, "valid_votes") if row[2]
    ]
    result = to_sorted_tuples(models.bias_adjusted_ratings(spark, tables_dir))
    assert {talk: count for talk, count, _ in result} == Counter(
        talk for talk, _, _ in votes
    )
    assert {talk: rating for talk, _, rating in result} == pytest.approx(
        exact_adjusted_ratings(votes), abs=0.004
    )


def test_effects_converge_with_votes_skewed_to_one_student_and_talk(spark):
    rng = random.Random(0)
    votes = [
        (str(rng.randrange(9)), str(rng.randrange(30)), float(rng.randint(1, 10)))
        for _ in range(400)
    ]
    votes += [("0", "0", 10.0)] * 5000
    result = to_sorted_tuples(
        effects.adjusted_ratings(
            spark.createDataFrame(votes, ["talk_id", "student_id", "rating"])
        )
    )
    assert {talk: rating for talk, _, rating in result} == pytest.approx(
        exact_adjusted_ratings(votes), abs=0.004
    )


def test_vote_model_beats_mean_baseline_and_handles_cold_start(
    spark, sample_dir, tmp_path
):
    votes = [
        row
        for row in run_sql_definition(sample_dir, "valid_votes")
        if row[2] and row[4]
    ]
    train_mean = np.mean([row[3] for row in votes if row[4] < APRIL])
    result = to_sorted_tuples(models.vote_prediction(spark, sample_dir, str(tmp_path)))
    held_out = [
        (seq, student, talk, rating)
        for seq, talk, student, rating, voted_at, _ in votes
        if voted_at >= APRIL
    ]
    assert [row[:4] for row in result] == held_out

    actual, predicted = np.array([row[3:] for row in result]).T
    rmses = [
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, train_mean)
    ]
    assert rmses[0] < 0.72 * rmses[1]
    assert 1 <= predicted.min() and predicted.max() <= 10
    outputs = Outputs(spark, str(tmp_path))
    assert list(outputs["vote_model_errors"].read().first()) == pytest.approx(
        [len(result), *rmses]
    )
    unseen_df = spark.createDataFrame([("new", "new")], ["student_id", "talk_id"])
    assert vote_model.predict_ratings(outputs["vote_model"].read(), unseen_df).first()[
        2
    ] == pytest.approx(train_mean)


def test_held_out_ratings_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = read_tables(awkward_dir)
    tables["vote_log"] = [
        (
            seq,
            talk,
            student,
            11 - rating if rating and voted_at and voted_at >= APRIL else rating,
            voted_at,
        )
        for seq, talk, student, rating, voted_at in tables["vote_log"]
    ]
    original_df, perturbed_df = (
        models.vote_prediction(spark, folder)
        for folder in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(original_df.drop("rating"), perturbed_df.drop("rating"))


def test_every_student_gets_a_full_list_of_known_unrated_talks(
    spark, awkward_dir, split_hot_keys
):
    talks = {talk for (talk,) in run_sql_definition(awkward_dir, "talk_ids")}
    rated = group_by_key(
        (voter, talk)
        for _, talk, voter, *_ in run_sql_definition(awkward_dir, "valid_votes")
        if voter
    )
    result = to_sorted_tuples(models.student_recommendations(spark, awkward_dir))
    for student in set(rated) | {
        member for _, member in run_sql_definition(awkward_dir, "class_members")
    }:
        rows = [row for row in result if row[0] == student]
        assert [row[1] for row in rows] == list(
            range(1, min(6, len(talks - rated[student])) + 1)
        )
        assert len({row[2] for row in rows} & (talks - rated[student])) == len(rows)


def brute_force_scores(folder):
    """Return each student's score for every talk they have not rated, without truncating candidate lists."""
    talks = [talk for (talk,) in run_sql_definition(folder, "talk_ids")]
    ratings = defaultdict(list)
    last_seq = {}
    votes = [row for row in run_sql_definition(folder, "valid_votes") if row[2]]
    for seq, talk, student, rating, *_ in votes:
        if talk in talks:
            ratings[student, talk].append(rating)
            last_seq[student, talk] = seq
    mean_ratings = {pair: np.mean(values) for pair, values in ratings.items()}
    rated = group_by_key(mean_ratings)
    classes = group_by_key(
        row[::-1] for row in run_sql_definition(folder, "class_members")
    )
    students = {row[2] for row in votes} | set(classes)
    global_mean = np.mean(list(mean_ratings.values()))
    baselines = {
        student: np.mean(
            [mean_ratings[student, talk] for talk in rated_talks] + [global_mean] * 5
        )
        for student, rated_talks in rated.items()
    }
    voter_counts = Counter(talk for _, talk in mean_ratings)
    like_counts = Counter(
        talk
        for (student, talk), rating in mean_ratings.items()
        if rating >= baselines[student]
    )

    cohorts = {
        student: {
            ("class", class_id): 1 / len(classes[student])
            for class_id in classes[student]
        }
        for student in students
    }
    cohort_sizes, interest = Counter(), Counter()
    for student, weights in cohorts.items():
        if rated[student]:
            weights[
                "favourite",
                max(
                    (mean_ratings[student, talk], last_seq[student, talk], talk)
                    for talk in rated[student]
                )[2],
            ] = 1
        cohort_sizes.update(weights)
        interest.update(
            {
                (cohort, talk): weight
                for cohort, weight in weights.items()
                for talk in rated[student]
            }
        )
    interest.update(
        {
            (("class", class_id), video): 2
            for class_id, video in run_sql_definition(folder, "class_videos")
        }
    )

    def compute_score(student, talk):
        share = max(
            [
                0,
                *(
                    (interest[cohort, talk] - 1) / (cohort_sizes[cohort] + 5)
                    for cohort in cohorts[student]
                ),
            ]
        )
        return (
            (share + (voter_counts[talk] + 1) / (len(students) + 5))
            * (like_counts[talk] + 2.5)
            / (voter_counts[talk] + 5)
        )

    return {
        student: {
            talk: compute_score(student, talk)
            for talk in talks
            if talk not in rated[student]
        }
        for student in students
    }


def test_recommendations_match_brute_force_top_scores(
    spark, awkward_dir, large_table_plans, monkeypatch
):
    monkeypatch.setattr(student_picks, "BLOCK_PAGES", 2)
    scores = brute_force_scores(awkward_dir)
    result = models.student_recommendations(spark, awkward_dir).toDF(
        "source_id", "rank", "id", "similarity", "reason"
    )
    expected = {
        student: pytest.approx(values)
        for student, values in top_six_similarities(scores).items()
    }
    assert validate_ranked_similarities(result, scores) == expected


def test_multi_class_student_gets_recommendations_from_all_classes_and_is_downweighted(
    spark, tmp_path
):
    classes = [
        (
            f"c{n}",
            None,
            ["everywhere", f"s{n}"],
            [(None, None, str(n), None)],
            None,
            None,
        )
        for n in range(6)
    ]
    folder = write_tables(
        tmp_path,
        talks=[(str(talk), None, None, None, None) for talk in range(20)],
        classrooms=classes,
        vote_log=[
            (1, "0", "everywhere", 9.0, None),
            (2, "9", "everywhere", 5.0, None),
            (3, "9", "s1", 7.0, None),
        ],
    )
    scores = brute_force_scores(folder)
    result = models.student_recommendations(spark, folder).toDF(
        "source_id", "rank", "id", "similarity", "reason"
    )
    assert validate_ranked_similarities(result, scores) == {
        student: pytest.approx(values)
        for student, values in top_six_similarities(scores).items()
    }
    class_recommendations_df = result.filter(
        "source_id = 'everywhere' AND reason = 'classmates'"
    )
    assert_same_rows(
        class_recommendations_df.select("id"), [(talk,) for talk in "12345"]
    )


def test_recommendations_beat_popularity_baseline_on_held_out_likes(
    spark, sample_dir, tmp_path
):
    votes = [
        row[:5]
        for row in run_sql_definition(sample_dir, "valid_votes")
        if row[2] and row[4]
    ]
    train_votes = [row for row in votes if row[4] < APRIL]
    rated = group_by_key((student, talk) for _, talk, student, _, _ in train_votes)
    test_votes = [row for row in votes if row[4] >= APRIL]
    liked = {
        (student, talk)
        for _, talk, student, rating, _ in test_votes
        if rating >= 7 and talk not in rated[student]
    }
    popular_talks = [
        talk
        for talk, _ in Counter(
            talk for talks in rated.values() for talk in talks
        ).most_common()
    ]
    baseline_hits = sum(
        talk
        in [
            candidate for candidate in popular_talks if candidate not in rated[student]
        ][:6]
        for student, talk in liked
    )
    folder = write_tables(
        tmp_path, **read_tables(sample_dir) | {"vote_log": train_votes}
    )
    recommendations = set(
        to_sorted_tuples(
            models.student_recommendations(spark, folder).select(
                "student_id", "talk_id"
            )
        )
    )
    assert len(recommendations & liked) > 1.2 * baseline_hits


def validate_ranked_similarities(result, similarity):
    """Assert that similarities match the reference and are ranked correctly, then return them by source."""
    rankings = defaultdict(list)
    for source, rank, other, value in to_sorted_tuples(
        result.select("source_id", "rank", "id", "similarity")
    ):
        assert value == pytest.approx(similarity[source][other], rel=1e-8)
        assert rank == len(rankings[source]) + 1
        rankings[source].append((-value, other))
    assert all(
        rows == sorted(set(rows)) and len(rows) <= 6 for rows in rankings.values()
    )
    return {source: [-value for value, _ in rows] for source, rows in rankings.items()}


def top_six_similarities(similarity):
    return {
        source: sorted(values.values(), reverse=True)[:6]
        for source, values in similarity.items()
        if values
    }


def compute_tag_similarities(folder):
    tags = group_by_key(run_sql_definition(folder, "tag_sets"))
    linked = group_by_key(run_sql_definition(folder, "scored_candidates"))
    return {
        source: {
            other: jaccard
            for other, other_tags in tags.items()
            if other not in {source, *linked[source]}
            and (
                jaccard := len(source_tags & other_tags) / len(source_tags | other_tags)
            )
            >= 0.5
        }
        for source, source_tags in tags.items()
        if len(linked[source]) < 6
    }


def test_tag_search_matches_brute_force_top_similarities(spark, tables_dir):
    similarity = compute_tag_similarities(tables_dir)
    assert validate_ranked_similarities(
        models.similar_talks_by_tags(spark, tables_dir), similarity
    ) == top_six_similarities(similarity)


def test_tag_search_stays_exact_when_buckets_are_split(spark, tmp_path):
    rng = random.Random(0)
    tag_sets = [rng.sample(range(14), rng.randint(1, 7)) for _ in range(300)]
    tag_sets += (
        [range(20, 50)] * 40
        + [[*range(50, 70), 100 + i % 25] for i in range(75)]
        + [range(3000)]
    )
    tag_sets += [
        [*rng.sample(range(70, 80), 8), *rng.sample(range(200, 260), i % 3)]
        for i in range(200)
    ]
    folder = write_tables(
        tmp_path,
        talks=[
            (str(talk), str(talk), None, None, None) for talk in range(len(tag_sets))
        ],
        talk_tags=[
            (str(talk), str(tag)) for talk, tags in enumerate(tag_sets) for tag in tags
        ],
        related_videos=[
            (str(rng.randrange(340)), str(rng.randrange(340))) for _ in range(1200)
        ],
    )
    inputs = Inputs(spark, folder)
    similarity = compute_tag_similarities(folder)
    result = similar_tags.similar_by_tags(
        inputs.talk_ids, inputs["talk_tags"], inputs.candidates, max_searchers=5
    )
    assert validate_ranked_similarities(result, similarity) == top_six_similarities(
        similarity
    )


def test_tag_search_finds_top_matches_for_large_random_tag_sets(spark, tmp_path):
    """Cover combinatorial explosion: each tag set has millions of ways to skip tags."""
    rng = random.Random(0)
    folder = write_tables(
        tmp_path,
        talks=[(str(talk), None, None, None, None) for talk in range(400)],
        talk_tags=[
            (str(talk), str(tag))
            for talk in range(400)
            for tag in rng.sample(range(30), 27)
        ],
    )
    similarity = compute_tag_similarities(folder)
    assert validate_ranked_similarities(
        models.similar_talks_by_tags(spark, folder), similarity
    ) == top_six_similarities(similarity)


def compute_description_similarities(folder):
    tokens = {
        talk: re.findall(r"[^\W\d_]+", text)
        for talk, text in load_descriptions(folder).items()
    }
    term_freqs = {
        talk: Counter(map(str.lower, words)) for talk, words in tokens.items() if words
    }
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    idf = {
        word: math.log(len(term_freqs) / doc_freq)
        for word, doc_freq in doc_freqs.items()
    }
    tfidf = {
        talk: {word: count * idf[word] for word, count in counts.items()}
        for talk, counts in term_freqs.items()
    }
    norms = {talk: math.hypot(*vector.values()) for talk, vector in tfidf.items()}

    def compute_cosine_similarities(source):
        source_weights = tfidf[source].items()
        dot_products = {
            other: sum(weight * vector.get(word, 0) for word, weight in source_weights)
            for other, vector in tfidf.items()
        }
        del dot_products[source]
        return {
            other: product / norms[source] / norms[other]
            for other, product in dot_products.items()
            if product
        }

    linked = group_by_key(run_sql_definition(folder, "scored_candidates"))
    return {
        source: compute_cosine_similarities(source)
        for source in tfidf
        if source not in linked
    }


def test_description_search_matches_brute_force_top_similarities(spark, tables_dir):
    similarity = compute_description_similarities(tables_dir)
    actual = validate_ranked_similarities(
        models.similar_talks_by_description(spark, tables_dir), similarity
    )
    assert (
        actual
        == {
            source: pytest.approx(values)
            for source, values in top_six_similarities(similarity).items()
        }
        != {}
    )


def test_approximate_description_search_meets_quality_bound_at_every_rank(
    spark, small_dir, large_table_plans
):
    similarity = compute_description_similarities(small_dir)
    sources_df = spark.createDataFrame([(talk,) for talk in similarity], ["talk_id"])
    result = similar_descriptions.similar_by_description(
        Inputs(spark, small_dir).descriptions, sources_df, quality=0.6
    )
    actual = validate_ranked_similarities(result, similarity)
    for source, exact_scores in top_six_similarities(similarity).items():
        assert all(
            score >= 0.6 * exact_score
            for score, exact_score in zip(actual[source], exact_scores, strict=True)
        )


def test_classifier_beats_majority_class_baseline_and_reports_accuracy(
    spark, sample_dir, tmp_path
):
    labels = load_labels(sample_dir)
    outputs = Outputs(spark, str(tmp_path))
    result = to_sorted_tuples(
        models.subject_classifier(spark, sample_dir, outputs.folder)
    )
    assert [row[:2] for row in result] == [
        (talk, talk in labels) for talk in load_descriptions(sample_dir)
    ]
    assert all(0 < confidence <= 1 for *_, confidence in result)
    accuracy = sum(
        subject in labels.get(talk, []) for talk, _, subject, _ in result
    ) / len(labels)
    assert accuracy > majority_class_share(labels) + 0.35
    assert_same_rows(
        outputs["subject_model_accuracy"].read(),
        [(len(labels), accuracy, majority_class_share(labels))],
    )


def test_labelled_talks_get_leave_one_out_predictions(spark):
    rows = [
        ("1", "sum proof lemma", ["maths"]),
        ("2", "Sum of the empire, only here", ["maths", "alone"]),
        ("3", "empire war", ["history"]),
        ("4", "the war proof", ["history", "maths"]),
        ("5", "EMPIRE!", None),
        ("6", "42", None),
    ]
    talks_df = spark.createDataFrame(
        rows, "talk_id string, description string, labels array<string>"
    )
    predictions_df = subject_model.predict_subjects(
        subject_model.fit_subject_model(talks_df), talks_df
    )
    leave_one_out_model = subject_model.fit_subject_model(
        talks_df.filter("talk_id != '2'")
    )
    expected_df = subject_model.predict_subjects(
        leave_one_out_model, talks_df.filter("talk_id = '2'").drop("labels")
    )
    assert_same_rows(predictions_df.filter("talk_id = '2'"), expected_df)
    assert [row[1] for row in to_sorted_tuples(predictions_df)[-2:]] == [
        "history",
        "maths",
    ]


def test_single_labelled_talk_gets_null_prediction(spark):
    talks_df = spark.createDataFrame(
        [("1", "sum", ["maths"])], ["talk_id", "description", "labels"]
    )
    assert_same_rows(
        subject_model.predict_subjects(
            subject_model.fit_subject_model(talks_df), talks_df
        ),
        [("1", None, None)],
    )


def test_unsupervised_topics_align_with_subject_labels(spark, sample_dir, tmp_path):
    labels = load_labels(sample_dir)
    result = to_sorted_tuples(
        models.talk_topic_clusters(spark, sample_dir, str(tmp_path))
    )
    sizes = Counter(topic for _, topic, _ in result)
    label_counts = defaultdict(Counter)
    for talk, topic, size in result:
        assert 0 <= topic < 20 and size == sizes[topic]
        label_counts[topic].update(labels.get(talk, []))
    assert [row[0] for row in result] == list(load_descriptions(sample_dir))
    assert (
        sum(max(counts.values(), default=0) for counts in label_counts.values())
        / len(labels)
        > majority_class_share(labels) + 0.3
    )
    for row in records(Outputs(spark, str(tmp_path))["topic_report"].read()):
        assert row["typical_words"] and row["topic_size"] == sizes[row["topic"]]
        assert label_counts[row["topic"]][row["commonest_subject"]] == max(
            label_counts[row["topic"]].values(), default=0
        )


@pytest.mark.parametrize(
    "others", [[], ["the same"], ["the road", "a map", "a road map", "42", "unique"]]
)
def test_topic_clustering_is_case_insensitive(spark, others):
    texts = ["the Straße", "THE STRASSE", *others]
    descriptions_df = spark.createDataFrame(
        [(str(i), text) for i, text in enumerate(texts)], ["talk_id", "description"]
    )
    result = to_sorted_tuples(topics.cluster_topics(descriptions_df))
    assert len(result) == len(texts) and result[0][1] == result[1][1]
