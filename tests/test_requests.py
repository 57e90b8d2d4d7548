"""Tests for parsing and validating raw request bodies. The malformed bodies are synthetic."""

import json
import random

from classreel.operators import requests
from classreel.sources import schemas
from tests.support import to_sorted_tuples


def make_requests_df(spark, route, bodies):
    rows = [(seq, None, route, "c1", body) for seq, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.TABLES["write_requests"])


def validate_votes_with_spark(spark, bodies):
    validated_df = requests.validate_votes(
        make_requests_df(spark, "submit_rating", bodies),
        spark.createDataFrame([("1",)], ["talk_id"]),
    )
    return {
        bodies[seq]: tuple(rest)
        for seq, *rest in to_sorted_tuples(
            validated_df.select("seq", "talk_id", "rating", "status")
        )
    }


def test_first_matching_validation_rule_determines_status(spark):
    expected = {
        '{"id":"1","rating":1}': ("1", 1.0, 200),
        ' {"rating":1e1,\n"id":1,"app":{"id":"2"}}\n': ("1", 10.0, 200),
        '{"id":"2","id":"1","rating":7.35}': ("1", 7.35, 200),
        None: (None, None, 400),
        '{"id":"1","rating":null}': ("1", None, 400),
        '{"id":"","rating":"7"}': ("", None, 400),
        '{"id":1.0,"rating":5}': (None, 5.0, 400),
        '{"id":true,"rating":5}': (None, 5.0, 400),
        '{"ID":"1","rating":5}': (None, 5.0, 400),
        '{"id":"1","rating":"7"}': ("1", None, 500),
        '{"id":"9","rating":true}': ("9", None, 500),
        '{"id":"9","rating":10.01}': ("9", 10.01, 400),
        '{"id":"1 ","rating":5}': ("1 ", 5.0, 404),
        '{"id":123456789012345678901234,"rating":5}': (
            "123456789012345678901234",
            5.0,
            404,
        ),
    }
    assert validate_votes_with_spark(spark, list(expected)) == expected


def test_body_must_be_a_single_strict_json_object(spark):
    valid_body = '{"id":"1","rating":5}'
    bodies = [
        "",
        " ",
        "null",
        "5",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body.replace('"', "'"),
        '{id:"1"}',
        '{"id":01}',
    ]
    bodies += [
        '{"id":"1",}',
        '{"rating":NaN}',
        '{"id":"a\tb"}',
        '{"x":"\\q"}',
        '{"x":[1,]}',
        '{"id":"1"/**/}',
    ]
    bodies += [
        valid_body + suffix
        for suffix in [
            "x",
            "}",
            "]",
            ",",
            valid_body,
            f",{valid_body}",
            '],"seal":1}',
            "]}",
        ]
    ]
    assert validate_votes_with_spark(spark, bodies) == dict.fromkeys(
        bodies, (None, None, 500)
    )


def validate_vote_with_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None, None, 500
    if not isinstance(fields, dict):
        return None, None, 500
    talk_id = str(fields["id"]) if type(fields.get("id")) in (str, int) else None
    rating = (
        float(fields["rating"]) if type(fields.get("rating")) in (int, float) else None
    )
    if not talk_id or fields.get("rating") is None:
        return talk_id, rating, 400
    if rating is None:
        return talk_id, rating, 500
    return (
        talk_id,
        rating,
        400 if not 1 <= rating <= 10 else 200 if talk_id == "1" else 404,
    )


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(0)
    ids = [
        "1",
        '"1"',
        '"\\u0031"',
        "-0",
        "1e0",
        "10.0",
        "99999999999999999999",
        "[1]",
        '{"id":1,"id":2}',
        '"é\\n"',
    ]
    ratings = [
        "7",
        "7.35",
        "1e1",
        "0.1e1",
        "1e999",
        "-0.0",
        "9.99999999999999999999",
        '"7"',
        "null",
        "false",
        "{}",
    ]
    bodies = set()
    while len(bodies) < 4000:
        body = f'{{"id": {rng.choice(ids)},"x":[{{"a":null,"a":"b"}}],"rating":{rng.choice(ratings)}}}'
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *'{}[]",:\\ \t\n\f01.e-+/'])
                + body[pos + rng.randrange(2) :]
            )
        bodies.add(body)
    assert validate_votes_with_spark(spark, sorted(bodies)) == {
        body: validate_vote_with_python(body) for body in bodies
    }


def test_default_date_applies_only_when_field_is_missing(spark):
    bodies = [
        "{}",
        '{"date":null}',
        '{"date":""}',
        '{"date":20260301}',
        '{"date":[]}',
        "{",
    ]
    parsed_df = requests.parse_assignments(
        make_requests_df(spark, "assign_video", bodies)
    ).select("seq", "date_text")
    assert [date for _, date in to_sorted_tuples(parsed_df)] == [
        "2026-01-06",
        None,
        "",
        "20260301",
        None,
        None,
    ]


def test_roster_arrays_pass_through_unvalidated(spark):
    bodies = [
        '{"name":"3A","students":["a",null,"a"],"assignments":[{"date":"d","Subject":"x"},null,{}]}',
        '{"name":"3A","students":"[\\"a\\"]","assignments":{"date":"d"}}',
        '{"name":3}',
    ]
    rosters_df = requests.validate_rosters(
        make_requests_df(spark, "replace_class", bodies)
    )
    assert to_sorted_tuples(
        rosters_df.select("seq", "status", "students", "assignments")
    ) == [
        (
            0,
            200,
            ["a", None, "a"],
            [(None, None, None, "d"), None, (None, None, None, None)],
        ),
        (1, 200, None, None),
        (2, 400, None, None),
    ]
