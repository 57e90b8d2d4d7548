"""Small synthetic input tables dense with edge cases: nulls, duplicates, ties and near matches."""

import json
import random
from datetime import UTC, datetime, timedelta

from classreel.sources.csv_exports import HEADERS

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE = "\N{FULLWIDTH DIGIT ONE}"
EMOJI = "\N{EARTH GLOBE EUROPE-AFRICA}"
NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

TALK_IDS = [str(i) for i in range(1, 31)] + ["", "007", "1 ", "maths", WIDE, EMOJI]
ANY_IDS = [*TALK_IDS, None, "404"]
SLUGS = [f"s{talk_id}" for talk_id in TALK_IDS] + [None, "", "S1", "ghost"]
TAGS = [
    "algebra",
    "Algebra",
    " algebra",
    "logic",
    "rome",
    "cells",
    "città",
    "CITTÀ",
    "misc",
    "x,y",
    'a "b"',
    "",
    None,
]
TEXTS = [None, "", " ", "a", "b", 'say "hi", ok', "back\\slash", WIDE, EMOJI]
WORDS = [
    "sum",
    "Sum",
    "proof",
    "empire",
    "Straße",
    "STRASSE",
    "cell",
    "virus",
    "the",
    "x1y",
    "42",
]
DATES = [
    None,
    "",
    "2026-03-29",
    "2026-03-30",
    "2026-04-02",
    "2026-02-30",
    "2026-1-6",
    "2026-04-01\n",
    "soon",
]
STUDENTS = [f"s{i}@school.example" for i in range(8)] + ["S1@school.example", "", None]
TEACHERS = ["a@school.example", " A@School.example ", "b@school.example", " ", "", None]
SUBJECTS = [
    "maths",
    "history",
    "biology",
    "a/b=c%",
    "Maths",
    "Interdisciplinare",
    "",
    None,
]
CLASS_IDS = [f"c{i}" for i in range(12)]
CLASS_NAMES = ["3A", "3a", "3A ", "4B", "5C", "12", "", None]
TAXONOMY = [
    (2, "maths", "algebra"),
    (0, "maths", "logic"),
    (5, "maths", "algebra"),
    (1, "history", "rome"),
    (1, "history", "città"),
    (1, "biology", "cells"),
    (3, "a/b=c%", "logic"),
    (4, "12", "cells"),
    (6, "unused", "nobody"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return _random_exports(rng, TALK_IDS[:8] + TALK_IDS[10:]) | {
        "export_files": export_files(
            rng, _random_exports(rng, TALK_IDS[5:16] + TALK_IDS[-3:])
        ),
        "taxonomy": TAXONOMY,
        "talk_ratings": [
            (
                talk_id,
                rng.choice([None, 1.0, 7.0, 7.0, 7.26, 10.0]),
                rng.choice([None, -3, 0, 1, 3, 170, 5000]),
            )
            for talk_id in rng.sample([*TALK_IDS, "404"], 28)
        ],
        "classrooms": [_random_classroom(rng, class_id) for class_id in CLASS_IDS],
        "vote_log": _assign_sequence_numbers(
            rng, [_random_vote(rng) for _ in range(900)]
        ),
        "write_requests": _assign_sequence_numbers(
            rng, [_random_write_request(rng) for _ in range(2400)]
        ),
        "read_requests": _assign_sequence_numbers(
            rng, [_random_read_request(rng) for _ in range(500)]
        ),
    }


def export_files(rng: random.Random, exports: dict[str, list[tuple]]) -> list[tuple]:
    """Split each export into several CSV files with random column order and line endings, and add some invalid files."""
    files = [
        ("talks", None),
        ("talks", ""),
        ("talk_tags", "id,label\n1,lost\n"),
        ("other", "id,tag\n1,lost\n"),
    ]
    for dataset, rows in exports.items():
        files += [
            (dataset, _render_csv(rng, dataset, rows[part::3])) for part in range(3)
        ]
    rng.shuffle(files)
    return [(i * 7 - 20, *file) for i, file in enumerate(files)]


def _render_csv(rng: random.Random, dataset: str, rows: list[tuple]) -> str:
    escaped_quote = '""' if dataset in ("talks", "talk_details") else '\\"'
    header = rng.sample([*HEADERS[dataset], "extra, unused"], len(HEADERS[dataset]) + 1)

    def format_field(value: str | None) -> str:
        if rng.random() < 0.2 or set(value or "") & set('",\r\n'):
            return '"' + (value or "").replace('"', escaped_quote) + '"'
        return value or ""

    lines = [",".join(map(format_field, header))]
    for row in rows:
        values = [dict(zip(HEADERS[dataset], row)).get(name, "x") for name in header]
        lines += [""] * (rng.random() < 0.1)
        lines.append(
            ",".join(
                map(
                    format_field,
                    rng.choice([values] * 10 + [values[:-1], [*values, "surplus"]]),
                )
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _random_exports(rng: random.Random, talk_ids: list[str]) -> dict[str, list[tuple]]:
    choice, ids = rng.choice, [*talk_ids, None, "404"]

    def random_description() -> str | None:
        separators = [" ", " ", ",  ", "\r\n", "\t", NBSP, "\f", '" ']
        return choice(
            [
                None,
                "",
                " \n",
                *[
                    "".join(
                        choice(separators) + choice(WORDS)
                        for _ in range(rng.randint(1, 6))
                    )
                ]
                * 9,
            ]
        )

    talks = [
        (talk_id, f"s{talk_id}", choice(TEXTS), choice(TEXTS), choice(TEXTS))
        for talk_id in talk_ids
    ]
    durations = [
        None,
        "",
        "60",
        "0090",
        "840",
        "999999999",
        "1000000000",
        "12:30",
        "-1",
        "60\n",
        WIDE,
    ]
    publish_dates = [None, "2021-03-04T12:00:00Z", "2022-", "04/03/2021", "20211-01-01"]
    tables = {
        "talks": talks
        + [
            (
                choice(ids[:-1]),
                choice(SLUGS),
                choice(TEXTS),
                choice(TEXTS),
                choice(TEXTS),
            )
            for _ in ids[::2]
        ],
        "talk_details": [
            (
                choice(ids),
                random_description(),
                choice(durations),
                choice(publish_dates),
            )
            for _ in ids * 2
        ],
        "talk_images": [
            (choice(ids), choice([None, "", "a.jpg", "b.jpg?crop=0,0"])) for _ in ids
        ],
        "talk_tags": [(choice(ids), choice(TAGS)) for _ in ids * 2]
        + [(choice(ids[::3]), choice(TAGS)) for _ in ids * 4],
        "related_videos": [(choice(ids[3:]), choice(SLUGS)) for _ in ids * 2]
        + [(choice(ids[:2]), slug) for slug in SLUGS],
    }
    tables["talks"].append((None, "s2", "a", "no id", None))
    return {
        name: rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))
        for name, rows in tables.items()
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Generate a timestamp near a day, week or month boundary. Many values are exactly or almost 30 minutes apart."""
    start = datetime(2026, 3, rng.choice([8, 22, 29, 31, 31]), 23, tzinfo=UTC)
    offset = timedelta(
        minutes=15 * rng.randrange(10), microseconds=rng.choice([0, 0, -1, 1])
    )
    return None if rng.random() < 0.05 else start + offset


def _random_list(rng: random.Random, item_factory, max_length: int) -> list | None:
    return rng.choice(
        [None, [], *[[item_factory() for _ in range(rng.randint(1, max_length))]] * 6]
    )


def _random_assignment(rng: random.Random, date_key: str) -> dict:
    values = (
        rng.choice(TEACHERS),
        rng.choice(SUBJECTS),
        rng.choice(ANY_IDS[:9] + ANY_IDS[-8:]),
        rng.choice(DATES),
    )
    return dict(zip(("prof_email", "subject", "video_id", date_key), values))


def _random_classroom(rng: random.Random, class_id: str) -> tuple:
    return (
        class_id,
        rng.choice(CLASS_NAMES),
        _random_list(rng, lambda: rng.choice(STUDENTS), 6),
        _random_list(
            rng,
            lambda: (
                None if rng.random() < 0.05 else _random_assignment(rng, "date_text")
            ),
            25,
        ),
        _random_list(rng, lambda: rng.choice(ANY_IDS), 8),
        _random_timestamp(rng),
    )


def _random_skewed_id(rng: random.Random) -> str | None:
    return "1" if rng.random() < 0.45 else rng.choice(ANY_IDS)


def _random_vote(rng: random.Random) -> tuple:
    rating = rng.choice(
        [None, 0.75, 10.25, float("nan"), *[rng.randint(4, 40) / 4] * 20]
    )
    return (
        _random_skewed_id(rng),
        rng.choice([*STUDENTS, " S1@SCHOOL.example", "guest"]),
        rating,
        _random_timestamp(rng),
    )


def _random_write_request(rng: random.Random) -> tuple:
    choice = rng.choice
    new_class_ids = [f"n{i}" for i in range(25)]
    class_names = [*CLASS_NAMES, "6D", 12]
    invalid_ratings = [None, "7", True, 0, 11, [5]]
    rating_payload = {
        "id": _random_skewed_id(rng),
        "rating": choice(invalid_ratings + [rng.randint(10, 100) / 10] * 40),
    }
    vote_payload = {
        "talk_id": _random_skewed_id(rng),
        "student_id": choice(STUDENTS),
        "rating": choice([*invalid_ratings, 1, 10, 7.25, 8, 3.5]),
    }
    route, class_id, fields = choice(
        [("submit_rating", None, rating_payload)] * 20
        + [
            ("log_vote", None, vote_payload),
            (
                "assign_video",
                None,
                {"class_name": choice(class_names), **_random_assignment(rng, "date")},
            ),
            (
                "assign_talk",
                choice([*CLASS_IDS, *new_class_ids, None]),
                {"talk_id": choice(ANY_IDS)},
            ),
        ]
        * 9
        + [
            (
                "replace_class",
                choice([*new_class_ids, "c1", None]),
                _random_roster(rng, choice(class_names[3:])),
            ),
            ("unheard_of", "c1", {"id": "1", "talk_id": "1", "rating": 5}),
        ]
    )
    return _random_timestamp(rng), route, class_id, _random_body(rng, fields)


def _random_roster(rng: random.Random, name: object) -> dict:
    students = _random_list(rng, lambda: rng.choice(STUDENTS), 3)
    return {
        "name": name,
        "students": students,
        "assignments": _random_list(rng, lambda: _random_assignment(rng, "date"), 3),
    }


def _random_body(rng: random.Random, fields: dict) -> str | None:
    """Serialize ``fields`` to JSON, occasionally with a missing key, a wrongly typed value or a malformed body."""
    key = rng.choice(list(fields))
    random_value = rng.random()
    if random_value < 0.06:
        fields[key.upper()] = fields.pop(key)
    elif random_value < 0.12:
        fields[key] = rng.choice([2, -2, 2.0, False, "[1]", {key: "1"}])
    body = json.dumps(
        fields | {"app": {"id": "2"}},
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_bodies = [
        None,
        "",
        "null",
        "7",
        body[:-1],
        f"[{body}]",
        body + "}",
        body + body,
        body.replace('"', "'"),
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.08 else body


def _random_read_request(rng: random.Random) -> tuple:
    search_terms = [
        *SUBJECTS,
        *ANY_IDS[-10:],
        "12",
        "7",
        f"{BOM} maths{NBSP}",
        "3\n",
        "\t",
        "ma ths",
    ]
    args_by_route = {
        "class_videos": [*CLASS_IDS, None, "c1 "],
        "class_talks": [*CLASS_IDS, None, ""],
        "search": search_terms,
    }
    route = rng.choice(
        ["watch_next", "talk_detail", "talk_stats", "rating_summary", *args_by_route]
    )
    return (
        _random_timestamp(rng),
        route,
        rng.choice(args_by_route.get(route, [*ANY_IDS, "never voted"])),
    )


def _assign_sequence_numbers(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate some rows to simulate retries, assign unique non-contiguous sequence numbers and shuffle the result."""
    rows = [row for row in rows for _ in range(rng.choice([1] * 15 + [2, 3]))]
    numbered_rows = [(i * 3 - 50, *row) for i, row in enumerate(rows)]
    return rng.sample(numbered_rows, len(numbered_rows))
