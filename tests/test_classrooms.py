"""Tests for the classroom update jobs, compared with a sequential reference implementation."""

import json
from pathlib import Path

import pytest

from classreel.plans import classrooms
from classreel.plans.outputs import Outputs
from classreel.sources import schemas
from tests.support import (
    assert_same_rows,
    copy_with_first_half,
    read_tables,
    write_tables,
)

ASSIGNMENT_KEYS = schemas.ASSIGNMENT_DOCUMENT.names


def body_fields(body):
    try:
        fields = json.loads(body)
    except (TypeError, ValueError):
        return {}
    return fields if isinstance(fields, dict) else {}


def as_text(value):
    return str(value) if type(value) in (str, int) else None


def as_list(value):
    return value if isinstance(value, list) else None


def replay_classes_from_folder(folder):
    return replay_class_requests(read_tables(folder))


def replay_class_requests(tables):
    classes = {
        class_id: (
            name,
            students,
            list(entries or []),
            list(talks or []),
            created_at,
            False,
        )
        for class_id, name, students, entries, talks, created_at in tables["classrooms"]
    }
    used_ids = {*classes, None}
    for _, _, route, class_id, body in tables["write_requests"]:
        fields = body_fields(body)
        if route == "replace_class":
            name = fields.get("name")
            if class_id not in used_ids and name and isinstance(name, str):
                entries = [
                    tuple(map(entry.get, ASSIGNMENT_KEYS))
                    for entry in as_list(fields.get("assignments")) or []
                ]
                classes = {
                    key: classroom
                    for key, classroom in classes.items()
                    if classroom[0] != name
                }
                classes[class_id] = (
                    name,
                    as_list(fields.get("students")),
                    entries,
                    [],
                    None,
                    True,
                )
            used_ids.add(class_id)
        elif route == "assign_video":
            name = as_text(fields.get("class_name"))
            entry = tuple(
                as_text(({"date": "2026-01-06"} | fields).get(key))
                for key in ASSIGNMENT_KEYS
            )
            matching_ids = [
                key for key, classroom in classes.items() if classroom[0] == name
            ]
            if name and entry[0] and entry[2] and matching_ids:
                classes[min(matching_ids)][2].append(entry)
        elif route == "assign_talk" and class_id in classes:
            talk_id = as_text(fields.get("talk_id"))
            if talk_id not in [None, *classes[class_id][3]]:
                classes[class_id][3].append(talk_id)
    return [(class_id, *rest) for class_id, rest in classes.items()]


def test_replay_matches_sequential_reference(spark, tables_dir):
    assert_same_rows(
        classrooms.classroom_request_replay(spark, tables_dir),
        replay_classes_from_folder(tables_dir),
    )


def test_replay_resumes_incrementally(spark, awkward_dir, tmp_path, split_hot_keys):
    outputs = Outputs(spark, str(tmp_path / "out"))
    first_half_dir = copy_with_first_half(
        awkward_dir, "write_requests", tmp_path / "half"
    )
    for folder in (first_half_dir, awkward_dir, awkward_dir):
        replayed_df = classrooms.classroom_request_replay(spark, folder, outputs.folder)
        assert_same_rows(replayed_df, replay_classes_from_folder(folder))
    assert outputs["classrooms"].latest().number == 1


@pytest.mark.parametrize(
    "names", [["assign_videos", "replace_classrooms"], ["assign_talks_if_absent"]]
)
def test_replay_restores_request_order_after_individual_jobs(
    spark, awkward_dir, tmp_path, names
):
    output_dir = str(tmp_path / "out")
    if len(names) == 1:
        classrooms.classroom_request_replay(
            spark,
            copy_with_first_half(awkward_dir, "write_requests", tmp_path / "half"),
            output_dir,
        )
    for name in names:
        getattr(classrooms, name)(spark, awkward_dir, output_dir)
    assert_same_rows(
        classrooms.classroom_request_replay(spark, awkward_dir, output_dir),
        replay_classes_from_folder(awkward_dir),
    )


def test_assign_talk_receipts_report_whether_talk_was_added(
    spark, tmp_path, split_hot_keys
):
    requests = [
        ("c1", '{"talk_id":1}'),
        ("c1", '{"talk_id":"2"}'),
        ("c2", '{"talk_id":""}'),
        ("c1", '{"talk_id":2}'),
    ]
    requests += [
        ("c9", '{"talk_id":1}'),
        ("c9", '{"talk_id":1.0}'),
        ("c1", f'{{"talk_id":{10**40}}}'),
    ]
    requests += [("c1", '{"talk_id":1000000000000000000.0}'), (None, "{")]
    folder = write_tables(
        tmp_path,
        classrooms=[
            ("c1", "3A", None, None, ["1", None, "1"], None),
            ("c2", "4B", None, None, None, None),
        ],
        write_requests=[
            (seq, None, "assign_talk", *request) for seq, request in enumerate(requests)
        ],
    )
    success = (200, "Talk assegnato con successo")
    bad_request = (None, 400, None, False, None)
    assert_same_rows(
        classrooms.assign_talk_receipts(spark, folder),
        [
            (0, "c1", "1", *success, False, 3),
            (1, "c1", "2", *success, True, 4),
            (2, "c2", "", *success, True, 1),
            (3, "c1", "2", *success, False, 4),
            (4, "c9", "1", 404, "Classe non trovata", False, None),
            (5, "c9", *bad_request),
            (6, "c1", str(10**40), *success, True, 5),
            (7, "c1", *bad_request),
            (8, None, *bad_request),
        ],
    )


def test_classroom_jobs_share_one_table_and_are_idempotent(spark, tmp_path):
    existing_entry = ("a@school.example", "maths", "1", "2026-01-05")
    assignment = '{"class_name":"3A","prof_email":"b@school.example","video_id":99}'
    requests = [
        ("assign_talk", "c1", f'{{"talk_id":{talk_id}}}') for talk_id in (3, 1, 3, 2)
    ]
    requests += [
        ("assign_talk", "c9", "{}"),
        ("assign_talk", "c9", '{"talk_id":1}'),
        ("assign_video", None, assignment),
    ]
    requests += [("replace_class", "c3", '{"name":"4B"}')]
    folder = write_tables(
        tmp_path / "in",
        classrooms=[
            ("c1", "3A", ["s"], [existing_entry], ["1"], None),
            ("c2", "4B", ["t"], None, None, None),
        ],
        write_requests=[(seq, None, *request) for seq, request in enumerate(requests)],
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    for job in [
        classrooms.assign_videos,
        classrooms.assign_talks_if_absent,
        classrooms.replace_classrooms,
    ] * 2:
        job(spark, folder, outputs.folder)
    assert_same_rows(
        outputs["classrooms"].read().select(schemas.TABLES["classrooms"].names),
        [
            (
                "c1",
                "3A",
                ["s"],
                [existing_entry, ("b@school.example", None, "99", "2026-01-06")],
                ["1", "3", "2"],
                None,
            ),
            ("c3", "4B", None, None, [], None),
        ],
    )
    stored_columns = {
        tuple(version.schema.names) for version in outputs["classrooms"].history()
    }
    assert stored_columns == {(*schemas.TABLES["classrooms"].names, "is_new")}
    rejected_df = outputs["classroom_requests"].read(1).filter("outcome = 'rejected'")
    assert_same_rows(
        rejected_df.select("seq", "status", "body"),
        [(4, 400, "{}"), (5, 404, '{"talk_id":1}')],
    )


def test_exported_documents_use_app_keys_and_omit_null_fields(spark, tmp_path):
    classroom = ("c1", "3A", None, [(None, None, "1", "d"), None], [None], None)
    outputs = Outputs(spark, str(tmp_path / "out"))
    classrooms.classroom_documents_reload(
        spark, write_tables(tmp_path / "in", classrooms=[classroom]), outputs.folder
    )
    text = "".join(
        file.read_text()
        for file in Path(outputs["classroom_documents"].latest().path).glob("part-*")
    )
    entries = [{"video_id": "1", "date": "d"}, None]
    assert json.loads(text) == {
        "_id": "c1",
        "name": "3A",
        "assignments": entries,
        "assigned_talks": [None],
    }
