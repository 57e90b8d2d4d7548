"""Parse and validate raw requests into typed rows with an HTTP ``status`` and ``error``. Bad rows never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit, when
from pyspark.sql.types import ArrayType

from classreel.functions.json_fields import (
    is_missing,
    json_number,
    json_string,
    json_text,
    parse_wrapped_json,
    unwrap_json,
)
from classreel.functions.text import is_filled
from classreel.operators.skew import lookup
from classreel.operators.vote_log import is_valid_rating
from classreel.sources import schemas

OK = 200
BAD_REQUEST = 400
NOT_FOUND = 404
CONFLICT = 409
SERVER_ERROR = 500

# Error messages that the app's clients expect.
MALFORMED = "malformed"
NOT_A_NUMBER = "not a number"
MISSING_ID = "ID mancante"
MISSING_DATA = "Dati mancanti"
MISSING_VOTE_DATA = "Dati mancanti (id o rating)"
RATING_OUT_OF_RANGE = "Il voto deve essere compreso tra 1 e 10"
LOG_RATING_OUT_OF_RANGE = "Rating deve essere 1-10"
UNKNOWN_TALK = "Talk non trovato"
UNKNOWN_CLASS = "Classe non trovata"
CLASS_ID_TAKEN = "class id already used"
# Success message that clients expect when a talk is assigned to a class.
TALK_ASSIGNED = "Talk assegnato con successo"

# Used when an assignment request has no date key.
DEFAULT_ASSIGNMENT_DATE = "2026-01-06"


def read_arguments(read_requests: DataFrame, route: str, output_col: str) -> DataFrame:
    """Select ``seq``, ``received_at`` and the argument, as ``output_col``, from the read requests for ``route``."""
    return read_requests.filter(col("route") == route).select(
        "seq", "received_at", col("arg").alias(output_col)
    )


def ingest_requests(
    write_requests: DataFrame, route: str, keys: Sequence[str]
) -> DataFrame:
    """Parse the request bodies for ``route`` into ``fields``, with one variant per key.

    ``fields`` is null if the body is not a JSON object. A missing body is treated as an empty object.
    """
    body = coalesce("body", lit("{}"))
    # The generator blocks predicate pushdown, so each body is parsed once no matter how many filters use its fields.
    return (
        write_requests.filter(col("route") == route)
        .withColumn("fields", explode_outer(array(parse_wrapped_json(body, keys))))
        .withColumn("fields", unwrap_json(col("fields"), body))
    )


def with_status(requests: DataFrame, *rules: tuple[Column, int, str]) -> DataFrame:
    """Add ``status`` and ``error`` from the first matching rule, defaulting to 200 and null."""
    statuses = [when(condition, status) for condition, status, _ in rules]
    errors = [when(condition, error) for condition, _, error in rules]
    return requests.withColumns(
        {"status": coalesce(*statuses, lit(OK)), "error": coalesce(*errors)}
    )


def reject(
    requests: DataFrame, condition: Column, status: int, error: str
) -> DataFrame:
    """Set ``status`` and ``error`` on requests that match ``condition`` and have not already been rejected."""
    should_reject = (col("status") == OK) & condition
    return requests.withColumns(
        {
            "status": when(should_reject, status).otherwise(col("status")),
            "error": when(should_reject, error).otherwise(col("error")),
        }
    )


def flag_unknown_keys(
    requests: DataFrame, reference: DataFrame, key: str, error: str
) -> DataFrame:
    """Left join ``reference`` on ``key`` and set status 404 on otherwise valid requests that have no match."""
    joined = lookup(requests, reference.withColumn("_is_known", lit(True)), key, "left")
    return reject(joined, col("_is_known").isNull(), NOT_FOUND, error).drop("_is_known")


def accepted(requests: DataFrame) -> DataFrame:
    """Return the requests with status 200."""
    return requests.filter(col("status") == OK)


def validate_votes(write_requests: DataFrame, talk_ids: DataFrame) -> DataFrame:
    """Validate ``submit_rating`` requests and extract ``talk_id`` and ``rating``. The talk must exist."""
    rating = col("fields.rating")
    votes = ingest_requests(
        write_requests, "submit_rating", ["id", "rating"]
    ).withColumns({"talk_id": _text_field("id"), "rating": json_number(rating)})
    validated = with_status(
        votes,
        (col("fields").isNull(), SERVER_ERROR, MALFORMED),
        (
            ~is_filled(col("talk_id")) | is_missing(rating),
            BAD_REQUEST,
            MISSING_VOTE_DATA,
        ),
        (col("rating").isNull(), SERVER_ERROR, NOT_A_NUMBER),
        (~is_valid_rating(col("rating")), BAD_REQUEST, RATING_OUT_OF_RANGE),
    )
    return flag_unknown_keys(
        validated.drop("fields", "class_id"), talk_ids, "talk_id", UNKNOWN_TALK
    )


def validate_log_votes(write_requests: DataFrame) -> DataFrame:
    """Parse ``log_vote`` requests into ``talk_id``, ``student_id`` and ``rating``. Only the rating is validated."""
    votes = ingest_requests(
        write_requests, "log_vote", ["talk_id", "student_id", "rating"]
    ).withColumns(
        _text_fields("talk_id", "student_id")
        | {"rating": json_number(col("fields.rating"))}
    )
    validated = with_status(
        votes, (~is_valid_rating(col("rating")), BAD_REQUEST, LOG_RATING_OUT_OF_RANGE)
    )
    return validated.drop("fields", "class_id")


def parse_assignments(
    write_requests: DataFrame, default_date: str = DEFAULT_ASSIGNMENT_DATE
) -> DataFrame:
    """Parse ``assign_video`` requests into ``class_name`` and assignment fields, without looking up the class."""
    field_names = ("class_name", "prof_email", "subject", "video_id")
    date = col("fields.date")
    date_text = when(col("fields").isNotNull() & date.isNull(), default_date).otherwise(
        _text_field("date")
    )
    assignments = ingest_requests(
        write_requests, "assign_video", [*field_names, "date"]
    ).withColumns(_text_fields(*field_names) | {"date_text": date_text})
    is_complete = (
        is_filled(col("class_name"))
        & is_filled(col("video_id"))
        & is_filled(col("prof_email"))
    )
    validated = with_status(
        assignments,
        (col("fields").isNull(), SERVER_ERROR, MALFORMED),
        (~is_complete, BAD_REQUEST, MISSING_DATA),
    )
    return validated.drop("fields", "class_id")


def validate_assignments(
    write_requests: DataFrame,
    classrooms: DataFrame,
    default_date: str = DEFAULT_ASSIGNMENT_DATE,
) -> DataFrame:
    """Validate ``assign_video`` requests and resolve each class name to its smallest ``class_id``."""
    class_ids = classrooms.groupBy("class_name").agg(
        F.min("class_id").alias("class_id")
    )
    validated = flag_unknown_keys(
        parse_assignments(write_requests, default_date),
        class_ids,
        "class_name",
        UNKNOWN_CLASS,
    )
    return validated.withColumn("class_id", when(col("status") == OK, col("class_id")))


def parse_talk_additions(write_requests: DataFrame) -> DataFrame:
    """Parse ``talk_id`` from ``assign_talk`` requests, without checking that the class or the talk exists."""
    additions = ingest_requests(write_requests, "assign_talk", ["talk_id"]).withColumns(
        _text_fields("talk_id")
    )
    validated = with_status(
        additions,
        (col("fields").isNull(), BAD_REQUEST, MALFORMED),
        (col("talk_id").isNull(), BAD_REQUEST, MISSING_DATA),
    )
    return validated.drop("fields")


def validate_talk_additions(
    write_requests: DataFrame, classrooms: DataFrame
) -> DataFrame:
    """Validate ``assign_talk`` requests and extract ``talk_id``. The class must exist."""
    additions = parse_talk_additions(write_requests)
    return flag_unknown_keys(
        additions, classrooms.select("class_id"), "class_id", UNKNOWN_CLASS
    )


def validate_rosters(write_requests: DataFrame) -> DataFrame:
    """Validate ``replace_class`` requests and extract the new ``class_name``, ``students`` and ``assignments``."""
    assignments = col("fields.assignments").try_cast(
        ArrayType(schemas.ASSIGNMENT_DOCUMENT)
    )
    rosters = ingest_requests(
        write_requests, "replace_class", ["name", "students", "assignments"]
    ).withColumns(
        {
            "class_name": json_string(col("fields.name")),
            "students": col("fields.students").try_cast("array<string>"),
            "assignments": assignments.cast(ArrayType(schemas.ASSIGNMENT)),
        }
    )
    validated = with_status(
        rosters,
        (col("fields").isNull(), BAD_REQUEST, MALFORMED),
        (
            col("class_id").isNull() | ~is_filled(col("class_name")),
            BAD_REQUEST,
            MISSING_DATA,
        ),
    )
    return validated.drop("fields")


def validate_watch_requests(read_requests: DataFrame, talks: DataFrame) -> DataFrame:
    """Validate ``watch_next`` requests and join them to ``talks``, which must have one row per ``talk_id``."""
    requests = read_arguments(read_requests, "watch_next", "talk_id")
    validated = with_status(
        requests, (~is_filled(col("talk_id")), BAD_REQUEST, MISSING_ID)
    )
    return flag_unknown_keys(validated, talks, "talk_id", UNKNOWN_TALK)


def _text_field(key: str) -> Column:
    return json_text(col("fields")[key], col("body"), key)


def _text_fields(*keys: str) -> dict[str, Column]:
    return {key: _text_field(key) for key in keys}
