"""Schema definitions for input tables and exported documents."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ASSIGNMENT = _struct_type(
    prof_email=_TEXT, subject=_TEXT, video_id=_TEXT, date_text=_TEXT
)

# Column order matters: it determines which row the catalog keeps when deduplicating conflicting rows for an id.
EXPORTS = {
    "talks": _struct_type(id=_TEXT, slug=_TEXT, speakers=_TEXT, title=_TEXT, url=_TEXT),
    "talk_details": _struct_type(
        id=_TEXT, description=_TEXT, duration=_TEXT, published_at=_TEXT
    ),
    "talk_images": _struct_type(id=_TEXT, url=_TEXT),
    "talk_tags": _struct_type(id=_TEXT, tag=_TEXT),
    "related_videos": _struct_type(id=_TEXT, slug=_TEXT),
}

TABLES = EXPORTS | {
    "export_files": _struct_type(file_id=LongType(), dataset=_TEXT, csv_text=_TEXT),
    "taxonomy": _struct_type(subject_ord=IntegerType(), subject=_TEXT, tag=_TEXT),
    "talk_ratings": _struct_type(
        talk_id=_TEXT, avg_rating=DoubleType(), num_votes=LongType()
    ),
    "classrooms": _struct_type(
        class_id=_TEXT,
        class_name=_TEXT,
        students=ArrayType(_TEXT),
        assignments=ArrayType(ASSIGNMENT),
        assigned_talks=ArrayType(_TEXT),
        created_at=TimestampType(),
    ),
    "vote_log": _struct_type(
        seq=LongType(),
        talk_id=_TEXT,
        student_id=_TEXT,
        rating=DoubleType(),
        voted_at=TimestampType(),
    ),
    "write_requests": _struct_type(
        seq=LongType(),
        received_at=TimestampType(),
        route=_TEXT,
        class_id=_TEXT,
        body=_TEXT,
    ),
    "read_requests": _struct_type(
        seq=LongType(), received_at=TimestampType(), route=_TEXT, arg=_TEXT
    ),
}

# Maps each append-only table to the unique column that defines its arrival order.
ARRIVAL_ORDER = {
    "export_files": "file_id",
    "vote_log": "seq",
    "write_requests": "seq",
    "read_requests": "seq",
}

# Classroom and assignment schemas, using the field names from the app's JSON documents and requests.
ASSIGNMENT_DOCUMENT = _struct_type(
    prof_email=_TEXT, subject=_TEXT, video_id=_TEXT, date=_TEXT
)
CLASSROOM_DOCUMENT = _struct_type(
    _id=_TEXT,
    name=_TEXT,
    students=ArrayType(_TEXT),
    assignments=ArrayType(ASSIGNMENT_DOCUMENT),
    assigned_talks=ArrayType(_TEXT),
    created_at=TimestampType(),
)

# Talk and vote schemas, using the field names from the app's JSON documents.
CARD = _struct_type(
    id=_TEXT, title=_TEXT, slug=_TEXT, url=_TEXT, speaker=_TEXT, image_url=_TEXT
)
TALK_DOCUMENT = _struct_type(
    **dict.fromkeys(
        "_id slug speakers title url description duration publishedAt main_image_url".split(),
        _TEXT,
    ),
    tags=ArrayType(_TEXT),
    subjects=ArrayType(_TEXT),
    related_videos_data=ArrayType(CARD),
    avg_rating=DoubleType(),
    num_votes=LongType(),
)
VOTE_DOCUMENT = _struct_type(
    _id=_TEXT,
    talk_id=_TEXT,
    student_id=_TEXT,
    rating=DoubleType(),
    timestamp=TimestampType(),
)
