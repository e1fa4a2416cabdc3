"""Explicit schemas. Schema inference is never used, since it would turn the id ``007`` into 7."""

from pyspark.sql import DataFrame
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

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

USER_MOVIE_KEY = ["user_id", "movie_id"]
PAIR_KEY = ["movie_id_1", "movie_id_2"]


def make_struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RATINGS_SCHEMA = make_struct(user_id=TEXT, movie_id=TEXT, rating=INT)
TIMESTAMPED_RATINGS_SCHEMA = make_struct(
    user_id=TEXT, movie_id=TEXT, rating=INT, rated_at=TIMESTAMP
)
HISTORIES_SCHEMA = make_struct(
    user_id=TEXT, history=ArrayType(make_struct(movie_id=TEXT, rating=INT))
)
RATER_SCHEMA = make_struct(user_id=TEXT, rating_1=INT, rating_2=INT)
CO_RATINGS_SCHEMA = make_struct(
    movie_id_1=TEXT, movie_id_2=TEXT, raters=ArrayType(RATER_SCHEMA)
)

LOG_LINES_SCHEMA = make_struct(line_id=LONG, file_name=TEXT, line_text=TEXT)
LOGGED_RATINGS_SCHEMA = make_struct(
    file_name=TEXT, user_id=TEXT, movie_id=TEXT, rating=INT, rated_at=TIMESTAMP
)
MALFORMED_LINES_SCHEMA = make_struct(file_name=TEXT, line_text=TEXT, fault=TEXT)

FEED_SCHEMA = make_struct(
    feed_id=LONG,
    user_id=TEXT,
    movie_id=TEXT,
    rating=INT,
    rated_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
EDITS_SCHEMA = make_struct(
    edit_id=LONG,
    edit_kind=TEXT,
    user_id=TEXT,
    movie_id=TEXT,
    rating=INT,
    edited_at=TIMESTAMP,
)
MOVIES_SCHEMA = make_struct(
    movie_id=TEXT, title=TEXT, release_year=INT, genres=ArrayType(TEXT)
)


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``TypeError`` unless ``df`` has every expected column, with the expected type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise TypeError("; ".join(errors))
