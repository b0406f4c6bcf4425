"""Explicit lake schemas. Schemas are never inferred, and all timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing the named fields of `schema`, in the order given."""
    return StructType([schema[name] for name in names])


API_PAGES = struct(run_at=TIMESTAMP, page_no=INT, http_status=INT, body=STRING)

MOVIE = struct(
    id=BIGINT,
    title=STRING,
    original_title=STRING,
    release_date=STRING,
    original_language=STRING,
    genre_ids=ArrayType(BIGINT),
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=BIGINT,
    adult=BOOLEAN,
    overview=STRING,
)

PAGE_BODY = struct(results=ArrayType(MOVIE))

INGEST_REPORT = struct(
    run_at=TIMESTAMP,
    status=STRING,
    first_bad_page=INT,
    pages_processed=INT,
    record_count=BIGINT,
    output_folder=STRING,
    faults=ArrayType(STRING),
    path=STRING,
)

# One line of a Bronze file.
BRONZE_RECORD = struct(MOVIE, source_page=INT, ingestion_timestamp=STRING)

# Lineage columns identifying a row's source Bronze file and line number.
LINEAGE = struct(source_file=STRING, line_no=BIGINT)

BRONZE_LINES = struct(LINEAGE, line_text=STRING)
BRONZE_RECORDS = struct(LINEAGE, BRONZE_RECORD)

SILVER = struct(
    id=BIGINT,
    title=STRING,
    original_title=STRING,
    release_date=TIMESTAMP,
    original_language=STRING,
    genres=STRING,
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=BIGINT,
    audience_score=BIGINT,
    adult=BOOLEAN,
    overview=STRING,
    source_page=INT,
    ingestion_timestamp=TIMESTAMP,
    ingestion_date=DATE,
)

LOAD_REPORT = struct(
    source_file=STRING,
    status=STRING,
    records_processed=BIGINT,
    output_path=STRING,
)

# The Silver load log also records each file's size and modification time for change detection.
LOAD_LOG = struct(LOAD_REPORT, revision=STRING)

GENRE_PERFORMANCE = struct(
    genre=STRING,
    total_peliculas=BIGINT,
    popularidad_promedio=DOUBLE,
    popularidad_maxima=DOUBLE,
    calificacion_promedio=DOUBLE,
    votos_promedio=DOUBLE,
    score_desempeno=DOUBLE,
)

_MOVIE_ATTRIBUTES = select_fields(SILVER, "id", "title", "genres", "release_date")
_MOVIE_METRICS = select_fields(
    SILVER, "popularity", "vote_average", "vote_count", "ingestion_timestamp"
)

RANKED_MOVIE = struct(
    _MOVIE_ATTRIBUTES, select_fields(SILVER, "original_language"), _MOVIE_METRICS
)
MOVIE_RANKING = struct(RANKED_MOVIE, score_recomendacion=DOUBLE)
OVEREXPOSED_MOVIES = struct(_MOVIE_ATTRIBUTES, _MOVIE_METRICS)

GENRE_TREND = struct(
    genre=STRING,
    popularidad_inicial=DOUBLE,
    popularidad_reciente=DOUBLE,
    cambio_popularidad=DOUBLE,
    dias_observados=BIGINT,
)

FILE_EVENTS = struct(
    event_id=BIGINT,
    received_at=TIMESTAMP,
    records=ArrayType(
        struct(s3=struct(bucket=struct(name=STRING), object=struct(key=STRING)))
    ),
)

LAKE_OBJECTS = struct(object_key=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP)

GENRE_MAP = struct(genre_id=BIGINT, genre_name=STRING)
