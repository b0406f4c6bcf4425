"""Builders for test input. All movies, keys and texts in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata.rules import LISTING_PREFIX
from filmstrata.sources.dataset import TABLES, table_path

NOON = datetime(2026, 5, 20, 12)
DAY = timedelta(days=1)


def make_movie(id=1, **overrides) -> dict:
    """Build a movie record as returned by the listing API."""
    return {
        "id": id,
        "title": f"Film {id}",
        "original_title": f"Película {id}",
        "release_date": "2026-01-05",
        "original_language": "es",
        "genre_ids": [18],
        "popularity": 50.0,
        "vote_average": 7.0,
        "vote_count": 500,
        "adult": False,
        "overview": f"The story of number {id}.",
        **overrides,
    }


def make_bronze_record(id=1, at=NOON, **overrides) -> dict:
    """Build a movie record as stored in one line of a Bronze file."""
    timestamp = f"{at.isoformat()}+00:00" if isinstance(at, datetime) else at
    return {
        **make_movie(id),
        "source_page": 1,
        "ingestion_timestamp": timestamp,
        **overrides,
    }


def make_parsed_record(file_stem="a", line_no=1, id=1, at=NOON, **overrides) -> dict:
    """Build a parsed Bronze record with its lineage columns."""
    return {
        "source_file": key(file_stem),
        "line_no": line_no,
        **make_bronze_record(id, at, **overrides),
    }


def make_json_line(id=1, at=NOON, **overrides) -> str:
    return json.dumps(make_bronze_record(id, at, **overrides), ensure_ascii=False)


def make_bronze_lines(source_file: str, *texts: str) -> list[dict]:
    numbered_lines = enumerate(texts, start=1)
    return [
        {"source_file": source_file, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def key(name: str) -> str:
    return f"{LISTING_PREFIX}{name}.json"


def make_snapshot(id=1, at=NOON, **overrides) -> dict:
    """Build a movie snapshot row for the Silver table."""
    return {
        **make_movie(id),
        "release_date": datetime(2026, 1, 5),
        "genres": "Drama",
        "audience_score": 70,
        "source_page": 1,
        "ingestion_timestamp": at,
        "ingestion_date": at and at.date(),
        **overrides,
    }


def make_api_page(run_at=NOON, page_no=1, movies=(), **overrides) -> dict:
    body = json.dumps({"page": page_no, "results": list(movies), "total_pages": 500})
    return {
        "run_at": run_at,
        "page_no": page_no,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def run(run_at: datetime, *first_pages: list[dict]) -> list[dict]:
    """Build the five API pages of a complete ingestion run. Omitted pages have empty results."""
    movies_by_page = dict(enumerate(first_pages, start=1))
    return [
        make_api_page(run_at, page_no, movies_by_page.get(page_no, []))
        for page_no in range(1, 6)
    ]


def make_file_event(event_id: int, received_at: datetime, *keys: str | None) -> dict:
    objects = [
        {"key": object_key and quote_plus(object_key, safe="/")} for object_key in keys
    ]
    records = [
        {"s3": {"bucket": {"name": "made-up-bucket"}, "object": obj}} for obj in objects
    ]
    return {"event_id": event_id, "received_at": received_at, "records": records}


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` may be the name of a dataset table."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def append_stream_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table used as a streaming source."""
    table_dir = Path(table_path(folder, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_data_files(location: str | Path, suffix: str = ".parquet") -> set[str]:
    """Return the relative paths of data files under `location`, skipping hidden paths."""
    root = to_local_path(str(location))
    paths = (path.relative_to(root) for path in root.rglob(f"*{suffix}"))
    return {
        str(path) for path in paths if not any(part[0] in "_." for part in path.parts)
    }


def write_text_file(folder: str | Path, name: str, text: str) -> None:
    path = to_local_path(str(folder)) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
