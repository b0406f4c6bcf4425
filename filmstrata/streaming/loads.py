"""Streaming jobs that load new Bronze data into Silver and refresh Gold."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from filmstrata import schemas
from filmstrata.functions.columns import alias_columns, zero_if_null
from filmstrata.functions.object_keys import is_listing_file
from filmstrata.jobs.gold_refresh import refresh_if_stale
from filmstrata.jobs.silver_load import load_files, load_records
from filmstrata.operators.joins import filter_new_keys, filter_to_key_range
from filmstrata.plans.bucket import parse_object_events
from filmstrata.rules import STANDARD_GENRES
from filmstrata.schemas import BIGINT, STRING
from filmstrata.sources.bronze_files import BronzeSource
from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.sources.lake import Lake
from filmstrata.sources.parquet import rebalance_for_write
from filmstrata.sources.table import Table
from filmstrata.streaming.live_gold import LiveGold
from filmstrata.streaming.runner import StreamRunner
from filmstrata.workspace import materialize, run_concurrently

_ARRIVAL_SCHEMA = schemas.struct(
    source_file=STRING, announcements=BIGINT, status=STRING, records_processed=BIGINT
)
_REFRESH_REQUEST_SCHEMA = schemas.select_fields(
    schemas.LOAD_REPORT, "source_file", "output_path", "records_processed"
)


def load_files_from_events(
    events_df: DataFrame,
    bronze: BronzeSource,
    lake: Lake,
    runner: StreamRunner,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
    bucket: str | None = None,
) -> DataFrame:
    """Load each file on its object-created event, and return the load status of every key.

    A key is `ignored` outside the listing prefix, `missing` if the file does not exist, and
    otherwise `failed`, `empty` or `loaded`. Each loaded file adds a row to the `refresh_requests`
    table; the load does not wait for Gold. If `bucket` is set, other buckets' events are skipped.
    """
    arrivals_table = KeyedTable(
        lake.spark, lake.table_path("arrivals"), _ARRIVAL_SCHEMA, ["source_file"]
    )
    file_events_df = (
        parse_object_events(events_df, bucket=bucket)
        .filter(col("object_key").isNotNull())
        .select(col("object_key").alias("source_file"))
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = materialize(batch_df.groupBy("source_file").count())
        arrivals_table.recover()
        existing_df = arrivals_table.read_for(keys_df).select(
            "source_file", "announcements"
        )
        counts_df = keys_df.join(existing_df, "source_file", "left").withColumn(
            "announcements", col("count") + zero_if_null("announcements")
        )
        load_files(bronze, lake.silver, genre_names, only=keys_df)
        # Unlike the load report, the log also includes files from an interrupted attempt.
        log_df = filter_to_key_range(lake.silver.read_log(), keys_df, "source_file")
        attempts_df = materialize(log_df.join(keys_df, "source_file", "left_semi"))
        actions = [
            lambda: arrivals_table.upsert(
                _resolve_arrival_outcomes(counts_df, attempts_df, bronze.prefix),
                batch_id,
            ),
            lambda: _request_refresh(
                lake, attempts_df.filter(col("status") == "loaded")
            ),
        ]
        run_concurrently(lake.spark, actions)

    runner.run(file_events_df, load_batch)
    return arrivals_table.read()


def get_refresh_requests_table(lake: Lake) -> Table:
    """Return the Gold refresh request table, with each loaded file's output path and row count."""
    return Table(
        lake.spark, lake.table_path("refresh_requests"), _REFRESH_REQUEST_SCHEMA
    )


def process_refresh_requests(
    lake: Lake, runner: StreamRunner, as_of: datetime | None = None
) -> None:
    """Handle all pending refresh requests with a single Gold refresh."""
    requests_df = get_refresh_requests_table(lake).read_stream()
    runner.run(requests_df, lambda *_: refresh_if_stale(lake.silver, lake.gold, as_of))


def ingest_bronze_folder(
    lake: Lake,
    runner: StreamRunner,
    as_of: datetime | None = None,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
) -> None:
    """Load each new file in the lake's Bronze directory, then refresh Gold.

    Use this for storage that does not send object-created notifications.
    """
    live_gold = LiveGold(lake, as_of)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        live_gold.refresh_after(
            lambda: load_files(
                lake.bronze, lake.silver, genre_names, only=batch_df
            ).rows
        )

    runner.run(lake.bronze.new_names(), load_batch)


def ingest_bronze_records(
    records_df: DataFrame,
    lake: Lake,
    runner: StreamRunner,
    as_of: datetime | None = None,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
) -> None:
    """Append each micro-batch of parsed records to Silver, then refresh Gold if Silver changed.

    A failed refresh stops the stream but does not roll back the append. On restart the rows are
    already in Silver, so only the refresh is retried.
    """
    live_gold = LiveGold(lake, as_of)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        live_gold.refresh_after(
            lambda: load_records(batch_df, lake.silver, genre_names)
        )

    runner.run(records_df, load_batch)


def _resolve_arrival_outcomes(
    keys_df: DataFrame, attempts_df: DataFrame, prefix: str
) -> DataFrame:
    """Resolve each file's status, preferring a successful load and then the latest attempt.

    A file that was modified has multiple load attempts.
    """
    priority = struct(col("status") == "loaded", "revision", col("status") != "failed")
    outcomes_df = attempts_df.groupBy("source_file").agg(
        *alias_columns(
            outcome=max_by("status", priority), rows=F.sum("records_processed")
        )
    )
    default_status = when(is_listing_file("source_file", prefix), "missing").otherwise(
        "ignored"
    )
    return keys_df.join(outcomes_df, "source_file", "left").select(
        "source_file",
        "announcements",
        *alias_columns(
            status=coalesce("outcome", default_status),
            records_processed=zero_if_null("rows"),
        ),
    )


def _request_refresh(lake: Lake, loaded_df: DataFrame) -> None:
    requests_table = get_refresh_requests_table(lake)
    requests_table.recover()
    new_requests_df = filter_new_keys(requests_table.read(), loaded_df, "source_file")
    if not new_requests_df.isEmpty():
        requests_table.append(rebalance_for_write(new_requests_df))
