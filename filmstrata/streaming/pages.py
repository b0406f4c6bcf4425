"""Streaming job that lands each run in Bronze as soon as all of its pages have arrived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from filmstrata import schemas
from filmstrata.functions.times import to_utc_date
from filmstrata.operators.joins import filter_to_key_range
from filmstrata.plans.pages import (
    NO_FAULT,
    NOT_FETCHED,
    assemble_runs,
    partition_pages_by_run,
    build_run_files,
    with_movie_counts,
)
from filmstrata.schemas import BIGINT, STRING, TIMESTAMP
from filmstrata.sources.bronze_files import BronzeFolder
from filmstrata.sources.parquet import rebalance_for_write
from filmstrata.sources.table import Table
from filmstrata.streaming.runner import StreamRunner
from filmstrata.workspace import materialize

_COMPLETED_RUN_SCHEMA = schemas.struct(
    run_at=TIMESTAMP,
    status=STRING,
    record_count=BIGINT,
    movie_count=BIGINT,
    repeated_movies=BIGINT,
)


def land_complete_runs(
    pages_df: DataFrame, bronze: BronzeFolder, buffer_path: str, runner: StreamRunner
) -> DataFrame:
    """Write each run's file once all its pages are valid, and return the runs landed so far.

    Pages of incomplete runs are buffered in a table, because Spark's state store would need a
    watermark to evict finished runs. When a run lands or has an invalid page, it is atomically
    removed from the buffer and logged. Each micro-batch rewrites only its own day partitions.
    """
    buffer_table = Table(
        pages_df.sparkSession,
        buffer_path,
        schemas.API_PAGES,
        ["day"],
        _COMPLETED_RUN_SCHEMA,
    )
    run_date = to_utc_date("run_at").cast("string")
    is_complete = col("status") == "success"
    has_invalid_page = exists(
        "faults", lambda fault: ~fault.isin(NO_FAULT, NOT_FETCHED)
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        buffer_table.recover()
        partitions = buffer_table.partitions_of(batch_df.withColumn("day", run_date))
        buffered_df = (
            buffer_table.read().filter(buffer_table.is_in(partitions)).drop("day")
        )
        already_closed_df = filter_to_key_range(
            buffer_table.read_log(), batch_df, "run_at"
        )
        open_pages_df = materialize(
            partition_pages_by_run(batch_df.unionByName(buffered_df)).join(
                already_closed_df, "run_at", "left_anti"
            )
        )
        finished_runs_df = assemble_runs(open_pages_df).filter(
            is_complete | has_invalid_page
        )
        closed_df = bronze.write(build_run_files(with_movie_counts(finished_runs_df)))
        pending_df = open_pages_df.dropna(subset="page_no").join(
            closed_df, "run_at", "left_anti"
        )
        buffer_table.replace(
            partitions,
            rebalance_for_write(pending_df.withColumn("day", run_date), "day"),
            log=closed_df,
        )

    runner.run(pages_df, process_batch)
    return buffer_table.read_log().filter(is_complete).drop("status")
