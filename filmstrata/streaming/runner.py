"""Run streaming queries with a table sink or a custom micro-batch handler."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.sources.lake import Lake
from filmstrata.sources.parquet import empty_frame, read_or_empty, overwrite_table
from filmstrata.workspace import materialize


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a checkpoint location and an optional trigger interval.

    Without an `interval`, the query processes available data and returns. With one, such as
    `1 minute`, it triggers at that interval until stopped. Either way the next run resumes from
    `checkpoint` and replays any interrupted micro-batch, so handlers must be idempotent.
    """

    checkpoint: str
    interval: str | None = None

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Run the query in `output_mode`, calling `handler` with each micro-batch and its ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(handler)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(
        self, aggregate_df: DataFrame, path: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a large aggregate into a table, and return the table."""
        table = KeyedTable(aggregate_df.sparkSession, path, aggregate_df.schema, keys)
        self.run(aggregate_df, lambda updates_df, _: table.upsert(updates_df), "update")
        return table.read()

    def fold(
        self,
        stream_df: DataFrame,
        path: str,
        key: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge a stream into a table by key without streaming state, and return the table.

        `reduce_fn` must reduce any mix of new and stored rows to one row per key, keeping the
        same columns.
        """
        table = KeyedTable(stream_df.sparkSession, path, stream_df.schema, [key])

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.recover()
            updates_df = materialize(reduce_fn(batch_df))
            table.upsert(
                reduce_fn(updates_df.unionByName(table.read_for(updates_df))), batch_id
            )

        self.run(stream_df, merge_batch)
        return table.read()

    def rewrite(
        self,
        aggregate_df: DataFrame,
        path: str,
        transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Overwrite a table with a small aggregate on each micro-batch, and return the table.

        `transform_fn` runs before each write and may use operations unsupported in streaming.
        """
        spark = aggregate_df.sparkSession
        self.run(
            aggregate_df,
            lambda df, _: overwrite_table(transform_fn(materialize(df)), path),
            "complete",
        )
        schema = transform_fn(empty_frame(spark, aggregate_df.schema)).schema
        return read_or_empty(spark, path, schema)


def get_stream_sink(
    lake: Lake, name: str, interval: str | None = None
) -> tuple[str, StreamRunner]:
    """Return the output table path and the runner for the lake's stream called `name`."""
    return lake.table_path(name), StreamRunner(lake.checkpoint_path(name), interval)
