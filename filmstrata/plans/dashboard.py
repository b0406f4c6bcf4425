"""Dashboard datasets: KPIs, sorted feeds and pre-aggregated slicer totals."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    explode,
    grouping,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
)

from filmstrata.functions.columns import (
    partial_mean_aggs,
    merge_partial_means,
    alias_columns,
)
from filmstrata.functions.genres import distinct_genres, genre_mentions
from filmstrata.operators.ordering import with_rank_across_partitions
from filmstrata.sources import gold_tables


class Feed(NamedTuple):
    """A Gold table with its key column (`item`) and sort column (`figure`)."""

    table: str
    item: str
    figure: str


FEEDS = {
    "genres": Feed(gold_tables.GENRE_PERFORMANCE, "genre", "score_desempeno"),
    "ranking": Feed(gold_tables.MOVIE_RANKING, "id", "score_recomendacion"),
    "overexposed": Feed(gold_tables.OVEREXPOSED_MOVIES, "id", "popularity"),
    "trend": Feed(gold_tables.GENRE_TREND, "genre", "cambio_popularidad"),
}


def compute_kpis(
    ranking: DataFrame, genres: DataFrame, overexposed: DataFrame
) -> DataFrame:
    """Compute the dashboard's five headline KPIs from three Gold tables."""
    inputs = (
        ranking.select("id", "vote_average", "popularity"),
        genres.select("genre"),
        overexposed.select(col("id").alias("overexposed_id")),
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )
    return unioned.agg(
        *alias_columns(
            total_peliculas=F.count("id"),
            calificacion_promedio=avg("vote_average"),
            popularidad_promedio=avg("popularity"),
            total_generos=F.count("genre"),
            total_sobreexpuestas=F.count("overexposed_id"),
        )
    )


def sort_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Sort a whole Gold table by the feed's sort column, descending with nulls last."""
    return df.orderBy(desc_nulls_last(feed.figure), feed.item)


def rank_feed_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rank the rows within each feed. Ties share a rank and leave a gap.

    Each feed must be `sort_feed` output read back from its files, which act as range partitions.
    """
    feed_dfs = (
        df.select(
            *alias_columns(
                feed=lit(name),
                item=col(FEEDS[name].item).cast("string"),
                sort_value=FEEDS[name].figure,
                file="_metadata.file_name",
            )
        )
        for name, df in feeds.items()
    )
    unioned = reduce(DataFrame.unionByName, feed_dfs)
    ranked = with_rank_across_partitions(
        unioned, ["feed"], "sort_value", "position", part="file"
    )
    return ranked.select("feed", "item", "position", "sort_value")


def get_top_movies(ranking: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` movies by score with their positions, breaking ties by lowest id."""
    sort_order = (desc_nulls_last("score_recomendacion"), "id")
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    return ranking.orderBy(*sort_order).limit(count).select(position, "*")


def build_genre_bridge(movies: DataFrame) -> DataFrame:
    """Build a bridge table with one row per movie and genre. Each movie's weights sum to 1."""
    genres, genre = col("_pieces"), col("genre")
    mention_count = array_size(genres) - array_size(array_remove(genres, genre))
    return (
        movies.withColumn("_pieces", genre_mentions())
        .withColumn("genre", explode(array_distinct(genres)))
        .select(
            "id",
            "genre",
            "title",
            *alias_columns(
                first_position=array_position(genres, genre).cast("int"),
                mentions=mention_count,
                weight=mention_count / array_size(genres),
            ),
        )
    )


def compute_slicer_totals(movies: DataFrame) -> DataFrame:
    """Aggregate the measures for every combination of the genre, language and decade slicers.

    A plain cube would count a movie once per genre in totals across genres. Instead, each movie is
    exploded into one row per genre plus an all-genres row, and only language and decade are cubed.
    """
    null_genre = array(lit(None).cast("string"))
    exploded_genres = posexplode(
        concat(null_genre, coalesce(distinct_genres(), null_genre))
    )
    year = F.year("release_date")
    partial_totals = (
        movies.select("*", exploded_genres.alias("choice", "genre"))
        .groupBy(
            (col("choice") > 0).alias("by_genre"),
            "genre",
            "original_language",
            (year - pmod(year, lit(10))).alias("decade"),
        )
        .agg(
            F.count("*").alias("movies"),
            *partial_mean_aggs("popularity", "vote_average"),
        )
    )
    base_cols = ["by_genre", "genre"]
    cube_sets = ([], ["original_language"], ["decade"], ["original_language", "decade"])
    slice_name = concat(
        when(col("by_genre"), "g").otherwise("-"),
        when(grouping("original_language") == 0, "l").otherwise("-"),
        when(grouping("decade") == 0, "d").otherwise("-"),
    )
    measures = {
        "movie_count": F.sum("movies"),
        "mean_popularity": merge_partial_means("popularity"),
        "mean_rating": merge_partial_means("vote_average"),
    }
    return (
        partial_totals.groupingSets(
            [base_cols + cols for cols in cube_sets], *base_cols, *cube_sets[-1]
        )
        .agg(*alias_columns(slice_name=slice_name, **measures))
        .select("slice_name", "genre", "original_language", "decade", *measures)
    )
