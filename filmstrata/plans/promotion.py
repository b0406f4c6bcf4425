"""Rankings and exposure analyses for promotion and acquisition decisions.

`movies` holds each movie's latest row in the rolling window.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    desc,
    explode,
    isnull,
    row_number,
    when,
)

from filmstrata.functions.columns import alias_columns, clamped_mean
from filmstrata.functions.gates import has_popularity_and_rating
from filmstrata.functions.genres import distinct_genres
from filmstrata.functions.scores import (
    is_overexposed,
    is_poorly_rated,
    is_popular,
    movie_score,
    recommendation_score,
)
from filmstrata.functions.times import to_utc_date, timestamp_literal
from filmstrata.operators.joins import Lookup
from filmstrata.operators.ordering import exact_quantiles, with_descending_rank
from filmstrata.plans.gold import (
    compute_genre_daily_means,
    get_genre_endpoints,
    with_catalog_means,
)
from filmstrata.plans.snapshots import get_latest_snapshots, get_movies_as_of
from filmstrata.workspace import materialize

NEW_RELEASE_DAYS = 30
RECENT_RELEASE_DAYS = 365


def get_top_movies_per_genre(movies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` movies per genre by score, breaking ties by ascending id.

    Spark applies the limit within each task first, so even a large genre shuffles few rows.
    """
    rank_window = Window.partitionBy("genre").orderBy(desc("score_recomendacion"), "id")
    return (
        movies.filter(has_popularity_and_rating())
        .withColumn("score_recomendacion", recommendation_score())
        .withColumn("genre", explode(distinct_genres()))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select("genre", "position", "id", "title", "score_recomendacion")
    )


def build_shortlist(recent_snapshots: DataFrame) -> DataFrame:
    """Return promotion candidates: movies in a growing genre that are not overexposed."""
    endpoints = get_genre_endpoints(compute_genre_daily_means(recent_snapshots))
    growing_genres = endpoints.filter(col("last_mean") > col("first_mean"))
    columns = ("id", "title", "genres", "popularity", "vote_average", "vote_count")
    movies = materialize(get_latest_snapshots(recent_snapshots).select(*columns))
    candidates = (
        with_catalog_means(movies)
        .filter(has_popularity_and_rating() & ~is_overexposed())
        .withColumn("score", movie_score())
        .withColumn("genre", explode(distinct_genres()))
    )
    return (
        Lookup(growing_genres.select("genre"), ["genre"])
        .join(candidates, "left_semi", spread_by=["id"])
        .groupBy("id", "title", "genres", "score")
        .agg(F.count("*").cast("int").alias("growing_genres"))
        .select("id", "title", "genres", "growing_genres", "score")
    )


def compute_rank_changes(
    silver: DataFrame, previous: datetime, current: datetime
) -> DataFrame:
    """Compute each movie's rank change between two refreshes."""
    movies = get_movies_as_of(silver, [previous, current]).filter(
        has_popularity_and_rating()
    )
    scores = materialize(
        movies.select("as_of", "id", recommendation_score().alias("score"))
    )
    ranked = with_descending_rank(scores, ["as_of"], "score", "rank", spread_by=["id"])

    def get_value_at(refresh_time: datetime, column: str) -> Column:
        return F.max(when(col("as_of") == timestamp_literal(refresh_time), col(column)))

    pivoted = ranked.groupBy("id").agg(
        *alias_columns(
            previous_rank=get_value_at(previous, "rank"),
            current_rank=get_value_at(current, "rank"),
            previous_score=get_value_at(previous, "score"),
            current_score=get_value_at(current, "score"),
        )
    )
    rank_gain = col("previous_rank") - col("current_rank")
    movement = (
        when(isnull("previous_rank"), "entered")
        .when(isnull("current_rank"), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return pivoted.select(
        "*", *alias_columns(places_gained=rank_gain, movement=movement)
    )


def find_overexposed_within_genre(movies: DataFrame) -> DataFrame:
    """Return movies with above-average popularity and a below-average rating within a genre."""
    projected = materialize(
        movies.select("id", "title", "genres", "popularity", "vote_average")
    )
    exploded = projected.withColumn("genre", explode(distinct_genres())).drop("genres")
    means = exploded.groupBy("genre").agg(
        *alias_columns(
            genre_popularity=clamped_mean("popularity"),
            genre_rating=clamped_mean("vote_average"),
        )
    )
    joined = Lookup(means, ["genre"]).join(exploded, spread_by=["id"])
    return joined.filter(is_overexposed("genre_popularity", "genre_rating"))


def summarize_exposure_quadrants(movies: DataFrame) -> DataFrame:
    """Count each genre's movies by quadrant, split at the catalog's mean popularity and rating."""
    popular = is_popular()
    low_rated = is_poorly_rated()
    has_metrics = has_popularity_and_rating()
    return (
        with_catalog_means(
            materialize(movies.select("genres", "popularity", "vote_average"))
        )
        .withColumn("genre", explode(distinct_genres()))
        .groupBy("genre")
        .agg(
            *alias_columns(
                movie_count=F.count("*"),
                overexposed=count_if(popular & low_rated),
                hits=count_if(popular & ~low_rated),
                hidden_gems=count_if(~popular & ~low_rated),
                weak=count_if(~popular & low_rated),
                unknown_count=count_if(~has_metrics),
            )
        )
        .withColumn("overexposed_share", col("overexposed") / col("movie_count"))
    )


def summarize_by_release_age(movies: DataFrame) -> DataFrame:
    """Summarize popularity and rating for upcoming, new, recent and back-catalog movies."""
    age_days = datediff(to_utc_date(), to_utc_date("release_date"))
    age_band = (
        when(age_days.isNull(), "unknown")
        .when(age_days < 0, "upcoming")
        .when(age_days <= NEW_RELEASE_DAYS, "new")
        .when(age_days <= RECENT_RELEASE_DAYS, "recent")
        .otherwise("back_catalog")
    )
    banded = materialize(
        movies.select(age_band.alias("age_band"), "popularity", "vote_average")
    )
    quantiles = {"median_popularity": 0.5, "p90_popularity": 0.9}
    return (
        banded.groupBy("age_band")
        .agg(*alias_columns(movie_count=F.count("*"), mean_rating=avg("vote_average")))
        .join(
            exact_quantiles(banded, ["age_band"], "popularity", quantiles),
            "age_band",
            "left",
        )
        .select("age_band", "movie_count", *quantiles, "mean_rating")
    )
