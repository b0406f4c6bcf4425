"""Scoring expressions and the rounding applied to them in Gold."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit

from filmstrata.functions.columns import to_column
from filmstrata.rules import SCORE_WEIGHTS, ScoreWeights


def round_to_cents(value: Column | str) -> Column:
    """Round to two decimals by scaling by 100, rounding half away from zero, and scaling back.

    Spark's `round(value, 2)` rounds the decimal representation instead, so 1.005 (stored as
    1.00499...) becomes 1.01, whereas SQL engines that round the double return 1.0.
    """
    return F.round(to_column(value) * 100) / 100


def audience_score(vote_average: Column | str = "vote_average") -> Column:
    """Scale the rating to 0-100 and truncate to an integer; 0 if the rating is null."""
    return coalesce((to_column(vote_average) * 10).try_cast("bigint"), lit(0))


def weighted_score(
    popularity: Column,
    rating: Column,
    vote_hundreds: Column,
    weights: ScoreWeights = SCORE_WEIGHTS,
) -> Column:
    """Compute the weighted sum of popularity, the 0-10 rating and the vote count in hundreds.

    The result is null if any input is null.
    """
    return (
        popularity * weights.popularity
        + rating * 10 * weights.rating
        + vote_hundreds * weights.votes
    )


def movie_score(weights: ScoreWeights = SCORE_WEIGHTS) -> Column:
    """Compute a movie's unrounded score. Votes are truncated to hundreds, so 350 counts as 300."""
    vote_hundreds = call_function("div", col("vote_count"), lit(100))
    return weighted_score(
        col("popularity"), col("vote_average"), vote_hundreds, weights
    )


def recommendation_score(weights: ScoreWeights = SCORE_WEIGHTS) -> Column:
    """Compute a movie's score rounded to two decimals, as published in Gold."""
    return round_to_cents(movie_score(weights))


def is_popular(mean_popularity: Column | str = "mean_popularity") -> Column:
    """Check whether a movie's popularity is strictly above the given mean."""
    return col("popularity") > to_column(mean_popularity)


def is_poorly_rated(mean_rating: Column | str = "mean_rating") -> Column:
    """Check whether a movie's rating is strictly below the given mean."""
    return col("vote_average") < to_column(mean_rating)


def is_overexposed(
    mean_popularity: Column | str = "mean_popularity",
    mean_rating: Column | str = "mean_rating",
) -> Column:
    """Check whether a movie is above the given mean popularity but below the given mean rating."""
    return is_popular(mean_popularity) & is_poorly_rated(mean_rating)
