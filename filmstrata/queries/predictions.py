"""Machine learning queries for imputation, forecasting, clustering and similarity search."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from filmstrata.functions.times import to_naive_utc
from filmstrata.models import descriptions, outlook
from filmstrata.models.segments import segment_movies
from filmstrata.models.similarity import find_similar_titles
from filmstrata.queries import inputs
from filmstrata.queries.inputs import AS_OF


def genre_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the overview for movies with missing genres."""
    return descriptions.suggest_genres(inputs.read_all_movies(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating from the description for movies without a trusted rating."""
    return descriptions.predict_ratings(inputs.read_all_movies(spark, data_dir))


def overexposure_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each movie's probability of overexposure from its description alone."""
    return descriptions.estimate_overexposure(
        inputs.read_current_movies(spark, data_dir, as_of)
    )


def popularity_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each movie's forecast and actual popularity for the last seven full days."""
    cutoff = datetime.combine(to_naive_utc(as_of).date(), time.min) - outlook.HORIZON
    return outlook.forecast_popularity(inputs.silver(spark, data_dir), cutoff)


def recommendation_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank movies using a model trained to predict their subsequent performance."""
    return outlook.rank_by_predicted_reward(inputs.silver(spark, data_dir), as_of)


def recommendation_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest the model score against the fixed-weight baseline on a holdout week."""
    return outlook.backtest_ranking(inputs.silver(spark, data_dir), as_of)


def movie_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster current movies into six segments by popularity, rating and vote count."""
    return segment_movies(inputs.read_current_movies(spark, data_dir, as_of))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar titles for each movie based on overview text."""
    return find_similar_titles(inputs.read_all_movies(spark, data_dir))
