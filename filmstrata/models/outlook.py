"""Popularity forecasting and ranking from each movie's recent snapshots.

Both models are trained on the snapshot history: for every earlier week, point-in-time features are
computed per movie and labelled with the outcome of the following week.
"""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    covar_pop,
    datediff,
    exp,
    explode,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from filmstrata.functions.columns import clamp, alias_columns, zero_if_null
from filmstrata.functions.scores import recommendation_score
from filmstrata.functions.times import (
    to_utc_date,
    epoch_micros,
    to_micros,
    timestamp_literal,
)
from filmstrata.operators.ordering import with_descending_rank, with_mean_rank
from filmstrata.plans.snapshots import (
    deduplicate_snapshots,
    get_latest_snapshots,
    filter_recent_snapshots,
    filter_trusted_snapshots,
)
from filmstrata.rules import WINDOW_DAYS
from filmstrata.workspace import materialize

HORIZON = timedelta(days=7)

_RIDGE_MOVIES = 20

# Maximum absolute natural log of the ratio between the forecast and the last popularity.
_MAX_LOG_CHANGE = 5.0

_TIMESTAMP_COLUMN = "ingestion_timestamp"


def forecast_popularity(silver_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each recent movie's mean popularity for the week starting at `cutoff`.

    `forecast` only uses data from before the cutoff. `actual` holds the observed value where later
    snapshots exist.
    """
    trajectories = build_trajectories(silver_df, cutoff)
    log_change = log(col("later_popularity") / col("popularity"))
    predicted_change = _fit_ridge(_rows_before(trajectories, cutoff), log_change)
    clamped_change = clamp(predicted_change, -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE)
    return _rows_at(trajectories, cutoff).select(
        "id",
        *alias_columns(
            last_popularity="popularity",
            actual="later_popularity",
            forecast=col("popularity") * exp(clamped_change),
        ),
    )


def rank_by_predicted_reward(silver_df: DataFrame, as_of: datetime) -> DataFrame:
    """Rank the Gold movies by predicted reward for the week starting at `as_of`.

    The reward is the week's mean popularity weighted by rating, on a log scale. It is 0 for a movie
    that drops off the list, so titles likely to drop off rank low. Movies without a positive
    popularity before `as_of` have a null `learned_score` and share the last rank.
    """
    output_cols = ("id", "title", "popularity", "vote_average", "vote_count")
    movies = get_latest_snapshots(filter_recent_snapshots(silver_df, as_of)).select(
        *output_cols, recommendation_score().alias("score_recomendacion")
    )
    predictions = _score_movies(silver_df, as_of).select("id", "learned_score")
    scored_df = materialize(movies.join(predictions, "id", "left"))
    return with_descending_rank(
        scored_df, [], "learned_score", "position", spread_by=["id"]
    )


def backtest_ranking(silver_df: DataFrame, as_of: datetime) -> DataFrame:
    """Backtest the learned and hand-weighted scores on the last week before `as_of`.

    Reports each score's Spearman correlation with the reward and its top-decile mean reward.
    """
    scored_df = _score_movies(silver_df, as_of - HORIZON).dropna(
        subset="score_recomendacion"
    )
    score_cols = ["learned_score", "score_recomendacion"]
    rewards = with_mean_rank(scored_df, [], "reward", "reward_rank", spread_by=["id"])
    id_cols = ["id", "reward", "reward_rank"]
    scores = materialize(rewards.unpivot(id_cols, score_cols, "score_name", "score"))
    ranked_df = with_descending_rank(
        scores, ["score_name"], "score", "position", spread_by=["id"]
    )
    ranked_df = with_mean_rank(
        ranked_df, ["score_name"], "score", "score_rank", spread_by=["id"]
    )
    decile_size = scored_df.agg(ceil(F.count("*") / 10)).scalar()
    return (
        ranked_df.withColumn(
            "top_reward", when(col("position") <= decile_size, col("reward"))
        )
        .groupBy("score_name")
        .agg(
            *alias_columns(
                movie_count=F.count("*"),
                rank_correlation=try_divide(
                    covar_pop("score_rank", "reward_rank"),
                    stddev_pop("score_rank") * stddev_pop("reward_rank"),
                ),
                top_tenth_reward=avg("top_reward"),
                mean_reward=avg("reward"),
            )
        )
    )


def build_trajectories(snapshots: DataFrame, last_cutoff: datetime) -> DataFrame:
    """Aggregate each movie's lookback window and following week at every cutoff (`moment`).

    Cutoffs are weekly, from `last_cutoff` back to the start of the history, and each snapshot
    contributes to five or six of them. Only movies seen in the lookback window are included.
    `popularity`, `vote_average` and `vote_count` are the latest values before the cutoff. Only the
    `later_` columns use data from the cutoff onwards.
    """
    ts = col(_TIMESTAMP_COLUMN)
    cutoff = col("moment")
    log_popularity = log("popularity")
    lookback = timedelta(days=WINDOW_DAYS)
    in_range = ts < timestamp_literal(last_cutoff + HORIZON)
    weeks_back = ceil(
        (epoch_micros(timestamp_literal(last_cutoff)) - epoch_micros(ts))
        / to_micros(HORIZON)
    )
    week_offsets = sequence(
        greatest(weeks_back - (lookback // HORIZON + 1), lit(0)), weeks_back
    )
    value_cols = ("popularity", "vote_average", "vote_count", "release_date")
    observations = deduplicate_snapshots(
        snapshots.filter(in_range & (col("popularity") > 0)), *value_cols
    )

    def before_cutoff(value: Column) -> Column:
        return when(ts < cutoff, value)

    def avg_over_horizon(name: str) -> Column:
        return avg(when(ts >= cutoff, col(name)))

    trajectories = (
        observations.withColumn("weeks_back", explode(week_offsets))
        .withColumn(
            "moment", timestamp_literal(last_cutoff) - lit(HORIZON) * col("weeks_back")
        )
        .filter((ts >= cutoff - lookback) & (ts < cutoff + HORIZON))
        .groupBy("id", "moment")
        .agg(
            *(max_by(name, before_cutoff(ts)).alias(name) for name in value_cols),
            *alias_columns(
                first_seen=F.min(before_cutoff(ts)),
                last_seen=F.max(before_cutoff(ts)),
                sightings=F.count(before_cutoff(ts)),
                sightings_last_week=count_if(before_cutoff(ts) >= cutoff - HORIZON),
                first_level=min_by(log_popularity, before_cutoff(ts)),
                mean_level=avg(before_cutoff(log_popularity)),
                lowest_level=F.min(before_cutoff(log_popularity)),
                later_popularity=avg_over_horizon("popularity"),
                later_rating=avg_over_horizon("vote_average"),
            ),
        )
    )
    return materialize(trajectories.filter(col("sightings") > 0))


def _feature_columns() -> list[Column]:
    """Return the model feature expressions for the output of `build_trajectories`."""
    log_popularity = log("popularity")
    idle_days = datediff(to_utc_date("moment"), to_utc_date("last_seen"))
    age_days = datediff(to_utc_date("moment"), to_utc_date("release_date"))
    freshness = zero_if_null(exp(-F.abs(age_days) / WINDOW_DAYS))
    return alias_columns(
        level=log_popularity,
        above_mean=log_popularity - col("mean_level"),
        above_lowest=log_popularity - col("lowest_level"),
        above_first=log_popularity - col("first_level"),
        idle_days=idle_days,
        known_days=datediff(to_utc_date("moment"), to_utc_date("first_seen")),
        sightings=log("sightings"),
        sightings_last_week=log1p("sightings_last_week"),
        is_upcoming=zero_if_null((age_days < 0).cast("int")),
        freshness=freshness,
        fresh_idle_days=freshness * idle_days,
        rating=zero_if_null("vote_average"),
        is_unrated=isnull("vote_average").cast("int"),
        votes=zero_if_null(log1p("vote_count")),
    )


def _fit_ridge(train_df: DataFrame, label: Column) -> Column:
    """Fit a ridge regression and return its prediction expression, or 0 without labelled rows."""
    features = _feature_columns()
    examples = train_df.select(*features, label.alias("label")).dropna(subset="label")
    count, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    assembler = VectorAssembler(inputCols=examples.columns[:-1], outputCol="features")
    ridge = LinearRegression(solver="normal", regParam=_RIDGE_MOVIES / count)
    model = ridge.fit(assembler.transform(examples))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _score_movies(silver_df: DataFrame, cutoff: datetime) -> DataFrame:
    trajectories = build_trajectories(filter_trusted_snapshots(silver_df), cutoff)
    rating = coalesce("later_rating", "vote_average")
    reward = zero_if_null(log1p(col("later_popularity") * rating / 10))
    return _rows_at(trajectories, cutoff).select(
        "id",
        *alias_columns(
            score_recomendacion=recommendation_score(),
            learned_score=_fit_ridge(_rows_before(trajectories, cutoff), reward),
            reward=reward,
        ),
    )


def _rows_before(trajectories: DataFrame, cutoff: datetime) -> DataFrame:
    return trajectories.filter(col("moment") < timestamp_literal(cutoff))


def _rows_at(trajectories: DataFrame, cutoff: datetime) -> DataFrame:
    return trajectories.filter(col("moment") == timestamp_literal(cutoff))
