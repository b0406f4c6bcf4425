"""Test models for holdout accuracy, agreement with brute force, and degenerate input handling."""

from collections import Counter
from datetime import datetime
from random import Random

import numpy as np
import pytest

from filmstrata.models import descriptions, outlook
from filmstrata.models.genre_statistics import (
    estimate_rating_effects,
    compute_robust_baselines,
)
from filmstrata.models.segments import segment_movies
from filmstrata.models.similarity import (
    vectorize_overviews,
    embed_overviews,
    find_similar_movies,
    find_similar_titles,
)
from filmstrata.queries import genres, inputs, predictions
from tests.comparing import assert_same_rows, fetch_reference_rows
from tests.learnable_dataset import generate_training_history
from tests.rows import DAY, make_df, make_snapshot, write_dataset

NAMED_GENRES_SQL = """
    SELECT id, [
        trim(name, ' ') FOR name IN string_split(coalesce(genres, ''), ',')
        IF trim(name, ' ') NOT IN ('', 'Unknown')
    ]
    FROM stamped
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC) = 1
        AND trim(overview, ' ') <> ''
"""


@pytest.fixture(scope="module")
def learnable(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("learnable"), silver_movies=generate_training_history()
    )


@pytest.fixture(params=["learnable", "large_sample"])
def dataset(request):
    return request.getfixturevalue(request.param)


def get_genres_by_movie(dataset):
    return {
        id: set(names) for id, names in fetch_reference_rows(dataset, NAMED_GENRES_SQL)
    }


def table(df):
    return df.toArrow().to_pandas()


def root_mean_square(errors):
    return np.sqrt(np.mean(errors**2))


def compute_baseline_error_ratio(ratings_pdf):
    train_pdf, test_pdf = (
        ratings_pdf[ratings_pdf.role == role] for role in ("train", "test")
    )
    model_rmse = root_mean_square(test_pdf.predicted_rating - test_pdf.vote_average)
    return model_rmse / root_mean_square(
        train_pdf.vote_average.mean() - test_pdf.vote_average
    )


def compute_roc_auc(risk_pdf):
    test_pdf = risk_pdf[risk_pdf.role == "test"]
    positive_scores, negative_scores = (
        test_pdf.risk[test_pdf.overexposed.eq(label)] for label in (True, False)
    )
    return (
        np.mean(
            np.sign(np.subtract.outer(positive_scores.values, negative_scores.values))
            + 1
        )
        / 2
    )


def silver(spark, rows):
    return make_df(spark, "silver_movies", list(rows))


def test_genre_imputation_beats_majority_class_baseline(spark, dataset):
    genres_by_movie = get_genres_by_movie(dataset)
    rows = predictions.genre_imputation(spark, dataset).collect()
    roles = {id: "test" if id % 5 == 0 else "train" for id in genres_by_movie}
    assert {row.id: row.role for row in rows} == {
        id: role if genres_by_movie[id] else "unlabelled" for id, role in roles.items()
    }
    train_genre_counts = Counter(
        name for row in rows if row.role == "train" for name in genres_by_movie[row.id]
    )
    assert all(row.predicted_genre in train_genre_counts for row in rows)
    test_rows = [row for row in rows if row.role == "test"]
    accuracy = np.mean(
        [row.predicted_genre in genres_by_movie[row.id] for row in test_rows]
    )
    most_common_genre = max(train_genre_counts, key=train_genre_counts.get)
    assert accuracy >= 0.2 + np.mean(
        [most_common_genre in genres_by_movie[row.id] for row in test_rows]
    )


def test_rating_prediction_beats_mean_baseline(spark, dataset):
    ratings_pdf = table(predictions.rating_prediction(spark, dataset))
    assert ratings_pdf.predicted_rating.between(0, 10).all()
    assert compute_baseline_error_ratio(ratings_pdf) <= 0.9


def test_risk_ranks_overexposed_movies_above_others(spark, dataset):
    risk_pdf = table(predictions.overexposure_risk(spark, dataset))
    assert risk_pdf.risk.between(0, 1).all()
    overexposed_pdf = risk_pdf[risk_pdf.overexposed.eq(True)]
    assert set(overexposed_pdf.id) == {
        id for (id,) in fetch_reference_rows(dataset, "SELECT id FROM overexposed")
    }
    assert compute_roc_auc(risk_pdf) >= 0.62


@pytest.mark.parametrize("telling", ["genres", "overview"])
def test_long_overviews_do_not_mask_predictive_genres_or_words(spark, telling):
    rng, rows = Random(1), []
    for id in range(1500):
        class_id = rng.randrange(8)
        text_fields = {
            "overview": " ".join(f"filler{n}" for n in rng.sample(range(600), 150))
        }
        signal_tokens = " ".join(f"mark{class_id}x{n}" for n in range(8))
        text_fields[telling] = f"{text_fields.get(telling, '')} {signal_tokens}"
        metrics = {
            "vote_average": 2.0 + class_id + rng.gauss(0, 0.3),
            "popularity": 90.0 - 9 * class_id,
        }
        rows.append(make_snapshot(id, **text_fields, **metrics))
    assert (
        compute_baseline_error_ratio(
            table(descriptions.predict_ratings(silver(spark, rows)))
        )
        <= 0.5
    )
    assert (
        compute_roc_auc(table(descriptions.estimate_overexposure(silver(spark, rows))))
        >= 0.9
    )


def test_models_handle_high_genre_cardinality(spark):
    rows = [
        make_snapshot(5 * n + 1, genres=f"Genre {n}", overview=f"w{n} v{n}")
        for n in range(2000)
    ]
    movies_df = silver(spark, rows)
    assert (
        compute_robust_baselines(movies_df).count()
        == estimate_rating_effects(movies_df).count()
        == 2000
    )
    predicted_df = descriptions.suggest_genres(movies_df).select(
        "id", "predicted_genre"
    )
    assert_same_rows(predicted_df, movies_df.select("id", "genres"))


def test_holdout_labels_do_not_leak_into_training(spark):
    def predict_with_holdout_labels(genre, rating):
        movies_df = silver(
            spark,
            (
                make_snapshot(
                    id,
                    overview=f"A {'chase' if id % 2 else 'wedding'}.",
                    genres=("Heist" if id % 2 else "Farce") if id % 5 else genre,
                    vote_average=5.0 + id % 2 if id % 5 else rating,
                )
                for id in range(40)
            ),
        )
        genre_predictions = descriptions.suggest_genres(movies_df).collect()
        train_ratings_df = descriptions.predict_ratings(movies_df).where(
            "role = 'train'"
        )
        return (
            genre_predictions
            + train_ratings_df.select("id", "role", "predicted_rating").collect()
        )

    assert_same_rows(
        predict_with_holdout_labels("War", 0.0),
        predict_with_holdout_labels("Farce", 10.0),
    )


@pytest.mark.parametrize("ids", [[5], [5, 6], [5, 6, 7]], ids=str)
def test_description_models_handle_empty_or_tiny_training_sets(spark, ids):
    empty_features = {
        "overview": "?!",
        "original_language": None,
        "release_date": None,
        "adult": None,
    }
    rows = [
        make_snapshot(id, popularity=id * 1.0, vote_average=9.0 - id, **empty_features)
        for id in ids
    ]
    movies_df = silver(spark, rows)
    has_training_data = len(ids) > 1
    predicted_genres = {
        row.predicted_genre for row in descriptions.suggest_genres(movies_df).collect()
    }
    assert predicted_genres == {"Drama" if has_training_data else None}
    ratings = table(descriptions.predict_ratings(movies_df)).predicted_rating
    assert ratings.between(0, 10).all() if has_training_data else ratings.isna().all()
    assert table(descriptions.estimate_overexposure(movies_df)).risk.between(0, 1).all()


def test_popularity_forecast_beats_last_value_baseline(spark, dataset):
    observed_pdf = table(predictions.popularity_forecast(spark, dataset)).dropna(
        subset="actual"
    )
    log_rmse = root_mean_square(np.log(observed_pdf.forecast / observed_pdf.actual))
    assert log_rmse <= 0.98 * root_mean_square(
        np.log(observed_pdf.last_popularity / observed_pdf.actual)
    )


def test_forecast_covers_all_recent_movies_and_includes_actuals(spark, awkward):
    query = """
        SELECT id, max_by(popularity, ingestion_timestamp) FILTER (day < '2026-05-25') AS latest,
            avg(popularity) FILTER (day >= '2026-05-25')
        FROM snapshots
        WHERE popularity > 0 AND day BETWEEN '2026-04-25' AND '2026-05-31'
        GROUP BY id
        HAVING latest IS NOT NULL
    """
    rows = predictions.popularity_forecast(spark, awkward).collect()
    assert_same_rows([row[:3] for row in rows], fetch_reference_rows(awkward, query))
    assert all(0 < row.forecast < np.inf for row in rows)


def test_predictions_use_first_week_and_ignore_data_at_or_after_cutoff(spark):
    cutoff, rng = datetime(2026, 5, 25), Random(1)
    past_rows = [
        make_snapshot(id, cutoff - days * DAY, popularity=rng.uniform(1, 99))
        for id in range(12)
        for days in rng.sample(range(1, 40), 12)
    ]

    def collect_predictions(rows):
        forecast_df = outlook.forecast_popularity(silver(spark, rows), cutoff).drop(
            "actual"
        )
        ranking_df = outlook.rank_by_predicted_reward(silver(spark, rows), cutoff)
        scores_df = ranking_df.select("id", "learned_score", "position")
        return sorted(forecast_df.join(scores_df, "id").collect())

    future_rows = [make_snapshot(id, cutoff, popularity=1e6) for id in range(14)]
    first_week_rows = [
        make_snapshot(0, cutoff - days * DAY, popularity=days - 299.0)
        for days in (300, 307)
    ]
    baseline = collect_predictions(past_rows)
    with_first_week = collect_predictions(past_rows + first_week_rows)
    assert_same_rows(baseline, collect_predictions(past_rows + future_rows))
    for column in ("forecast", "learned_score"):
        assert with_first_week[5][column] != pytest.approx(baseline[5][column])


def test_learned_score_beats_hand_weighted_score_in_backtest(spark, dataset):
    rows = predictions.recommendation_backtest(spark, dataset).collect()
    learned, hand_weighted = sorted(rows)
    assert learned.score_name == "learned_score"
    assert learned.rank_correlation > hand_weighted.rank_correlation
    assert learned.top_tenth_reward > hand_weighted.top_tenth_reward


def test_recommendation_model_ranks_all_gold_movies(spark, either_dataset):
    ranking_df = predictions.recommendation_model(spark, either_dataset)
    expected = fetch_reference_rows(
        either_dataset, "SELECT id, title, score_recomendacion FROM movies"
    )
    assert_same_rows(ranking_df.select("id", "title", "score_recomendacion"), expected)
    ranking_pdf = table(ranking_df)
    expected_ranks = ranking_pdf.learned_score.rank(
        method="min", ascending=False, na_option="bottom"
    )
    assert (ranking_pdf.position == expected_ranks).all()


def test_clustering_converges_to_compact_segments(spark, either_dataset):
    segments_pdf = table(predictions.movie_segments(spark, either_dataset))
    points = segments_pdf[["z_popularity", "z_rating", "z_votes"]].to_numpy()
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    assert set(segments_pdf.segment) == set(range(6))
    centroids = np.array(
        [points[segments_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_segment = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_segment == segments_pdf.segment) >= 0.95
    assert ((points - centroids[segments_pdf.segment]) ** 2).sum() <= (
        points**2
    ).sum() / 2


@pytest.mark.parametrize(
    "ratings", [[7.1] * 7, [7.1, 7.1, 3.0]], ids=["one point", "two points"]
)
def test_identical_points_share_a_segment(spark, ratings):
    rows = [make_snapshot(id, vote_average=rating) for id, rating in enumerate(ratings)]
    actual = segment_movies(silver(spark, rows)).drop("id").distinct().collect()
    assert len(actual) == len({row.segment for row in actual}) == len(set(ratings))
    assert all(row.z_popularity == row.z_votes == 0 for row in actual)


def test_similar_movies_share_genres_more_often_than_random_pairs(spark, dataset):
    genres_by_movie = get_genres_by_movie(dataset)
    rows = predictions.similar_movies(spark, dataset).collect()
    assert Counter(row.id for row in rows) == dict.fromkeys(genres_by_movie, 5)
    random_pairs = np.random.default_rng(1).choice(list(genres_by_movie), (50_000, 2))
    baseline_rate = np.mean(
        [
            bool(genres_by_movie[a] & genres_by_movie[b])
            for a, b in random_pairs
            if a != b
        ]
    )
    assert (
        np.mean(
            [
                bool(genres_by_movie[row.id] & genres_by_movie[row.similar_id])
                for row in rows
            ]
        )
        >= baseline_rate + 0.2
    )


def test_similarity_search_with_small_buckets_has_high_recall(
    spark, learnable, as_if_large
):
    duplicates_df = silver(
        spark, (make_snapshot(-id, overview="word0x1 word1x1") for id in range(1, 200))
    )
    vectorized_df = vectorize_overviews(
        inputs.read_all_movies(spark, learnable).union(duplicates_df)
    )
    embeddings_df = embed_overviews(vectorized_df)
    movies_by_id = {
        row.id: row for row in vectorized_df.join(embeddings_df, "overview").collect()
    }

    def cosine_similarity(left, right):
        return (
            1.0
            if left.overview == right.overview
            else np.dot(left.vector, right.vector)
        )

    matches_by_id = (
        table(find_similar_movies(vectorized_df, embeddings_df, 5, 16))
        .sort_values("position")
        .groupby("id")
    )
    assert set(matches_by_id.groups) == set(movies_by_id)
    hits = []
    for id, matches in matches_by_id:
        similarities = {
            other_id: cosine_similarity(movies_by_id[id], row)
            for other_id, row in movies_by_id.items()
            if other_id != id
        }
        assert list(matches.position) == [1, 2, 3, 4, 5]
        assert (
            matches.similar_id.is_unique and matches.similarity.is_monotonic_decreasing
        )
        assert list(matches.similarity) == pytest.approx(
            [similarities[id] for id in matches.similar_id]
        )
        if id >= 0:
            hits.extend(matches.similarity >= sorted(similarities.values())[-5] - 1e-9)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("overviews", [["?"], ["?", "one", "other"]], ids=len)
def test_similarity_search_returns_all_pairs_for_small_catalogs(spark, overviews):
    rows = [
        make_snapshot(id, overview=text)
        for id, text in enumerate([*overviews, " ", None])
    ]
    ids = range(len(overviews))
    pairs_df = find_similar_titles(silver(spark, rows)).select("id", "similar_id")
    assert_same_rows(
        pairs_df, [(id, other_id) for id in ids for other_id in ids if id != other_id]
    )


def test_genre_effects_match_ridge_regression_solution(spark, either_dataset):
    query = "SELECT coalesce(pieces, []), vote_average FROM movies WHERE vote_average NOT NULL"
    genre_lists, ratings = zip(*fetch_reference_rows(either_dataset, query))
    genre_names = sorted(set().union(*genre_lists) - {"", "Unknown"})
    design_matrix = np.array(
        [
            [1, *(name in movie_genres for name in genre_names)]
            for movie_genres in genre_lists
        ],
        dtype=float,
    )
    penalty_matrix = np.eye(len(genre_names) + 1)[1:]
    targets = [*ratings, *[0] * len(genre_names)]
    intercept, *effects = np.linalg.lstsq(
        np.vstack([design_matrix, penalty_matrix]), targets
    )[0].tolist()
    counts = design_matrix.sum(axis=0).astype(int).tolist()[1:]
    expected = [(*row, intercept) for row in zip(genre_names, counts, effects)]
    assert_same_rows(genres.genre_rating_effects(spark, either_dataset), expected)


def test_distributed_and_local_genre_effects_match(spark):
    genre_strings = ["Drama", "Drama, War", "War, Farce", None]
    rows = [
        make_snapshot(id, genres=names, vote_average=2.0 * id)
        for id, names in enumerate(genre_strings)
    ]
    movies_df = silver(spark, rows)
    assert_same_rows(
        estimate_rating_effects(movies_df, local_cells=0),
        estimate_rating_effects(movies_df),
    )


def test_value_at_exactly_three_standard_deviations_is_not_an_outlier(spark):
    rows = [
        make_snapshot(id, popularity=value)
        for id, value in enumerate([14.0] * 9 + [189.0])
    ]
    assert_same_rows(
        compute_robust_baselines(silver(spark, rows)),
        [("Drama", 10, 10, 0, 31.5, 52.5)],
    )


def test_outliers_are_removed_iteratively(spark):
    values = [0.1] * 30 + [50.0, 1e6]
    rows = [make_snapshot(id, popularity=value) for id, value in enumerate(values)]
    baselines_df = compute_robust_baselines(
        silver(spark, [*rows, make_snapshot(99, genres="War")])
    )
    assert_same_rows(
        baselines_df, [("Drama", 32, 30, 2, 0.1, 0.0), ("War", 1, 1, 0, 50.0, 0.0)]
    )
