"""Per-genre statistics that control for outliers and co-occurring genres."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from filmstrata.functions.columns import alias_columns, clamped_mean
from filmstrata.functions.genres import distinct_genres, known_genres
from filmstrata.operators.joins import Lookup
from filmstrata.workspace import materialize, materialize_to_parquet

OUTLIER_DEVIATIONS = 3.0
EFFECT_PENALTY = 1.0

# Maximum number of genre pairs to multiply on the driver; larger matrices stay distributed.
MAX_LOCAL_CELLS = 1 << 20

# Prevents floating-point error from dropping a value that lies exactly on the bound.
_ROUNDING_MARGIN = 1 + 1e-12
_SOLVER_TOLERANCE = 1e-14


def compute_robust_baselines(
    movies: DataFrame, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each genre's popularity mean and standard deviation with iterative sigma clipping.

    Clipping repeats until no outliers remain, with one aggregation over all genres per iteration.
    A genre's retained values always form one interval, so only a table of bounds is carried
    between iterations.
    """
    popularity = col("popularity")
    mean = col("typical_popularity")
    genre_popularity = materialize(
        movies.where(popularity.isNotNull()).select(
            "id", explode(distinct_genres()).alias("genre"), popularity
        )
    )
    agg_exprs = {
        "movie_count": count("*"),
        "kept_count": count("kept"),
        "rounds": F.max("rounds"),
        "typical_popularity": clamped_mean("kept"),
        "spread": stddev_pop("kept"),
    }
    max_deviation = deviations * _ROUNDING_MARGIN * col("spread")
    lower_bound = greatest("lowest", mean - max_deviation)
    upper_bound = least("highest", mean + max_deviation)
    has_outliers = (lower_bound > col("lowest")) | (upper_bound < col("highest"))
    bound_columns = alias_columns(
        low=lower_bound,
        high=upper_bound,
        rounds=col("rounds") + has_outliers.cast("int"),
    )

    clipped = genre_popularity.withColumns({"kept": popularity, "rounds": lit(0)})
    while True:
        min_max_exprs = alias_columns(lowest=F.min("kept"), highest=F.max("kept"))
        genre_stats = materialize_to_parquet(
            clipped.groupBy("genre").agg(*alias_columns(**agg_exprs), *min_max_exprs)
        )
        if genre_stats.where(has_outliers).isEmpty():
            return genre_stats.select("genre", *agg_exprs)
        genre_bounds = Lookup(genre_stats.select("genre", *bound_columns), ["genre"])
        clipped = genre_bounds.join(genre_popularity, spread_by=["id"]).withColumn(
            "kept", when(popularity.between(col("low"), col("high")), popularity)
        )


def estimate_rating_effects(
    movies: DataFrame,
    penalty: float = EFFECT_PENALTY,
    local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Estimate each genre's additive effect on `base_rating` with ridge regression on genres.

    Spark aggregates the sparse normal equations over the distinct genre lists. The system has one
    unknown per genre plus the intercept, and is solved with the conjugate gradient method.
    """
    agg_exprs = alias_columns(movies=F.sum("movies"), ratings=F.sum("ratings"))
    # Every movie gets an intercept term, named '' so it cannot collide with a real genre.
    genre_lists = materialize(
        movies.where(col("vote_average").isNotNull())
        .groupBy(array_prepend(known_genres(), "").alias("terms"))
        .agg(*alias_columns(movies=count("*"), ratings=F.sum("vote_average")))
    ).withColumn("term", explode("terms"))
    term_totals = genre_lists.groupBy("term").agg(*agg_exprs).toArrow().sort_by("term")
    term_pairs = genre_lists.withColumn("partner", explode("terms"))
    gram_entries = term_pairs.groupBy("term", "partner").agg(
        F.sum("movies").alias("movies")
    )
    matvec = _make_matvec(materialize(gram_entries), term_totals["term"], local_cells)
    ridge_diagonal = penalty * (np.arange(len(term_totals)) > 0)
    effects = _solve_conjugate_gradient(
        lambda vector: matvec(vector) + ridge_diagonal * vector,
        term_totals["ratings"].to_numpy(),
        term_totals["movies"].to_numpy() + ridge_diagonal,
    )
    term_effects = term_totals.append_column("effect", pa.array(effects))
    return movies.sparkSession.createDataFrame(
        term_effects.slice(min(1, len(term_effects)))
    ).select(
        *alias_columns(genre="term", movie_count="movies"),
        "effect",
        lit(effects[0] if len(effects) else None).cast("double").alias("base_rating"),
    )


def _make_matvec(
    matrix_entries: DataFrame, terms: pa.ChunkedArray, local_cells: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies the sparse matrix by a vector with one value per term."""
    get_term_indices = pd.Index(terms.to_numpy()).get_indexer

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        vector_df = matrix_entries.sparkSession.createDataFrame(
            pa.table({"partner": terms, "value": vector})
        )
        dot_product = F.sum(col("movies") * col("value")).alias("product")
        result = (
            matrix_entries.join(vector_df, "partner")
            .groupBy("term")
            .agg(dot_product)
            .toArrow()
        )
        return result.sort_by("term")["product"].to_numpy()

    if matrix_entries.count() > local_cells:
        return distributed_matvec
    row_terms, col_terms, movie_counts = (
        column.to_numpy() for column in matrix_entries.toArrow().columns
    )
    row_idx = get_term_indices(row_terms)
    col_idx = get_term_indices(col_terms)
    return lambda vector: np.bincount(row_idx, movie_counts * vector[col_idx])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a symmetric positive definite system by Jacobi-preconditioned conjugate gradient."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _SOLVER_TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
