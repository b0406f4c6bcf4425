"""Data quality predicates that select records for analysis. Null values always fail."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim

from filmstrata.rules import MIN_VOTES


def has_enough_votes(min_votes: int = MIN_VOTES) -> Column:
    """Check whether the vote count meets the minimum for a reliable rating."""
    return col("vote_count").isNotNull() & (col("vote_count") >= min_votes)


def passes_quality_gate(min_votes: int = MIN_VOTES) -> Column:
    """Check whether a Bronze record meets the quality requirements for Silver."""
    return (
        has_enough_votes(min_votes) & col("id").isNotNull() & col("title").isNotNull()
    )


def has_ingestion_timestamp() -> Column:
    """Check whether a row has an ingestion timestamp, which identifies its run."""
    return col("ingestion_timestamp").isNotNull()


def has_popularity_and_rating() -> Column:
    """Check whether a movie has both metrics required for scoring and overexposure checks."""
    return col("popularity").isNotNull() & col("vote_average").isNotNull()


def has_text(text: Column | str) -> Column:
    """Check whether a string contains at least one non-space character."""
    return coalesce(trim(text) != "", lit(False))
