"""Business rules shared by every layer of the lake."""

from typing import NamedTuple

# Minimum vote count for a rating to be trusted.
MIN_VOTES = 100

# Length of the Gold rolling window, which ends at the refresh time.
WINDOW_DAYS = 30

# Number of listing pages required for a fetcher run to be complete.
PAGES_PER_RUN = 5

# Object key prefix and suffix for Bronze listing files, and prefixes for Silver and Gold.
LISTING_PREFIX = "1bronce/movies/popular/"
LISTING_SUFFIX = ".json"
SILVER_AREA = "2silver/"
SILVER_PREFIX = SILVER_AREA + "movies/"
GOLD_PREFIX = "3gold/"

# The fetcher is scheduled on Mondays and Fridays (Monday = 0).
SCHEDULE_WEEKDAYS = (0, 4)
SCHEDULE_LOCAL_HOUR = 8
SCHEDULE_ZONE = "America/Mexico_City"

# Gold is refreshed on the same days at this hour in UTC, one hour after the fetcher starts.
REFRESH_UTC_HOUR = 15

UNKNOWN_GENRE = "Unknown"

# The listing's public genre IDs and names, used when no genre table is supplied.
STANDARD_GENRES = {
    28: "Action",
    12: "Adventure",
    16: "Animation",
    35: "Comedy",
    80: "Crime",
    99: "Documentary",
    18: "Drama",
    10751: "Family",
    14: "Fantasy",
    36: "History",
    27: "Horror",
    10402: "Music",
    9648: "Mystery",
    10749: "Romance",
    878: "Science Fiction",
    10770: "TV Movie",
    53: "Thriller",
    10752: "War",
    37: "Western",
}

# The genre map is a small, curated lookup embedded as a literal in the load's query plan. Its size
# is validated first so that a corrupt map fails with a clear error.
MAX_GENRES = 1024


class ScoreWeights(NamedTuple):
    """Score weights for popularity, rating (0-100 scale) and vote count (in hundreds)."""

    popularity: float = 0.4
    rating: float = 0.4
    votes: float = 0.2


SCORE_WEIGHTS = ScoreWeights()
