"""A small synthetic history with patterns the models should learn, plus edge-case rows.

A movie's genre determines its overview vocabulary, rating and popularity. Popularity decays by
a few percent a day, and some movies drop off the list.
"""

from datetime import datetime
from random import Random

from tests.rows import DAY, make_snapshot

# Mean rating and initial popularity per genre.
_GENRES = {
    "Heist": (4.5, 900.0),
    "Farce": (6.0, 100.0),
    "Road Story": (7.0, 300.0),
    "Ciné-Poème": (8.5, 50.0),
}
_EDGE_CASE_OVERRIDES = [
    {"genres": None},
    {"genres": "Unknown, "},
    {"overview": None},
    {"overview": "  "},
    {"overview": "ピデガ 🎬"},
    {"popularity": None},
    {"popularity": 0.0},
    {"vote_average": None},
    {"vote_count": 3},
    {"vote_count": None},
    {"release_date": None, "original_language": None, "adult": None},
]
_FIRST_RUN = datetime(2026, 4, 10, 14)
_DAYS = 52


def generate_training_history(num_movies: int = 400) -> list[dict]:
    rng, rows = Random(1), []
    for id in range(num_movies):
        genre_index, (genre, (rating, initial_popularity)) = rng.choice(
            list(enumerate(_GENRES.items()))
        )
        words = [f"word{genre_index}x{rng.randrange(12)}" for _ in range(6)] + [
            "The",
            "of",
        ]
        movie = {
            "genres": genre,
            "overview": " ".join(rng.sample(words, len(words))),
            "vote_average": rating + rng.uniform(-0.5, 0.5),
            "vote_count": rng.randrange(100, 9000),
            **(rng.choice(_EDGE_CASE_OVERRIDES) if rng.random() < 0.15 else {}),
        }
        initial_popularity *= rng.uniform(0.7, 1.3)
        last_day = rng.choice([_DAYS, rng.randrange(5, _DAYS)])
        for day in range(rng.randrange(4), last_day, 4):
            fields = {
                "popularity": initial_popularity * 0.97**day * rng.uniform(0.95, 1.05),
                **movie,
            }
            rows += [make_snapshot(id, _FIRST_RUN + day * DAY, **fields)] * rng.choice(
                [1, 1, 2]
            )
    return [*rows, make_snapshot(1, None), make_snapshot(num_movies, None)]
