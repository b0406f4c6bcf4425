"""A small random dataset with far more edge cases than the sample datasets.

It includes skew (one movie and one file hold a third of the rows), tied values, timestamps on
window boundaries and in a daylight-saving gap, and frequent nulls in every nullable column. All
data is synthetic, including the malformed pages and lines.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import (
    DAY,
    key,
    make_bronze_lines,
    make_movie,
    make_file_event,
    make_api_page,
)

HOT_MOVIE_ID = 7

_BOUNDARY_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 4, 29, 15),
    datetime(2026, 5, 2, 14, 59, 59, 999999),
    datetime(2026, 5, 2, 15),
    datetime(2026, 5, 18),
    datetime(2026, 5, 22, 14),
    datetime(2026, 5, 22, 15),
    datetime(2026, 5, 25),
    datetime(2026, 5, 29, 15),
    datetime(2026, 6, 1, 15),
    datetime(2026, 6, 2, 3),
]
_GENRES = {1: "Heist", 2: "Road Story", 3: "Ciné-Poème", 4: "Farce"}
_GENRE_STRINGS = [
    None,
    "",
    " ",
    "Unknown",
    "Heist",
    "heist",
    "Heist, Heist, Farce",
    " Farce ,Road Story,, Unknown",
    "Road Story, Ciné-Poème, Heist",
    "Farce,\tHeist",
    "Newsreel,",
]
_GENRE_IDS = [None, [], [1], [2, 1], [4, 4, 3], [None, 1], [77], [77, 77, 88, 2]]
_RELEASE_DATE_STRINGS = [
    None,
    "",
    "  ",
    "2026-01-05",
    " 1999/12/31 ",
    "20260308",
    "Jan 5, 2026",
    "2026-03-08T02:30:00",
    "2026-02-30",
    "0000-00-00",
    "soon",
]
_TITLES = [
    "",
    "  ",
    "Echo",
    " echo ",
    'Quote " \\ \t',
    "Line\nbreak \u0085",
    "ピデガ 🎬",
    "null",
]
_MALFORMED_JSON = [
    '{"id": 1, "tit',
    "]",
    "[]",
    "null",
    "oops",
    "{} {}",
    "{},{}",
    '{"id": 1},,',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    start = datetime(2026, 4, 20)
    sampled = (
        start + rng.randrange(43 * 48) * timedelta(minutes=30) for _ in range(45)
    )
    timestamps = sorted({*_BOUNDARY_TIMESTAMPS, *sampled})
    lines = _generate_bronze_lines(rng, timestamps)
    files = sorted({row["source_file"] for row in lines})
    return {
        "api_pages": _generate_api_pages(rng, timestamps),
        "bronze_lines": lines,
        "bronze_records": _generate_bronze_records(rng, timestamps),
        "silver_movies": _silver(rng, timestamps),
        "file_events": _generate_file_events(rng, files),
        "lake_objects": _generate_lake_objects(rng, files),
        "genre_map": [
            {"genre_id": id, "genre_name": name} for id, name in _GENRES.items()
        ],
    }


def _generate_metrics(rng: Random) -> dict:
    popularity_samples = [rng.lognormvariate(3, 2), rng.uniform(1, 99)]
    return {
        "popularity": rng.choice([None, 0.0, 12.0, 12.0, *popularity_samples]),
        "vote_average": rng.choice([None, 0.0, 5.8, 7.89, 10.0, rng.uniform(0, 10)]),
        "vote_count": rng.choice([None, 0, 99, 100, 100, 199, 350, 350, 12345]),
    }


def _generate_movie(rng: Random) -> dict:
    return make_movie(
        rng.choice([None, HOT_MOVIE_ID, HOT_MOVIE_ID, *rng.sample(range(1, 70), 4)]),
        title=rng.choice([None, *_TITLES]),
        release_date=rng.choice(_RELEASE_DATE_STRINGS),
        genre_ids=rng.choice(_GENRE_IDS),
        overview=rng.choice([None, *_TITLES]),
        **_generate_metrics(rng),
    )


def _generate_json_movie(rng: Random) -> dict:
    fields = {
        **_generate_movie(rng),
        "extra": rng.choice([None, 1, "x", [1], {"id": 2}, True]),
    }
    if rng.random() < 0.2:
        fields["genre_ids"] = rng.choice(["none", "[1]", 3, {"a": 1}, True])
    return dict(rng.sample(sorted(fields.items()), rng.choice([10, 12, 12])))


def _generate_timestamp_string(rng: Random, ts: datetime) -> str | None:
    text = ts.isoformat()
    shifted = (ts - timedelta(hours=6)).isoformat()
    return rng.choice(
        [None, "never", text, f" {text}Z ", f"{text}+00:00", f"{shifted}-06:00"]
    )


def _silver(rng: Random, timestamps: list[datetime]) -> list[dict]:
    snapshot_keys = [
        (id, ts) for ts in [None, *timestamps] for id in rng.sample(range(1, 60), 9)
    ]
    first_poll = datetime(2026, 5, 11)
    poll_times = (
        first_poll + rng.randrange(700) * timedelta(minutes=20) for _ in range(300)
    )
    rows = []
    for id, ts in dict.fromkeys(
        snapshot_keys + [(HOT_MOVIE_ID, ts) for ts in poll_times]
    ):
        movie_rng = Random(id) if rng.random() < 0.7 else rng
        ages = [-1, 0, 30, 31, 365, 366, 9000]
        release_dates = [
            None,
            datetime(2020, 1, 1),
            (ts or timestamps[0]) - movie_rng.choice(ages) * DAY,
        ]
        row = {
            **make_movie(id, **_generate_metrics(rng)),
            "title": movie_rng.choice(_TITLES),
            "genres": movie_rng.choice(_GENRE_STRINGS),
            "release_date": movie_rng.choice(release_dates),
            "original_language": movie_rng.choice([None, "en", "EN", ""]),
            "overview": movie_rng.choice(
                [None, "", " ", f"Plot {movie_rng.randrange(9)}", f"Own {id}"]
            ),
            "audience_score": rng.choice([None, 0, 58, 78, 79, 100]),
            "source_page": rng.choice([None, 1, 2, 5]),
            "ingestion_timestamp": ts,
            "ingestion_date": rng.choice(
                [None, timestamps[0].date(), ts and ts.date()]
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_bronze_records(rng: Random, timestamps: list[datetime]) -> list[dict]:
    rows = []
    for index, size in enumerate(
        [150, *(rng.choice([1, 2, 12, 20]) for _ in range(35))]
    ):
        ts = rng.choice(timestamps) + rng.choice([0, 0, 1]) * timedelta(microseconds=1)
        name = key(f"{rng.choice('aZé')} {index}")
        for line_no in range(1, size + 1):
            metadata = {
                "source_page": 1,
                "ingestion_timestamp": _generate_timestamp_string(rng, ts),
            }
            rows.append(
                {
                    "source_file": name,
                    "line_no": line_no,
                    **_generate_movie(rng),
                    **metadata,
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_bronze_lines(rng: Random, timestamps: list[datetime]) -> list[dict]:
    names = [
        key(f"year=2026/month=05/day={day:02}/dätä {day}+%.1") for day in range(10, 34)
    ]
    names += [
        "1bronce/movies/Popular/a.json",
        "1bronce/movies/popular/a.JSON",
        "other/a.json",
    ]
    rows = make_bronze_lines(key("blank"), "", " \t\r") + make_bronze_lines(
        key("blank reversed"), " \t\r", ""
    )
    rows += (
        make_bronze_lines(key("comma"), ",")
        + make_bronze_lines(key("bare"), "{}")
        + make_bronze_lines(key("again"), "{}")
    )
    valid_line = '{"id": 1, "title": "Twice", "vote_count": 100}'
    rows += make_bronze_lines(key("sent"), valid_line) + make_bronze_lines(
        key("resent"), valid_line
    )
    for index, name in enumerate(names):
        ts, lines = rng.choice(timestamps), []
        for _ in range(90 if index == len(_MALFORMED_JSON) else rng.choice([1, 6, 12])):
            fields = {**_generate_json_movie(rng), "source_page": 2}
            fields["ingestion_timestamp"] = _generate_timestamp_string(rng, ts)
            line = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
            lines += rng.choice(
                [[line], [line, line], [f"{line},"], [f"\t {line}, \r", ""]]
            )
        if index < len(_MALFORMED_JSON):
            lines.insert(rng.randrange(len(lines) + 1), _MALFORMED_JSON[index])
        rows += make_bronze_lines(name, *lines)
    rng.shuffle(rows)
    return rows


def _generate_api_pages(rng: Random, timestamps: list[datetime]) -> list[dict]:
    faults = [
        {"http_status": 400},
        {"http_status": None},
        {"http_status": 399},
        {"body": None},
        {"body": "{}"},
        {"body": ' {\n"results": []\n}\n'},
        {"body": "<html>"},
        {"body": '{"results": [{"id": 1}'},
        {"body": '{"results": []} x'},
        {"body": "[]"},
        {"page_no": 7},
    ]
    rows = [make_api_page(timestamps[0] - DAY, 6, [make_movie()])]
    for index, ts in enumerate(
        [
            *rng.sample(sorted({*timestamps} - {*_BOUNDARY_TIMESTAMPS}), 15),
            *_BOUNDARY_TIMESTAMPS,
        ]
    ):
        pages = [
            make_api_page(ts, page_no, [_generate_json_movie(rng) for _ in range(3)])
            for page_no in range(1, 7)
        ]
        if index < len(faults):
            rng.choice(pages[:5]).update(faults[index])
        rows += pages + rng.sample(pages, 2)
    rng.shuffle(rows)
    return rows


def _generate_file_events(rng: Random, files: list[str]) -> list[dict]:
    rows = []
    event_time = datetime(2026, 5, 19, 23, 40)
    for event_id in range(60):
        event_time += timedelta(
            seconds=rng.choice([0, 120, 300, 300, 300.000001, 3000])
        )
        keys = rng.choices(
            [None, key("deleted"), *files[2:]], k=rng.choice([0, 1, 1, 3])
        )
        rows += [make_file_event(event_id, event_time, *keys)] * rng.choice([1, 1, 2])
    rows.append({**make_file_event(60, event_time), "records": None})
    rng.shuffle(rows)
    return rows


def _generate_lake_objects(rng: Random, files: list[str]) -> list[dict]:
    silver_paths = [
        "year=2026/month=05/day=01/a.parquet",
        "year=2026/month=05/day=01/b.parquet",
        "year=2026/month=05/day=01/.parquet",
        "year=2026/month=05/day=01/a.parquet\n",
        "year=2026/month=05/day=01/deeper/a.parquet",
        "year=2026/month=05/day=02/tiny 1.parquet",
        "year=2026/month=05/day=02/tiny 2.parquet",
        "year=2026/month=02/day=30/a.parquet",
        "year=2026/month=5/day=1/a.parquet",
        "a.parquet",
    ]
    keys = [
        *files,
        *(f"2silver/movies/{name}" for name in silver_paths),
        "2Silver/a",
        "3gold/a",
    ]
    start = datetime(2026, 5, 19, 23, 40)
    return [
        {
            "object_key": name,
            "size_bytes": 1 if "tiny" in name else rng.choice([0, 10, 1 << 40]),
            "modified_at": start + rng.randrange(400) * timedelta(minutes=1),
        }
        for name in keys
    ]
