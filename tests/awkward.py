"""Generate synthetic input tables with ties, nulls, duplicates, gaps and boundary values."""

import json
import math
import random
from datetime import timedelta

from tests.support import at

_STREETS = [
    None,
    "",
    "1 Mill St.",
    "1 MILL ST",
    "12 1/2 O'Neil  Rd",
    "???",
    "Unit\t5",
    "2 Elm",
]
_STATES = [
    None,
    "",
    "Zal",
    "ZAL",
    " zal 9",
    "Zál",
    "Zál",
    "null",
    "Ор-Ли",
    "‘Iō’",
    "하늘",
]
_CHOICES = {
    "name": [
        None,
        "",
        " ",
        "ab",
        "Alder Ales",
        "alder ale",
        "Older Ales!",
        "Elm 🍺",
        '}],"\\',
        "𝒜𝒜b",
    ],
    "brewery_type": [None, "", "micro", "MICRO", " micro", "bar", "closed"],
    "address_1": _STREETS,
    "address_2": [None, None, "Suite #4", "　Bay 2 "],
    "address_3": [None, None, "A&B, rear"],
    "city": [None, "", "Bend", "Bend", "Bend", "bend", " Bend", "St. Elm"],
    "state_province": _STATES,
    "postal_code": [None, "", "01234", "K49 3j", "٣9-é", "9 "],
    "country": [
        None,
        "123",
        "Brünhavia",
        "BRÜNHAVIA.",
        "Brunhavia ",
        *["United Tarvane"] * 6,
    ],
    "phone": [
        None,
        None,
        None,
        "",
        "n/a",
        "0000000",
        "555-0101",
        "+5550101",
        "555 0102²",
        "555010",
    ],
    "website_url": [
        None,
        "",
        "none",
        " HTTP://WWW.a.example:80",
        "a.example#x",
        "www.www.b.test/",
    ],
    "state": [*_STATES, *["Vengoral-Zalmo"] * 8],
    "street": _STREETS,
}
_EDGE_CASE_POSITIONS = [
    (None, None),
    (None, 5.0),
    (0.0, 0.0),
    (0.0, 7.0),
    (91.0, 5.0),
    (math.nan, 5.0),
    (90.0, 10.0),
    (90.0, -170.0),
    (-10.0, 180.0),
    (-10.0, -180.0),
    (-70.0, 40.0),
    (40.0, 70.0),
]

# No record is fetched on days 4 and 5, and only records without an id on day 7.
_FETCH_DAYS = [1, 2, 3, 6, 8, 9]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    raw_listings = [_random_listing(rng, 160) for _ in range(320)] + [{}, {}]
    runs = [_random_run(rng, run_id) for run_id in rng.sample(range(100), 40)]
    return {
        "raw_listings": _with_duplicates(rng, raw_listings),
        "daily_listings": _with_duplicates(rng, _random_daily_listings(rng)),
        "bronze_files": _random_files(rng),
        "fetch_runs": runs,
        "api_responses": _with_duplicates(
            rng, _random_responses(rng, [*runs[2:], {"run_id": 999}])
        ),
        "review_pairs": [
            (
                pair_id,
                _random_id(rng, 200) or "x",
                _random_id(rng, 200) or "x",
                rng.choice([None, True, False]),
            )
            for pair_id in range(-8, 60)
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_id(rng, n_ids):
    return rng.choice(
        [None, "", "hot", "hot", "HOT", *[f"id{rng.randrange(n_ids)}"] * 12]
    )


def _random_listing(rng, n_ids):
    latitude, longitude = rng.choice(
        [
            rng.choice(_EDGE_CASE_POSITIONS),
            (40.0, -70.0),
            (round(rng.gauss(40, 0.012), 4), round(rng.gauss(-70, 0.012), 4)),
            (
                round(rng.gauss(-10, 0.004), 4),
                rng.choice([-1, 1]) * (180 - rng.randrange(9) / 1e3),
            ),
        ]
    )
    fields = {name: rng.choice(values) for name, values in _CHOICES.items()}
    return fields | {
        "id": _random_id(rng, n_ids),
        "latitude": latitude,
        "longitude": longitude,
    }


def _random_daily_listings(rng):
    versions = [_random_listing(rng, 1) for _ in range(24)]
    rows = []
    for record_id in rng.sample(range(1000), 260):
        id_number = rng.randrange(150, 175)
        fetched_at = at(
            rng.choice(_FETCH_DAYS), rng.choice([0, 0, 12, 24 - 1e-6 / 3600])
        )
        delay_micros = rng.choice([0, 1500, -1500, 3600e6, 86_400e6, 3 * 86_400e6])
        rows.append(
            versions[(id_number + rng.choice([0, 0, 0, 1])) % len(versions)]
            | {
                "id": rng.choice([None, "hot", *[f"id{id_number}"] * 4]),
                "record_id": record_id,
                "fetched_at": fetched_at,
                "arrived_at": fetched_at + timedelta(microseconds=delay_micros),
            }
        )
    return [*rows, {"record_id": 1000, "fetched_at": at(7), "arrived_at": at(20)}]


def _random_page(rng):
    def random_record():
        fields = {
            k: v
            for k, v in _random_listing(rng, 30).items()
            if v == v and rng.random() < 0.9
        }
        schema_drift_cases = [
            {"longitude": "-1.50"},
            {"latitude": "north"},
            {"phone": 5550101, "Phone": "1"},
            {
                "owner": {"id": "nested", "note": "see [2], {old}"},
                "tags": [],
                "verified": True,
            },
            *[{}] * 6,
        ]
        return fields | rng.choice(schema_drift_cases)

    return [random_record() for _ in range(rng.randint(1, 3))]


def _random_files(rng):
    names = [
        f"raw_page={page}_items={size}.json" for page in range(9) for size in (2, 200)
    ]
    names += [
        "notes.txt",
        "_hidden.json",
        "../raw_page=1_items=2.json.gz",
        "a:b+c%20.json",
    ]
    rows = []
    for feed_id in (-1, 1, 2, 3, 4, 2**40):
        for name in rng.sample(names, 12):
            valid_json = json.dumps(_random_page(rng))
            content = rng.choice(
                [
                    *[valid_json] * 5,
                    valid_json[: rng.randrange(len(valid_json))],
                    "",
                    "[]",
                ]
            )
            rows.append(
                (feed_id, name, at(rng.choice([1, 2]), rng.choice([0, 23])), content)
            )
    return rows


def _random_run(rng, run_id):
    return {
        "run_id": run_id,
        "feed_id": rng.randrange(1, 14),
        "started_at": at(rng.choice([3, 4]), rng.choice([0, 23])),
        "first_page": rng.choice([None, None, None, 1, 1, 2, 0, 51]),
        "per_page": rng.choice([None, 2, 200]),
        "last_page": rng.choice([None, None, 1, 3, 2**31 - 1]),
    }


def _random_responses(rng, runs):
    rows = []
    for run in runs:
        for attempt in (1, 2):
            for page in rng.sample(range(1, 7), rng.choice([5, 6, 6])):
                body = json.dumps(
                    _random_page(rng), ensure_ascii=False, indent=rng.choice([None, 1])
                )
                edge_cases = [
                    (200, 5, "[]"),
                    (200, 5, " [\n]\n"),
                    (399, 30_000, body),
                    (200, 30_001, body),
                    (400, 7, body),
                    (None, 9, None),
                    (
                        200,
                        9,
                        rng.choice(
                            [None, body[:-1], '{"id": "x"}', "[] oops", "[{'id': 1}]"]
                        ),
                    ),
                ]
                response = rng.choice(
                    [*edge_cases, *[(200, rng.randrange(99), body)] * 14]
                )
                rows.append((run["run_id"], attempt, page, *response))
    return rows
