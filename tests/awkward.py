"""Small synthetic input tables covering edge cases: hot keys, ties, nulls and malformed records."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.builders import NOON, make_core, make_launch, make_page, payload

_NEW_YEAR = datetime(2023, 1, 1, tzinfo=UTC)
_UNPARSEABLE_DATES = [
    "",
    "soon",
    "2023-02-30",
    "2023-06-01 10:00:00",
    "2023-06-01T24:00:00Z",
    "20230601",
    "2023-06",
]
_CUSTOMERS = [
    "Orbital Post",
    "Orbital Post",
    "orbital post",
    "Ägir",
    "Zenith ",
    "",
    "\U0001f680",
    "ｚ",
]
_TIME_SUFFIXES = [
    "",
    "T00:00:00",
    "T00:00:00Z",
    "T00:00:00.000Z",
    "T00:00:00.000001Z",
    "T00:30:00+02:00",
    "T23:59:59.5-05:30",
]
_FAILURES = [
    *(" Leak ", "LEAK", "", None, 7, []),
    *({"time": -3, "reason": "leak"}, {"time": "9", "reason": 1}, {"time": 2.5}),
]
_CREW = [
    *"abcde",
    "",
    None,
    3,
    {"crew": "a", "role": "Pilot"},
    {"crew": "a", "role": ""},
    {"crew": "f", "role": 2},
    {},
]
_INVALID_OVERRIDES = [
    {"name": None},
    {"id": 5},
    {"flight_number": 1.5},
    {"payloads": None},
    {"ships": ["tug", 1], "links": {"patch": []}},
    {"payloads": ["p1", "p2", "p1"]},
    {"payloads": ["p3"]},
    {"payloads": ["p4"], "tbd": "maybe"},
    {"payloads": ["p1", "nowhere"]},
    {"payloads": ["p1", None]},
]
_COERCIBLE_OVERRIDES = [
    {"flight_number": "7", "window": 60.0, "success": "No", "upcoming": 0},
    {"payloads": [{"id": "p1", "name": "12", "mass_kg": "1.5", "colour": None}]},
    {"upcoming": "ON", "Weather": {"wind": 3}},
    {"details": '{"quoted": "object"}', "cores": [{"serial": [1]}]},
]
_MALFORMED_DOCS = [
    None,
    "",
    "null",
    "[]",
    '"gone"',
    '{"id": "cut',
    "{} {}",
    "{'id': 'a'}",
]


def generate_tables(seed=1):
    rng = random.Random(seed)
    return {
        "raw_launches": _generate_raw_launches(rng),
        "launch_docs": _generate_launch_docs(rng),
        "api_pages": _generate_api_pages(rng),
        "launch_records": _generate_launch_records(rng),
        "payload_records": _generate_payload_records(rng),
    }


def _random_date(rng, years=(2019, 2021, 2022, 2023)):
    """Return a date string roughly whole days from New Year to exercise period boundaries. Some are unparseable."""
    if rng.random() < 0.08:
        return rng.choice(_UNPARSEABLE_DATES)
    day = datetime(rng.choice(years), 1, 1) + timedelta(
        days=rng.choice([-1, 0, 0, 0, 1, 2, 4, 30, 31])
    )
    return day.date().isoformat() + rng.choice(_TIME_SUFFIXES)


def _random_list(rng, values, max_length=3):
    return rng.choices(values, k=rng.randint(0, max_length))


def _random_launch(rng, index, date):
    payloads = [
        payload(
            f"p{rng.randrange(30)}",
            mass_kg=rng.choice([None, 0, 100, 100, 2500.25]),
            orbit=rng.choice([None, "LEO", "leo"]),
            type=rng.choice([None, "Smallsat"]),
            customers=_random_list(rng, _CUSTOMERS),
        )
        for _ in range(rng.randint(0, 3))
    ]
    shared_cores = [None, "hot", f"c{index // 2}", f"c{index // 2 + 1}"]
    cores = [
        make_core(
            rng.choice(shared_cores if index % 40 < 25 else [f"d{index}"]),
            flight=rng.choice([None, 1, 2]),
            landing_type=rng.choice([None, "BARGE"]),
            **{
                flag: rng.choice([None, True, True, False])
                for flag in ("landing_attempt", "landing_success")
            },
        )
        for _ in range(rng.randint(0, 3))
    ]
    return make_launch(
        f"L{index}",
        date,
        name=rng.choice(
            [
                "Twin Star",
                "twinstar",
                "TWIN  STAR",
                "Étoile",
                "éTOILE",
                " ",
                f"Flight {index}",
            ]
        ),
        launchpad=rng.choice(["north", "north", "north", "North", "", "south"]),
        rocket=rng.choice(["Heron", "Heron", "Wren"]),
        flight_number=rng.randrange(20),
        success=rng.choices([True, False, None], [20, 1, 2])[0],
        window=rng.choice([None, -5, 0, 0, 1, 86_400, 40 * 86_400]),
        static_fire_date_utc=rng.choice(
            [None, date, _random_date(rng), _random_date(rng, [2018])]
        ),
        static_fire_date_unix=rng.choice([None, 1609459200]),
        date_unix=1609459200,
        fairings=rng.choice([None, make_launch()["fairings"]]),
        capsules=(
            _random_list(rng, ["hot", f"k{index // 5}"], 1) if index % 3 == 0 else []
        ),
        payloads=payloads,
        cores=cores,
        failures=_random_list(rng, _FAILURES, 2),
        crew=_random_list(rng, [*_CREW, f"person{index // 2}"]),
    )


def _generate_raw_launches(rng):
    documents = [_random_launch(rng, index, _random_date(rng)) for index in range(160)]
    return [
        {
            "id": document["id"],
            "launch_data": json.dumps(document, ensure_ascii=rng.random() < 0.5),
            "ingested_at": _NEW_YEAR + timedelta(days=rng.choice([-1e-6, 0, 0, 2, 70])),
        }
        for document in documents
    ]


def _random_source_document(rng):
    index = rng.choice([200, rng.randrange(150, 200), rng.randrange(150, 200)])
    document = _random_launch(rng, index, _random_date(rng, [2022, 2023, 2024, 2025]))
    return {
        **document,
        **rng.choice(
            [
                {},
                {},
                {},
                {"upcoming": True},
                rng.choice(_COERCIBLE_OVERRIDES),
                rng.choice(_INVALID_OVERRIDES),
            ]
        ),
    }


def _generate_launch_docs(rng):
    documents = [
        *(_random_source_document(rng) for _ in range(120)),
        *(make_launch("x") | overrides for overrides in _INVALID_OVERRIDES),
    ]
    raw_docs = [*map(json.dumps, documents), *_MALFORMED_DOCS]
    return [
        {
            "doc_id": doc_id,
            "run_no": rng.randint(1, 3),
            "received_at": NOON + timedelta(hours=rng.choice([0, 0, 12, 13, 40])),
            "doc": raw_doc,
        }
        for doc_id, raw_doc in enumerate(raw_docs)
    ]


def _generate_api_pages(rng):
    edge_case_overrides = [
        {"http_status": None},
        {"http_status": 400},
        {"http_status": 399},
        {"body": "{}"},
        {"body": '{"docs": null}'},
        {"body": '{"docs": {}, "hasNextPage": true}'},
        {"body": '{"hasNextPage": true}'},
        {
            "body": json.dumps(
                {"docs": [make_launch("y", "2026-01-01")], "hasNextPage": "true"}
            )
        },
        {
            "body": json.dumps(
                {"docs": [json.dumps(make_launch("quoted", "2026-01-01"))]}
            )
        },
        {"body": json.dumps({"docs": [None, 3, [], "text", {}]})},
        {"page_no": 0},
        {"page_no": 9},
        *({"body": raw_doc} for raw_doc in _MALFORMED_DOCS),
    ]
    pages = [
        make_page(50, n, [_random_source_document(rng)], more=n != 44, run_no=2)
        for n in range(1, 47)
    ]
    for fetch_id, overrides in enumerate([*edge_case_overrides, {}, {}, {}]):
        num_pages = rng.randint(1, 3)
        fetch_pages = [
            make_page(
                fetch_id,
                n,
                [_random_source_document(rng) for _ in range(rng.randint(0, 6))],
                n < num_pages,
                run_no=fetch_id % 3,
            )
            for n in range(1, num_pages + 1)
        ]
        rng.choice(fetch_pages).update(overrides)
        pages += fetch_pages
    pages += [
        make_page(60, 1, more=True, run_no=7),
        *rng.sample(pages, 10),
        *[pages[3]] * 30,
    ]
    return rng.sample(pages, len(pages))


def _generate_launch_records(rng):
    records = [
        {
            "record_id": record_id,
            "received_at": _NEW_YEAR
            + timedelta(days=rng.choice([0, 0, 7, 8, 31, 60, 61, 130])),
            "launch_id": rng.choice(
                ["L1", f"L{rng.randrange(20)}", f"L{rng.randrange(100, 260)}"]
            ),
            "launch_name": rng.choice([None, "Twin Star", "Twin Star", "Twin Star"]),
            "launchpad": rng.choice([None, "north", "north", "north"]),
            "rocket": "Heron",
            "flight_number": rng.choice([None, 1, 1, record_id]),
            "date_utc": rng.choice(
                [
                    None,
                    "2023-01-01",
                    "2023-01-01",
                    _random_date(rng),
                    _random_date(rng, [2023]),
                ]
            ),
            "static_fire_date_utc": rng.choice([None, _random_date(rng)]),
            "upcoming": rng.choice([None, True, True, True, False, False]),
            "success": rng.choice([None, True, True, True]),
            "payload_ids": rng.choice(
                [
                    None,
                    *[_random_list(rng, ["p1", "p1", None, f"p{rng.randrange(60)}"])]
                    * 4,
                ]
            ),
            "cores": rng.choice(
                [
                    None,
                    [None],
                    [make_core(""), make_core(None)],
                    [make_core(f"c{record_id % 50}")],
                ]
            ),
        }
        for record_id in range(400)
    ]
    records += [*rng.sample(records, 30), *[records[0]] * 50]
    return rng.sample(records, len(records))


def _generate_payload_records(rng):
    return [
        {
            "payload_id": f"p{index}",
            "payload_name": None if index % 10 == 3 else f"Payload {index}",
            "payload_type": rng.choice([None, "Smallsat"]),
            "orbit": rng.choice([None, "LEO"]),
            "mass_kg": rng.choice([None, -1.0, 0.0, 100.0, 2500.25]),
            "mass_lbs": rng.choice([None, 220.5]),
            "customers": rng.choice(
                [
                    None,
                    _random_list(rng, _CUSTOMERS),
                    _random_list(rng, [*_CUSTOMERS, None] if index > 2 else ["a"]),
                ]
            ),
        }
        for index in range(50)
    ]
