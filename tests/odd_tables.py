"""Edge-case rows for the input tables. All data is synthetic, and the malformed text is intentional."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from tests.support import make_delivery_line

COORDINATES = [
    *[
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, -0.0),
        (0.001, -0.001),
        (0.0, 90.0),
        (0.0, -90.0),
        (0.0, 180.0),
    ],
    *[
        (90.0, 0.0),
        (90.0, 120.0),
        (89.999, -60.0),
        (-90.0, 0.0),
        (-89.98, 77.0),
        (81.1, 5.0),
        (81.0, 5.0),
    ],
    *[
        (60.0, 180.0),
        (60.0, -180.0),
        (60.001, 179.995),
        (60.002, -179.95),
        (72.0, 170.0),
        (50.0, -170.0),
    ],
    *[
        (30.0, -35.0),
        (-0.25, -0.25),
        (10.0, 10.0),
        (10.04, 10.0),
        (10.08, 10.0),
        (10.13, 10.0),
        (-25.0, 135.0),
    ],
    *[
        (None, None),
        (None, 5.0),
        (5.0, None),
        (nan, 0.0),
        (0.0, nan),
        (inf, 0.0),
        (90.5, 0.0),
        (60.0, 180.5),
    ],
]
LOCATIONS = [
    *[
        None,
        "",
        ",",
        "1.5",
        "NaN,0",
        "91,0",
        "0,181",
        "1,2,3",
        "(1, 2)",
        "1 N, 2 E",
        "1e999,0",
        "1d,2",
        "1,2\n",
    ],
    *[
        "1.5,2.5",
        "1.50 , 2.5",
        " 15e-1,+2.5 ",
        "-0.0,0",
        "0,-0",
        ".5,5.",
        "\t1,2",
        "١,٢",
        "90,-180",
        "0x1p1,2",
    ],
]
CLASSES = [
    None,
    "",
    " ",
    "K5",
    "K5",
    "K5",
    "k5",
    " K5",
    "K5 ",
    "Ｋ5",
    "KK6",
    "É1",
    "é1",
    "Alloy, X",
    "😀",
    "￮",
    "a=b",
]
MASSES = [
    None,
    nan,
    inf,
    -inf,
    -1.0,
    0.0,
    4e-4,
    1.0,
    1.0,
    2.0,
    21.0,
    21.5,
    300.25,
    2.3e7,
    2e23,
]
YEARS = [
    None,
    -5,
    0,
    913,
    1699,
    1700,
    1799,
    1800,
    1990,
    1990,
    1995,
    2000,
    2001,
    2050,
    2051,
]
NAMES = [
    None,
    "",
    " padded ",
    'a "quote"',
    "back\\slash",
    "two\nlines\r",
    "\x00",
    "Ünï😀 ",
    "long " * 2000,
]
NUMBER_TEXTS = [
    *[
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x10",
        "--1",
        "\t1",
        "٣",
        "1e",
        "1.2.3",
        "1 2",
        "+",
    ],
    *[" 7 ", "+1.e2", "-.5", "007"],
]
ID_TEXTS = [
    "",
    " 1",
    "1.0",
    "1e3",
    "+3",
    "-4",
    "0005",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    "٣",
]
DATES = [
    *["", "1/1/1880", "01/01/188", "01/01/-880", "01/01/ 880", "01/01/١٨٨٠"],
    *["01/01/0860", "😀😀/01/2050", "01/01/1699"],
]
BODIES = [
    *[
        "",
        " ",
        "null",
        "[]",
        "7",
        '"text"',
        "{",
        '{"id": 1',
        '{"id": 1} junk',
        '{"id": 1}{"id": 2}',
        "{},{}",
        "{},1]",
    ],
    *[
        "{'id': 1}",
        "{}",
        ' {"id": 1} ',
        '{"": 1, "Year": 1990, "a.b": true, "tags": [1, "x"]}',
    ],
    '{"name": "\\u00e9 \\"q\\" \\ud83d\\ude00", "nametype": 5, "recclass": "", "fall": ["Fell"]}',
    '{"mass": null, "massFF": "2.5e1", "year": "0913", "id": "+7", "lat": "1.5", "lon": -0.0}',
    '{"mass": "heavy", "massFF": 3, "year": 1990.0, "id": 1e3, "lat": " 1", "lon": "NaN"}',
    '{"mass": true, "year": 2147483648, "id": 9223372036854775808, "lat": {}, "lon": "1e999"}',
    '{"mass": 12345678901234567890123, "year": -5, "id": 9223372036854775807, "lat": 1E2}',
    *[
        '{"location": " 1.5 , 2.5"}',
        '{"location": "91,0"}',
        '{"location": [1, 2]}',
        '{"location": 5}',
    ],
    *[
        '{"location": {"lat": " 1.5", "lon": 2}}',
        '{"location": {"lat": 1}}',
        '{"location": {"Lat": 1, "Lon": 2}}',
    ],
    *[
        '{"location": {"lat": true, "lon": 2}}',
        '{"location": {"lat": -0.0, "lon": 180}}',
        '{"pin": "1,2"}',
    ],
    *[
        '{"location": null, "pin": {"location": "3,4"}}',
        '{"location": "", "pin": {"location": "3,4"}}',
    ],
    *[
        '{"pin": {"location": {"lat": 5, "lon": 6}}}',
        '{"pin": {"location": null}}',
        '{"pin.location": "1,2"}',
    ],
    '{"location": "{\\"lat\\": 1, \\"lon\\": 2}"}',
]
DICTIONARY = [
    *["K5,2", "K5,2", "K5,1", "K5,30", "KK6, 7 ", "É1,9,note", "k5 ,3", "Unused,-4"],
    *["Alloy, X,5", "", "type,id", "Z,2147483648"],
]
EXAMPLES = [
    *["1,5", "1.0 , 5e1", "2,-3", "3,0,more", "9,4", "2.5,1", "4,7", "8,1"],
    *["", "label,value", "1", "1,NaN", "1;2"],
]
FILE_NAMES = ["a.txt", "A.txt", "a.txt ", "", "é/=%.txt"]
BOXES = [
    *[
        (-180, 180, -90, 90),
        (0, 90, 0, 90),
        (0, 90, 0, 90),
        (-90, 0, -90, 0),
        (170, -170, 50, 72),
        (0, 0, 0, 0),
    ],
    *[
        (180, -180, 0, 90),
        (12, 11, -90, 90),
        (180, 180, 0, 90),
        (20, 21, 20, 21),
        (0, 90, 50, 10),
    ],
    *[(None, 10, 0, 10), (0, 181, 0, 10), (0, 10, -91, 10), (nan, 10, 0, 10)],
]
CIRCLES = [
    *[
        ((0, 0), 0),
        ((0, 0), 0),
        ((0, 0), 1),
        ((90, 45), 5),
        ((-90, 9), 3),
        ((60, 179.99), 4),
        ((10.05, 10), 7),
    ],
    *[
        ((10, 10), 0),
        ((45, 45), 2),
        ((70, -175), 2500),
        ((-5, 5), 12000),
        ((1, 1), 25000),
        ((1, 1), 1e300),
    ],
    *[(None, 5), ((None, 0), 5), ((91, 0), 500), ((nan, 0), 5)],
    *[((0, 0), None), ((0, 0), -1), ((0, 0), nan), ((0, 0), inf)],
]
CORNERS = [
    *[
        ("90,-180", "-90,180"),
        (" 72 , 170", "50,-170"),
        ("0,0", "0,0"),
        ("35,0", "40,-70"),
        ("91,0", "0,10"),
    ],
    *[("here", "there"), ("10,10", None), (None, "0,0")],
]
YEAR_RANGES = [
    (None, None),
    (1800, 2000),
    (None, 1700),
    (2001, None),
    (2000, 1800),
    (-10, 1000),
    (-(2**31), 2**31 - 1),
]


def _generate_specimens(rng: random.Random) -> list[dict]:
    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    timestamps = [
        None,
        midnight,
        midnight,
        midnight - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    rows = []
    for lat, lon in COORDINATES * 6 + [(0.0, 0.0)] * 60:
        rows.append(
            {
                "name": rng.choice(NAMES),
                "nametype": rng.choice([None, "", "Valid", "Valid", "Relict"]),
                "recclass": rng.choice(CLASSES),
                "mass": rng.choice(MASSES),
                "fall": rng.choice([None, "", "Fell", "fell", "Found", "Found"]),
                "year": rng.choice(YEARS),
                "id": rng.choice([1, rng.randint(-40, 120), rng.randint(-40, 120)]),
                "lat": lat,
                "lon": lon,
                "location": rng.choice(
                    [f"{lat}, {lon}", f"{lon},{lat}", rng.choice(LOCATIONS)]
                ),
            }
        )
    rows += [{"id": 200, "location": location} for location in LOCATIONS]
    rows += rng.sample(rows, 30)
    entry_ids = rng.sample(range(-50, 1000), len(rows))
    return [
        {**row, "entry_id": entry_id, "reported_at": rng.choice(timestamps)}
        for entry_id, row in zip(entry_ids, rows, strict=True)
    ]


def _generate_delivery_lines(rng: random.Random) -> list[dict]:
    lines = [
        "",
        ";;;;;;;;;",
        "name;nametype;recclass;mass;fall;date;id;lat;lon;location",
        "a;b;c",
    ]
    lines += [
        make_delivery_line(location=""),
        make_delivery_line(location=";more"),
        make_delivery_line(location=" "),
    ]
    lines += [
        make_delivery_line(name='"Open', nametype="", recclass=" k5", fall=""),
        make_delivery_line(extra="x"),
    ]
    lines += [make_delivery_line(name="a;b"), make_delivery_line(name="a\rb")]
    lines += [
        make_delivery_line(**{field: text})
        for field in ("mass", "lat", "lon")
        for text in NUMBER_TEXTS
    ]
    lines += [make_delivery_line(id=text) for text in ID_TEXTS] + [
        make_delivery_line(date=text, id=300) for text in DATES
    ]
    lines += [
        make_delivery_line(lat=lat, lon=lon, id=rng.randint(100, 140))
        for lat, lon in COORDINATES
    ]
    rows = [{"source_file": rng.choice(FILE_NAMES), "line": text} for text in lines]
    rows += [
        {"source_file": "clean.txt", "line": make_delivery_line(id=400, mass=mass)}
        for mass in (1, 1, 2)
    ]
    rows += [{"source_file": "junk.txt", "line": "junk"}]
    return [
        {**row, "sent_at": datetime(2024, 1, rng.randint(1, 3), tzinfo=UTC)}
        for row in rows
    ]


def _radius_filter(center: tuple | None, distance_km: float | None) -> dict:
    return {
        "center": center and dict(zip(("lat", "lon"), center, strict=True)),
        "distance_km": distance_km,
    }


def _generate_saved_searches(rng: random.Random) -> list[dict]:
    year_filters = [
        {"year_gte": min_year, "year_lte": max_year}
        for min_year, max_year in YEAR_RANGES
    ]
    box_filters = [
        {"top_left": top_left, "bottom_right": bottom_right}
        for top_left, bottom_right in CORNERS
    ]
    radius_filters = [_radius_filter(*circle) for circle in CIRCLES]
    combined_filters = [
        rng.choice(year_filters) | rng.choice(box_filters[:3]) | circle
        for circle in radius_filters
    ]
    return year_filters + box_filters + radius_filters + combined_filters


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    documents = [
        {"doc_key": f"d{n}", "source_index": "ab"[n % 2], "body": body}
        for n, body in enumerate(BODIES)
    ]
    return {
        "specimens": _generate_specimens(rng),
        "specimen_lines": _generate_delivery_lines(rng),
        "specimen_docs": documents + documents[::3],
        "labeled_lines": [{"line": line} for line in EXAMPLES * 2],
        "class_lines": [{"line": line} for line in DICTIONARY],
        "region_boxes": [
            dict(zip(("west", "east", "south", "north"), box, strict=True))
            for box in BOXES
        ],
        "radius_searches": [_radius_filter(*circle) for circle in CIRCLES],
        "saved_searches": _generate_saved_searches(rng),
    }
