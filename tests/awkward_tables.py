"""Small input tables that consist mostly of edge cases and malformed values.

All rows are synthetic test data, and the corrupted text is intentional.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import product

from tests.building import at

_COORDINATES = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        3e12,
        -3e9,
        2e9,
        -2147483648.0,
        2147483648.0,
    ),
    *(
        -500.0,
        -499.75,
        -20.0,
        -19.75,
        -1.0,
        -0.75,
        -0.0,
        0.0,
        19.99,
        20.0,
        499.75,
        500.0,
    ),
    *(
        1999.99,
        2000.0,
        4000.75,
        4001.0,
        9999.5,
        10000.0,
        10000.75,
        10001.0,
        10019.75,
        10020.0,
    ),
    *(10499.75, 10500.0),
]
_AMOUNTS = [
    *(
        None,
        "",
        "n/a",
        "NaN",
        "1E3",
        " 700",
        "700 ",
        "700\n",
        "７００",
        ".5",
        "+-3",
        "1,250.00",
    ),
    *(
        "200",
        "+200.",
        "0200.0",
        "199.9999999",
        "599.9999999",
        "600",
        "01000.5",
        "1000.07",
    ),
    *("0", "-0.00", "-0.005", "0.005", "250.125", "-731.5"),
    *("2147483647.99", "2147483648", "-2147483647.5", "-2147483648", "99999999999.00"),
    *("1e-999999999", "1e999999999", "9" * 30_000, "0" * 300 + "250"),
]
_CUSTOMERS = [None, "", "guest", "GUEST", " 7", "07", "7", "é", "é"]
_BASKET_SIZES = [
    None,
    "",
    "1",
    "2",
    "3",
    "03",
    " 4",
    "2.0",
    "two",
    "-1",
    "0",
    "5\n",
    "1234567890",
]
_IDS = [None, "", "1", "01", "\U0001f381", "～", *map(str, range(2, 120))]
_EDGE_CASE_LINES = [
    *("", " ", "\t ", ",", ",,,,", "a,,b,,", ",a", " , ", "a,a,a,b,a,a,a,b,a,a,a,"),
    *("some_value", "Some_Value", "some_value ", "x" * 20, "x" * 21, "é" * 10 + "!"),
    *("\U0001f512" * 10, "\U0001f512" * 10 + "x", "1;2;300;4;semicolons", "7,guest,6"),
    *(
        '1,7,650,2,"a, b"',
        '2,7,"1,250.00",2,"\\"q\\" set"',
        '3,"",250,"",""',
        "4,7,700,1,x,,",
    ),
    "trans_id,cust_id,transaction_amount,num_of_items,descr",
    *("\x1a", "\ufeffsome_value", "\ufeff", "6,7,300,1,a\uffffb"),
    "5,7,300,1," + "long," * 25_000,
]
_COORDINATE_TEXTS = [
    *(
        "",
        "NaN",
        "Inf",
        "-Inf",
        "unknown",
        "12.50m",
        "1.25e3",
        "499.99999",
        " 30.5 ",
        '"77"',
    ),
    *(
        "-0.75",
        "+5.",
        ".5",
        "3e12",
        "2147483647",
        "-2147483648",
        "10499.75",
        "-500",
        "10019",
    ),
    *("12.5f", "30d", "0x10"),
]
_DELAYS = [
    timedelta(minutes=-5, microseconds=-1),
    timedelta(minutes=-5),
    timedelta(seconds=3),
    timedelta(hours=2),
    timedelta(hours=2, microseconds=1),
    timedelta(days=1),
]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "txn_records": [
            *_make_transactions(rng, 500),
            *[("9", "7", "250", "1", "copy")] * 250,
        ],
        "txn_file_lines": _make_transaction_lines(rng),
        "txn_feed": _make_transaction_feed(rng),
        "xy_points": [
            *product(_COORDINATES, repeat=2),
            *_make_clustered_points(rng, 4000),
        ],
        "point_file_lines": _make_point_lines(rng),
        "point_feed": _make_point_feed(rng),
        "search_boxes": _make_boxes(rng),
        "grid_settings": [
            (1, 10000, 10000, 500, "x_major"),
            (2, 10000, 10000, 500, "x_major"),
            (3, 2600, 3000, 20, "y_major"),
            (4, 10000, 1000, 1000, "y_major"),
            (5, 30, 90, 30, "x_major"),
            (6, 2_000_000_000, 500_000_000, 100_000_000, "x_major"),
            (7, 10000, 10000, 300, "x_major"),
            (8, 10000, 10000, 0, "x_major"),
            (9, -10000, 10000, 500, "y_major"),
            (10, 10000, None, 500, "x_major"),
            (11, 10000, 10000, 10000, "x_major"),
            (12, 10000, 10000, 500, "X_MAJOR"),
            (13, None, None, None, None),
            (14, 2_000_000_000, 1_000_000_000, 1_000_000_000, "y_major"),
        ],
    }


def _make_transactions(rng: random.Random, n: int) -> list[tuple]:
    edge_cases = [_IDS, _CUSTOMERS, _AMOUNTS, _BASKET_SIZES, [None, "", "a b"]]
    typical_values = [_IDS, list("abcdefgh"), ["250"] * 7 + ["700"], ["1", "2"], ["c"]]
    rows = [
        tuple(map(rng.choice, rng.choice([edge_cases, typical_values])))
        for _ in range(n)
    ]
    return [*rows, *rows[:20], (None,) * 5, (None,) * 5]


def _make_transaction_lines(rng: random.Random) -> list[tuple]:
    amounts = ["250.5"] * 7 + ["700"]
    records = [f"{i},c{i % 9},{rng.choice(amounts)},{i % 3},d" for i in range(150)]
    return _number_lines(
        {
            -4: ["", ""],
            2: _EDGE_CASE_LINES * 2,
            2**40: [*records, *_EDGE_CASE_LINES[:9]],
        }
    )


def _make_transaction_feed(rng: random.Random) -> list[tuple]:
    times = [
        None,
        datetime(1970, 1, 1, tzinfo=timezone.utc),
        at(),
        at(hours=1),
        at(days=400),
    ]
    transactions = _make_transactions(rng, 400)
    rows = [(i, *txn, rng.choice(times), at()) for i, txn in enumerate(transactions)]
    return rng.sample([*rows, *rows[::5]], k=len(rows) + len(rows[::5]))


def _make_clustered_points(rng: random.Random, n: int) -> list[tuple]:
    """Generate clusters in two corners and across tile boundaries, plus a third at one location."""
    centres = [(5, 5), (9995, 9990), (2560, 2560), (3000, 4000)]
    points = [tuple(rng.gauss(c, 25) for c in rng.choice(centres)) for _ in range(n)]
    return [*points, *[(2550.5, 2571.25)] * (n // 2)]


def _make_point_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = [f"{x},{y}" for x, y in product(_COORDINATE_TEXTS, repeat=2)]
    valid_lines = [f"{x:.2f},{y:.2f}" for x, y in _make_clustered_points(rng, 1500)]
    return _number_lines(
        {
            1: ["", " \t", "y,x", *edge_case_lines, "", "x,y", "7", "1;2", "1,2,3,ok"],
            2: valid_lines,
            3: ["x,y"],
            4: ["", ""],
        }
    )


def _make_point_feed(rng: random.Random) -> list[tuple]:
    points = [
        *_make_clustered_points(rng, 400),
        *rng.sample(list(product(_COORDINATES, repeat=2)), 200),
    ]
    times = [
        at(microseconds=-1),
        at(),
        at(minutes=59.99),
        at(hours=1),
        at(days=2, hours=5),
    ]
    rows = []
    for x, y in points:
        reading = (rng.randrange(300), x, y, rng.choice(times))
        rows += [(*reading, reading[3] + delay) for delay in rng.choices(_DELAYS, k=2)]
    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc)
    rows += [
        (1, 5.0, 5.0, time, at(days=day))
        for time in (None, before_epoch)
        for day in (0, 1)
    ]
    return [*rows, (2, 0.0, 0.0, at(), at()), (2, -0.0, 0.0, at(), at(days=1))]


def _make_boxes(rng: random.Random) -> list[tuple]:
    bounds = [
        None,
        -(2**31),
        -500,
        -1,
        0,
        19,
        31,
        32,
        2550,
        2571,
        4000,
        10000,
        2**31 - 1,
    ]
    boxes = [tuple(rng.choices(bounds, k=4)) for _ in range(400)]
    boxes += [(2550, 2571, 2550, 2571), (-(2**31), -(2**31), 2**31 - 1, 2**31 - 1)] * 2
    return [(box_id, *box) for box_id, box in enumerate(boxes)]


def _number_lines(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, 3 * index + 1, line)
        for file_id, lines in files.items()
        for index, line in reversed(list(enumerate(lines)))
    ]
