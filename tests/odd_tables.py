"""Small edge-case tables for tests. All data, including the malformed text, is synthetic.

Covers nulls in every column, non-contiguous and negative IDs, skew (a third of all clicks are
duplicates of one click), timestamps before 1970 and inside a daylight-saving gap, and scores that
are tied, NaN or out of range.
"""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

from clickyield.schemas import PREPARED_NUMERIC_COLUMNS
from tests.building import build_zip

NAN, INFINITY = float("nan"), float("inf")
HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
VALID_LINE = "1,2,3,4,5,2025-03-09 02:30:00,,1"
EDGE_CASE_LINES = [
    VALID_LINE,
    VALID_LINE,
    "4294967295,65535,0,000000000000000000000007,5,2024-02-29 23:59:59,pending,255",
    ",,,,,,,",
    "1,2,3,4,5,1582-10-10 00:00:00,2025-03-09 03:00:00,01",
    HEADER,
    "4294967296,2,3,4,5,2025-03-09 02:30:00,,0",
    "99999999999999999999,2,3,4,5,2025-03-09 02:30:00,,0",
    "1,65536,x,4,5,2025-03-09 02:30:00,,0",
    "1,2,+3,4,5,2025-03-09 02:30:00,,0",
    "1,2,3, 4,5,2025-03-09 02:30:00,,0",
    "1,2,3,4,٥,2025-03-09 02:30:00,,0",
    "1,2,3,4,5 ,2025-03-09 02:30:00,,0",
    '1,2,3,4,"5",2025-03-09 02:30:00,,0',
    "1,2,3,4,5,2025-02-29 02:30:00,,0",
    "1,2,3,4,5,2025-03-09 24:00:00,,0",
    "1,2,3,4,5,2025-03-09 23:59:60,,0",
    "1,2,3,4,5,2025-03-09T02:30:00,,0",
    "1,2,3,4,5,2025-3-9 02:30:00,,0",
    "1,2,3,4,5,2025-03-09 02:30:00.5,,0",
    "1,2,3,4,5,2025-03-09 02:30:00,,256",
    "1,2,3,4,5,2025-03-09 02:30:00,,1\r\r",
    "1,2,3",
    VALID_LINE + VALID_LINE,
    "junk " * 2000,
]

_START_TIMES = [
    datetime(1969, 12, 31, 23, 59, 58),
    datetime(2025, 3, 9, 1, 59),
    datetime(2025, 4, 9, 2),
]
_DUPLICATE_CLICK = (4294967295, 9, 1, 1, 10, datetime(2025, 3, 9, 2, 30))


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of each table, keyed by table name."""
    rng = random.Random(7)
    test_ids = _random_ids(rng, 90)
    return {
        "train_clicks": [
            (i, *_random_click(rng), _time(rng), _label(rng))
            for i in _random_ids(rng, 400)
        ],
        "test_clicks": [(i, *_random_click(rng)) for i in test_ids],
        "supplement_clicks": [(i, *_random_click(rng)) for i in _random_ids(rng, 120)],
        "prepared_train": [
            (i, *_random_predictors(rng), _label(rng)) for i in _random_ids(rng, 300)
        ],
        "prepared_valid": [
            (i, *_random_predictors(rng), _label(rng)) for i in _random_ids(rng, 60)
        ],
        "prepared_test": [(i, *_random_predictors(rng)) for i in _random_ids(rng, 50)],
        "predictions": _random_predictions(rng, test_ids),
        "legacy_predictions": _random_legacy_predictions(rng),
        "holdout_scores": _random_holdout_scores(rng),
        "click_lines": _build_click_rows(),
        "click_files": list(click_files().items()),
    }


def click_files() -> dict[str, bytes]:
    """Return the contents of each raw input file, keyed by file name."""
    labelled = "\n".join([HEADER, *EDGE_CASE_LINES, "", VALID_LINE]).encode()
    unlabelled = (
        b"ip,click_id,click_time\r\n7,12.0,2025-03-09 02:30:00\r\n\r\n-8,13,\r\n9\r\n"
    )
    members = {
        "a.csv": labelled,
        "deep/b.csv": unlabelled,
        "notes.txt": b"\xff",
        "c.csv": "",
    }
    archive = build_zip(members)
    return {
        "plain.csv": labelled,
        "unlabelled.csv": unlabelled,
        "wide.csv": b"a,a,,b\n9223372036854775807,9223372036854775808,1.,-0.5\n",
        "header_only.csv": HEADER.encode(),
        "no_whole_line.csv": b"ip,app\n1\n",
        "empty.csv": b"",
        "latin.csv": labelled + b"\n\xe9",
        "packed.csv.gz": gzip.compress(unlabelled),
        "cut.csv.gz": gzip.compress(labelled)[:-12],
        "not_packed.csv.gz": labelled,
        "two_logs.csv.zip": archive,
        "cut.csv.zip": archive[:-30],
        "flipped.csv.zip": archive[:60] + bytes([archive[60] ^ 255]) + archive[61:],
        "late_damage.csv.zip": build_zip({"a.csv": labelled, "b.csv": b"ip\n\xff"}),
        "no_logs.csv.zip": build_zip({"notes.txt": "nothing today"}),
    }


def _random_ids(rng: random.Random, count: int) -> list[int]:
    return [*rng.sample(range(-50, 3 * count), count - 1), 2**62]


def _time(rng: random.Random) -> datetime | None:
    offset = timedelta(
        seconds=rng.choice([0, 0.25, 0.75, 1, 61, 1900, 4000, 30000, 90000])
    )
    return None if rng.random() < 0.1 else rng.choice(_START_TIMES) + offset


def _random_click(rng: random.Random) -> tuple:
    if rng.random() < 1 / 3:
        return _DUPLICATE_CLICK
    ip = rng.choice([None, 4294967295, 4294967295, rng.randrange(8), rng.randrange(8)])
    codes = [rng.choice([None, -1, 1, 1, 1, 1, 1, 9, 9, 10]) for _ in range(4)]
    return ip, *codes, _time(rng)


def _label(rng: random.Random) -> int | None:
    return rng.choice([0, 0, 0, 0, 0, 0, 1, 1, 255, None])


def _random_predictors(rng: random.Random) -> list:
    codes = [rng.choice([None, 1, 1, 1, 11, rng.randrange(40)]) for _ in range(5)]
    doubles = [None, NAN, INFINITY, 0.0, rng.random() * 1e-7, 1 / 3]
    integers = [None, 0, 2**20]
    return codes + [
        rng.choice(
            doubles if name.endswith("_var") else [*integers, rng.randrange(10**6)]
        )
        for name in PREPARED_NUMERIC_COLUMNS
    ]


def _random_score(rng: random.Random) -> float | None:
    edge_cases = [
        None,
        NAN,
        0.0,
        -0.0,
        1.0,
        0.5,
        0.01,
        0.99,
        0.995,
        0.002,
        1e-9,
        5e-10,
        0.9999999995,
    ]
    return rng.choice([*edge_cases, -0.25, 1.5, rng.random(), rng.random()])


def _random_predictions(rng: random.Random, click_ids: list[int]) -> list[tuple]:
    run_files = [
        "run_a.csv.gz",
        "run_a.csv.gz",
        "run_b.csv.gz",
        "run_c.csv.gz",
        "RUN_A.csv.gz",
    ]
    member_files = [
        "bag/member_0.csv.gz",
        "bag/member_1.csv.gz",
        "bag/odd name=1%.csv.gz",
    ]
    unrelated_files = [
        "bag/old/member_0.csv.gz",
        "bag/member_2.csv.gz.tmp",
        "Bag/a.csv.gz",
        "007",
    ]
    return [
        (name, rng.choice([*click_ids, None, -999]), _random_score(rng))
        for name in run_files + member_files + unrelated_files
        for _ in range(70)
    ]


def _random_legacy_predictions(rng: random.Random) -> list[tuple]:
    valid_ids = [
        "12.0",
        "12.7",
        " 12 ",
        "1.8e7",
        "-3.9",
        "+.5",
        "7.",
        "25E-1",
        "9007199254740993.0",
    ]
    invalid_ids = [None, "", ".", "nan", "inf", "12,0", "1e+30", "click_id"]
    invalid_ids += ["1e", "\t1", "1\n", "0x1F"]
    boundary_ids = [
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808.5",
    ]
    return [
        (3 * i, text, _random_score(rng))
        for i, text in enumerate(valid_ids + invalid_ids + boundary_ids)
    ]


def _random_holdout_scores(rng: random.Random) -> list[tuple]:
    rows = [
        (row_id, model, _label(rng), _random_score(rng))
        for model in ("deep", "shallow", "it's `odd`")
        for row_id in rng.sample(range(150), 120)
    ]
    return [*rows, (1, "no usable row", 255, 0.5), (2, "one class", 0, 0.25)]


def _build_click_rows() -> list[tuple]:
    files = {
        "b.csv": [None, "\r", HEADER, *EDGE_CASE_LINES, "", None],
        "a.csv": [f"{line}\r" for line in [HEADER, *EDGE_CASE_LINES]],
        "Ａ reordered.csv": [
            "is_attributed,click_time,channel,os,device,app,ip",
            "1,,5,4,3,2,1",
        ],
        "\U0001f600 twice.csv": [f"{HEADER},ip", *[f"{VALID_LINE},1"] * 20],
        "Z capitals.csv": [HEADER.upper(), VALID_LINE],
        "header_only.csv": [HEADER],
        "blank.csv": [None, ""],
    }
    return [
        (name, 2 * i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
