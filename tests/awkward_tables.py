"""Generators for edge-case test data: missing values of every kind, ties, hot keys, duplicates and malformed text.

All names, tickets and corrupted lines here are synthetic.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from tests.support import NAN

NAMES = [
    *["Doe, Mr. John", "Doe, Mrs. Ann", "Doe, Master. Tim", "Roe, Miss. Eve"] * 3,
    "Roe, the Countess. of X",
    "A, Mr. B, Jr. C",
    "Poe,Mme. Z",
    "Poe,  Mlle. Y",
    "Moe, Capt.Sir. Q",
    "Zoë, Dona. 𝔘nal",
    "DOE, MR. LOUD",
    'Doe, Mrs. Ann (Nan")"',
    '"',
    '""',
    "back\\slash\\",
    'esc\\"aped, Dr. \\',
    " padded, Rev. P ",
    "tab\there, Col. T",
    "two\nlines, Ms. L\n",
    "return\rhere, Don. R",
    "both\r\nends, Major. W\r",
    ", Mr. No Surname",
    "No Title",
    "Trailing, ",
    "#hash. Dot, Lady. D",
    "NA",
    "Name",
    " ",
    "Long, Mr. " + 'x"y, ' * 4000,
    "",
    None,
]
TICKETS = [
    *["CHTR 500"] * 12,
    *[
        "0",
        "1",
        "2",
        "4",
        "007",
        "A/O 2. 0310 ",
        "311\t",
        "B\x0b312",
        "313\n",
        "499",
        "501",
        "502",
        "504",
    ],
    *["A5", "LINE", "9" * 18, "9" * 19, "12 AB", "٣٤", "-3", " ", "", None],
]
FARES = [
    0.0,
    -0.0,
    -1.0,
    -0.5,
    7.25,
    10.0,
    10.5,
    20.0,
    30.0,
    0.1 + 0.2,
    1e-7,
    299.99,
    300.0,
    600.0,
    601.0,
    1.5e10,
]
EDGE_CASE_NUMBERS = [
    "1.",
    ".5",
    "+1",
    " 1",
    "1e999",
    "1e",
    "NaN",
    "0x1",
    "1d",
    "3" * 10,
    "9" * 19,
    "1.5",
    "2",
    "1\n",
    "-0",
]
START_TIME = datetime(2024, 3, 1, 23, 30)


def passenger(rng, passenger_id, labelled):
    choice = rng.choice
    return [
        passenger_id,
        *[choice([0, 1])] * labelled,
        choice([1, 2, 3, 3, 3, None]),
        choice(NAMES),
        choice(["male", "male", "female", "female", "Female", " female", "", None]),
        choice([rng.randrange(160) / 2] * 4 + [0.42, 8.0, 9.0, 18.0, NAN, None]),
        choice([0, 0, 0, 1, 3, 3, 40, None]),
        choice([0, 0, 0, 1, 2, None]),
        choice([*TICKETS, *[str(600 + rng.randrange(40))] * 15]),
        choice([*FARES, *[rng.randrange(5000) / 100] * 12, NAN, None]),
        choice(["B5 B7", "F E1", "c22", "E", "A1", " A1", "𝔘1", "", None, None]),
        choice(["S", "S", "S", "C", "Q", "s", " ", "", None]),
    ]


def make_listing_row(rng, row_id, labelled):
    choice = rng.choice
    item_id = choice(
        ["FDZ0"] * 4
        + [f"FD{rng.randrange(60)}"] * 4
        + ["NC1", "nc1", "DRÉ", "X", "FDBARE"]
    )
    return [
        row_id,
        item_id,
        None if item_id == "FDBARE" else choice([4.5, 9.25, 20.0, NAN, None]),
        choice(["Low Fat", "low fat", "LF", "Regular", "reg", "REG", " ", "", None]),
        (
            0.0
            if item_id == "FDBARE"
            else choice([0.0, -0.0, rng.random(), rng.random(), NAN, None])
        ),
        choice(
            [
                "Tins, Jars",
                'Fish "Counter"',
                "Pâté",
                "Pâté",
                "￮",
                "𝔘",
                "(missing)",
                "it's",
                "a\nb",
                "",
                None,
            ]
        ),
        choice([rng.randrange(3000, 26000) / 100] * 8 + [NAN, None]),
        choice(["OUT001", "OUT001", "OUT002", "OUT003" if labelled else "OUT999"]),
        choice([1985, 1999, 2013, None]),
        choice(["Small", "Medium", "High", "", None, None]),
        (
            choice(["Tier 1", "Tier 2", None])
            if labelled
            else choice(["Tier 1", "Tier 0"])
        ),
        choice(
            ["Grocery", "Supermarket Type1", f"Kiosk {rng.randrange(30)}", "", None]
        ),
        *[choice([0.01, 0.02, -0.01, -0.04, 0.29, 1.15, rng.randrange(500000) / 100])]
        * labelled,
    ]


def csv_line(rng, values):
    """Format values as a CSV line in one of three quoting styles, often deliberately corrupted."""
    quote_style = rng.choice(["needed", "text", "all"])

    def format_field(value):
        is_missing = value is None or value != value
        text = ("NA" if quote_style == "text" else "") if is_missing else str(value)
        needs_quotes = (
            quote_style == "all"
            or isinstance(value, str)
            and (quote_style == "text" or set(text) & set(',"'))
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    fields = [format_field(value) for value in values]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(
            [*EDGE_CASE_NUMBERS, "", "", '"NA"', 'a"b', '"a"b', '"open']
        )
    line = ",".join(fields)
    malformed_lines = [
        None,
        "",
        "\r",
        line + ",",
        line[:20],
        line.replace(",", ";"),
        line + "\r\r",
    ]
    return rng.choice([line] * 20 + [line + "\r"] * 5 + malformed_lines)


def make_delivery_lines(rng, feed, make_values):
    lines = []
    for file_index in range(8):
        split = "train" if file_index % 2 else "test"
        header = ",".join(feed.layout(split).headings)
        raw_lines = [
            rng.choice([header, header, "", '"broken']),
            *[header] * (file_index % 3),
        ]
        raw_lines += [
            csv_line(rng, make_values(split == "train"))
            for _ in range([0, 150, 60, 1, 9, 30, 30, 2][file_index])
        ]
        exported_at = START_TIME + timedelta(hours=rng.choice([0, 0, 1, 50]))
        for line_no, raw_line in enumerate(raw_lines, start=1):
            lines.append(
                [
                    len(lines) * 3,
                    f"file_{file_index}.csv",
                    split,
                    line_no,
                    exported_at,
                    raw_line,
                ]
            )
    return lines + rng.choices(lines, k=30) + [lines[9]] * 100


def make_corrections(rng):
    choice = rng.choice
    corrections = [
        [
            correction_id,
            choice([3, 3, 3, 2**40, -77, rng.randrange(0, 400), rng.randrange(0, 60)]),
            START_TIME + timedelta(minutes=rng.randrange(4)),
            choice(["C", "Q", "", None, None]),
            choice([0.0, 12.5, rng.random(), NAN, None]),
            choice([30.0, rng.random(), NAN, None, None]),
        ]
        for correction_id in range(150)
    ]
    return corrections + rng.choices(corrections, k=40)
