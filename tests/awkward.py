"""Generators for small raw tables of edge cases. All names, numbers and malformed strings are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal

_BLANK_TEXTS = [None, "", " "]
_DELIMITER_TEXTS = [
    "a,b",
    "a;b",
    '"quoted"',
    'half"',
    "back\\slash",
    "ends\\",
    "a\ttab",
    "line\nbreak",
    "carriage\rreturn",
]
_RESERVED_TEXTS = ["\\N", "NULL", "NA", "<a&b>", "_x0041_", "\x01", "#note"]
_NEAR_DUPLICATE_TEXTS = [
    "plain",
    "Plain",
    " plain ",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
_LONG_TEXTS = [
    "x" * 128 + "a",
    "x" * 128 + "b",
    "\N{GRINNING FACE}" * 50,
    "\N{GRINNING FACE}" * 130,
]
TEXTS = [
    *_BLANK_TEXTS,
    "Пример",
    *_DELIMITER_TEXTS,
    *_RESERVED_TEXTS,
    *_NEAR_DUPLICATE_TEXTS,
    *_LONG_TEXTS,
]

DATES = [
    None,
    "2024-01-10",
    "2024-1-10",
    "2024-01-11",
    "2024-1-13",
    "2024-6-1",
    "2024-06-02",
    "2024-7-1",
    "9999-12-31",
]
_NONSTANDARD_DATES = [
    " 2024-01-10",
    "2024-06-02 ",
    "2024-06-01T23:59",
    "2024-01-10 09:30",
    "2024-01-10\n",
    "2024",
    "2024-07",
]
_INVALID_DATES = [
    "",
    "2024-02-30",
    "10.01.2024",
    "open",
    "0000-01-01",
    "+2024-01-10",
    "20240110",
    "12024-01-01",
]
EDGE_CASE_DATES = ["1500-03-01", *_NONSTANDARD_DATES, *_INVALID_DATES]

_SALARY_BAND_BOUNDARIES = [
    "0",
    "-1",
    "4999",
    "5001",
    "10000",
    "10001",
    "20000",
    "20001",
    "999999",
    "1000000",
]
_NONSTANDARD_AMOUNTS = [
    "-0.5",
    "4999.99",
    " 5000 ",
    "+7000",
    "10000.9",
    "007",
    "5.",
    "\t12\n",
]
_INVALID_AMOUNTS = [
    None,
    "",
    ".5",
    "1e4",
    "7,300",
    "1_000",
    "- 5",
    "n/a",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
SALARIES = [
    *_SALARY_BAND_BOUNDARIES,
    *_NONSTANDARD_AMOUNTS,
    *_INVALID_AMOUNTS,
    *map(str, (2**53 + 1, 2**63 - 1, 2**63)),
]

_NUMERIC_LAB_VALUES = [
    "5.5",
    "5.5000001",
    "5.50001",
    "3.5",
    "3.49",
    " 9 ",
    "+1e1",
    "-.5",
    "6.",
    "999",
    "2000",
]
_QUALITATIVE_LAB_VALUES = [
    "+",
    "+",
    "-",
    "Пол",
    "пол",
    "Отр ",
    "Отриц.",
    "Положительно",
    "\N{EN DASH}",
]
LAB_VALUES = [
    None,
    *_NUMERIC_LAB_VALUES,
    "5,5",
    "<0.1",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    *_QUALITATIVE_LAB_VALUES,
]

MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b"42",
        b"null",
        b"{}",
        b"ping",
        b"\xff\xfe",
        b'{"product": "Happy Box 30", "timestamp": 1715940000',
    ),
    b'[{"product": "Happy Box 30", "timestamp": 1715940000}]',
    b'{"product": "Happy Box 30", "timestamp": 1715940000} and more',
    b"{'product': 'Happy Box 30', 'timestamp': 1715940000}",
]
NUMBER_PAYLOADS = [
    None,
    b"",
    b"7",
    b"7.5",
    b"+8",
    b" -3 ",
    b"1e3",
    b"2147483647",
    b"2147483648",
    b"seven",
    b"\xff",
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_generate_retail_tables(rng),
        **_generate_lab_tables(rng),
        "source_snapshots": source_snapshots(rng),
        "topic_records": _generate_topic_records(rng),
        "facility_lines": _generate_facility_lines(rng),
    }


def source_snapshots(rng: random.Random) -> list[tuple]:
    """Generate four snapshots around a DST transition, with inserted and deleted keys and arbitrary change times."""
    rows = []
    for day in (3, 4, 10, 11):
        run_ts = datetime(2024, 3, day, 2, 30)
        lags = [
            timedelta(seconds=lag)
            for lag in (-90_000, 0, 0.25, 1, 2, 3, 600, 9_000, 9_001, 86_400, 400_000)
        ]
        change_times = [None, datetime(1899, 12, 31), *(run_ts - lag for lag in lags)]
        keys = [None, *rng.sample(range(30), 22), *[99] * 8]
        rows += _generate_random_rows(
            rng,
            110,
            keys,
            [None, "", "a", "a", "A", "a ", "b", "я"],
            change_times,
            [run_ts],
        )
    return rows


def _generate_random_rows(
    rng: random.Random, num_rows: int, *column_values: Sequence
) -> list[tuple]:
    """Generate rows with one random value from each sequence, then append duplicates of 10% of them."""
    rows = [tuple(map(rng.choice, column_values)) for _ in range(num_rows)]
    return rows + rng.sample(rows, num_rows // 10)


def _generate_retail_tables(rng: random.Random) -> dict[str, list[tuple]]:
    dates = DATES * 6 + EDGE_CASE_DATES
    scd_values = (dates, dates, [1, 1, 1, 0, 2, None], [None, 1, 2, 2, 3])
    prices = [
        None,
        *map(Decimal, ("0.00", "0.01", "10.05", "19.99", "-4.50", "12345.67")),
    ]
    discounts = [None, *map(Decimal, ("0.00", "10.00", "33.33", "50.00", "100.00"))]
    days = [
        datetime(2024, *month_day, tzinfo=UTC)
        for month_day in ((1, 10), (1, 12), (6, 1), (7, 1), (9, 1), (10, 1))
    ]
    epoch_seconds = [
        None,
        -1,
        *(int(day.timestamp()) + offset for day in days for offset in (-1, 0)),
    ]
    group_types = ["category", "category", "department", "brand", "range"]
    ids = [None, 9_000_000_001, *range(1, 10)]
    return {
        "retail_sales": _generate_random_rows(
            rng,
            400,
            range(300),
            ids,
            ids,
            ids,
            epoch_seconds,
            [None, -3, 0, 1, 1, 2, 7],
            ids[:9],
        ),
        "products": _generate_random_rows(
            rng, 30, range(1, 12), TEXTS, [None, *range(1, 6)], prices, ids, *scd_values
        ),
        "product_groups": _generate_random_rows(
            rng, 40, range(1, 5), group_types, TEXTS, ids[:6], *scd_values
        ),
        "promotions": _generate_random_rows(
            rng, 26, range(1, 11), TEXTS, discounts, dates, dates, *scd_values
        ),
        "stores": _generate_random_rows(
            rng, 24, range(1, 12), TEXTS, TEXTS, _BLANK_TEXTS + _LONG_TEXTS, *scd_values
        ),
        "shoppers": _generate_random_rows(
            rng, 40, range(1, 16), TEXTS, dates, [None, 1, 2, 3], TEXTS, *scd_values
        ),
    }


def _generate_lab_tables(rng: random.Random) -> dict[str, list[tuple]]:
    lab_tests = [
        ("A", "Ranged", "N", "3,5", "5,5"),
        ("A", "Ranged again", "N", " 3.5 ", "1e1"),
        ("017", "No maximum", "N", "1\N{NO-BREAK SPACE}000,0", None),
        ("17", None, "N", "1 000", "see form"),
        ("R", "Reversed", "N", "9", "4"),
        ("Y", "Qualitative <&>", "Y", "0", "1"),
        ("both/kinds", "Measured", "N", None, "6"),
        ("both/kinds", "", "Y", None, None),
        ("Ж", "Lower-case kind", "y", None, None),
        ("_", "No kind", None, "", "2"),
    ]
    test_codes = [None, "a", "A ", "x" * 51, *(test[0] for test in lab_tests)]
    workbooks = ["first.xlsx", "second.xlsx", "_hidden.xlsx", "март 1/2: 50%"]
    countries = [
        None,
        "",
        "Korea",
        "Korea",
        "Korea",
        "korea",
        "Korea ",
        "Bhutan",
        "Cote d'Ivoire",
        "Atlantis",
    ]
    phones = [None, "", "001-555-0100", " 001-555-0101", "555-0102"]
    dates = DATES * 2 + EDGE_CASE_DATES
    sheets = ["hard"] * 8 + ["draft", "hard copy"]
    person_values = (
        TEXTS,
        phones,
        TEXTS,
        countries,
        [None, "HU", "hu", " H", "NA", "Н"],
        TEXTS,
        TEXTS,
    )
    ids = [2**53 + 1, *range(1, 120)]
    return {
        "lab_tests": lab_tests,
        "lab_results": _generate_random_rows(
            rng,
            500,
            [None, *ids[:40]],
            test_codes,
            LAB_VALUES * 4 + TEXTS,
            workbooks,
            sheets,
        ),
        "people": _generate_random_rows(
            rng, 150, ids, *person_values, SALARIES, dates, dates
        ),
    }


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    rows = []
    for offset in range(400):
        arrival_ts = datetime(2024, 5, 17, 10) + timedelta(seconds=offset * 0.7)
        arrival_epoch = int(arrival_ts.replace(tzinfo=UTC).timestamp())
        event_times = [arrival_epoch - lag for lag in (0, 0, 1, 5, -1, 30, 31, 200)]
        fields = {
            "product": rng.choice(
                ["Happy Box 30"] * 6
                + ["happy box 30", "Пример", "", None, 30, {"name": "x"}]
            ),
            "amount": rng.choice(
                [1, 2.5, 19.99, -4.25, 1e3, None, "12,50", "7", True, [1]]
            ),
            "timestamp": rng.choice(
                [*event_times, None, -5, 10**15, str(arrival_epoch)]
            ),
            "gift": {"product": "Happy Box 30", "amount": 1},
        }
        payload = json.dumps(
            dict(rng.sample(list(fields.items()), rng.choice([3, 4, 4, 4])))
        )
        payload = payload.replace(
            "Box", rng.choice(["Box", "Box", "\\u0042ox"])
        ).encode()
        rows.append(
            (
                offset,
                "sales",
                offset % 3,
                arrival_ts,
                rng.choice([payload] * 70 + MALFORMED_PAYLOADS),
            )
        )
        if rng.random() < 0.3:
            rows.append((offset, "numbers", 0, arrival_ts, rng.choice(NUMBER_PAYLOADS)))
    return rows


def _generate_facility_lines(rng: random.Random) -> list[tuple]:
    ids = [
        "1",
        "+2",
        "-3",
        "007",
        " 4",
        "5.0",
        "1e3",
        "",
        "\\N",
        "id",
        "9223372036854775807",
        "9223372036854775808",
    ]
    fields = [text for text in TEXTS if text is not None and "\n" not in text]
    lines = [
        "\t".join([rng.choice(ids), *rng.choices(fields, k=num_fields)])
        for num_fields in [0, 3, 17, 17, 20] * 12
    ]
    return [
        (rng.choice(["a.tsv", "b.tsv"]), line)
        for line in [*lines, "", "", " ", "\t\t", lines[0]]
    ]
