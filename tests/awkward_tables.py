"""Small raw tables that are dense with edge cases. Every value here is made up for the tests."""

import random
from datetime import date, datetime, timedelta

from tests.support import INFINITY, NAN

AGE_EDGE_CASES = [None, -1, 17, 18, 24, 25, 34, 35, 49, 50, 64, 65, 100, 101, 2**31 - 1]
INCOME_EDGE_CASES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    -5.0,
    -0.0,
    0.0,
    0.01,
    29999.99,
    30000.0,
    70000.0,
    149999.99,
    150000.0,
]
AMOUNT_EDGE_CASES = [None, -0.01, -0.0, 0.0, 19.99, 19.99, 250.0, 250.0, 9000.1234]
DATE_EDGE_CASES = [
    None,
    date(1970, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2024, 2, 29),
    date(2099, 12, 31),
]

# Strings that could break partition directory names, case folding, trimming or sorting.
LABEL_EDGE_CASES = [
    None,
    "",
    " ",
    "PhD",
    " books ",
    "booKs",
    "food\t",
    "n/a",
    'a=b%20,"c"+d',
    "{x}[y]*?\\",
    "007",
    "null",
    "_hidden",
    "line\nbreak",
    "～",
    "\U0001f600",
    "книги " * 30,
    "/" * 100,
    "__HIVE_DEFAULT_PARTITION__",
    "upload._COPYING_",
]

# Deliberately malformed or borderline CSV lines, mapped to their expected status.
CSV_LINES = {
    "age,income,education,purchase_amount,purchase_date,product_category": "header",
    "age,income,education,purchase_amount,purchase_date,product_category ": "malformed",
    "30,50000.5,phd,12.25,2024-02-29,food": "loaded",
    '"30","50000.5","p,h""d","12.25","2024-02-29",""""': "loaded",
    ",,,,,": "loaded",
    '"","","","","",""': "loaded",
    "-2147483648,-0.0, phd ,007,0001-01-01,книги": "loaded",
    "000000000000000000030,1,a\\,1,9999-12-31,b": "loaded",
    '1,1,"' + '""x' * 7000 + '",1,2024-01-01,food': "loaded",
    "2147483648,1,phd,1,2024-01-01,food": "malformed",
    "30.0,1,phd,1,2024-01-01,food": "malformed",
    "+30,1,phd,1,2024-01-01,food": "malformed",
    " 30,1,phd,1,2024-01-01,food": "malformed",
    "٣٠,1,phd,1,2024-01-01,food": "malformed",
    "30,NaN,phd,1,2024-01-01,food": "malformed",
    "30,1e3,phd,1,2024-01-01,food": "malformed",
    "30,1.,phd,1,2024-01-01,food": "malformed",
    "30,1,phd,.5,2024-01-01,food": "malformed",
    "30,1,phd,$5,2024-01-01,food": "malformed",
    "30,1,phd,1,2023-02-29,food": "malformed",
    "30,1,phd,1,2024-1-5,food": "malformed",
    "30,1,phd,1,0000-01-01,food": "malformed",
    "30,1,phd,1,2024-01-01T00:00,food": "malformed",
    '30,1,ph"d,1,2024-01-01,food': "malformed",
    '30,1,"phd"x,1,2024-01-01,food': "malformed",
    '30,1,phd,1,2024-01-01,"food': "malformed",
    '30,1,phd,1,2024-01-01,"food"\n': "malformed",
    "30,1,phd,1,2024-01-01": "malformed",
    "30,1,phd,1,2024-01-01,food,": "malformed",
    "30;1;phd;1;2024-01-01;food": "malformed",
    "30,1,phd,1,2024-01-01,food" * 800: "malformed",
    "": "malformed",
}


def tables():
    """Generate the rows of each raw table, keyed by table name."""
    rng = random.Random(7)
    history = [_random_purchase(rng) for _ in range(500)]
    history += [
        (40, 5e4, "phd", amount, date(2022, 6, 1), "spoiled")
        for amount in (NAN, NAN, INFINITY, 1.0)
    ]
    history += [(18 + i, 4e4, "phd", 5.0, date(2023, 5, 5), "flat") for i in range(14)]
    history += rng.choices(history, k=120)

    feed_purchases = [_random_purchase(rng) for _ in range(150)] + rng.choices(
        history, k=50
    )
    feed_purchases += rng.choices(feed_purchases, k=30) + [
        (30, 6e4, "master", NAN, date(2024, 1, 20), "pets")
    ]
    feed_records = [
        (i, i // 3, _random_arrival_time(rng), *values)
        for i, values in enumerate(feed_purchases)
    ]
    feed_records += rng.choices(feed_records, k=40)
    rng.shuffle(feed_records)

    scoring_inputs = (_random_purchase(rng, more_labels=["garden"]) for _ in range(200))
    return {
        "customer_purchases": history,
        "purchase_feed": feed_records,
        "purchase_csv_lines": [
            (i, f"shop{i % 2}.csv", line)
            for i, line in enumerate([*CSV_LINES, *CSV_LINES])
        ],
        "scoring_requests": [
            (i, _random_arrival_time(rng), *row[:3], row[5])
            for i, row in enumerate(scoring_inputs)
        ],
        "tracking_log": [_random_log_entry(rng, i) for i in range(400)],
    }


def _random_purchase(rng, more_labels=()):
    def maybe_edge_case(edge_cases, typical_value):
        return rng.choice(edge_cases) if rng.random() < 0.2 else typical_value

    return (
        maybe_edge_case(AGE_EDGE_CASES, rng.randint(18, 80)),
        maybe_edge_case(INCOME_EDGE_CASES, rng.randrange(20, 200, 15) * 1000.0),
        maybe_edge_case(LABEL_EDGE_CASES, rng.choice(["bachelor", "phd"])),
        maybe_edge_case(AMOUNT_EDGE_CASES, rng.randrange(10000) / 100),
        maybe_edge_case(
            DATE_EDGE_CASES,
            date(rng.choice([2023, 2024]), 1, 15)
            + timedelta(days=rng.randrange(-20, 25)),
        ),
        maybe_edge_case(
            LABEL_EDGE_CASES, rng.choice(["electronics", "food", *more_labels])
        ),
    )


def _random_arrival_time(rng):
    return datetime(2024, 1, 18) + timedelta(
        hours=12 * rng.randrange(40), microseconds=rng.choice([0, -1])
    )


def _random_log_entry(rng, entry_id):
    return (
        entry_id,
        rng.randrange(12),
        rng.choice([None, "customer_analysis", "Customer_Analysis"]),
        rng.choice(["param", "metric", "metric", "tag"]),
        rng.choice(["rmse", "rmse", "num_trees", "max_depth"]),
        rng.choice(
            [
                None,
                "",
                "NaN",
                "Infinity",
                "-1",
                "1e1",
                "3.\n",
                "2\n",
                "9",
                "10",
                "10.0",
                "10.5",
                "100",
            ]
        ),
        datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(3)),
    )
