"""Small shop datasets for the tests. All rows are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast import schema
from tests.support import hour

SCHEMAS = {
    "behavior_log": schema.BEHAVIOR_LOG,
    "behavior_delta": schema.DELIVERIES,
    "item_catalog": schema.ITEM_CATALOG,
    "behavior_lines": schema.TEXT_LINES,
    "catalog_lines": schema.TEXT_LINES,
    "candidate_pairs": schema.CANDIDATE_LISTS,
    "item_model_users": schema.factor_schema("user_id"),
    "item_model_items": schema.factor_schema("item_id"),
    "category_model_users": schema.factor_schema("user_id"),
    "category_model_categories": schema.factor_schema("category_id"),
}

EXAMPLE_LOG_CSV = """\
1,101,1,,10,2014-11-18 00
1,101,1,,10,2014-11-18 00
1,101,1,9q8yy,10,2014-11-18 05
1,101,3,,10,2014-11-27 09
1,101,4,,10,2014-11-28 10
1,101,1,,10,2014-11-28 10
1,101,2,,10,2014-12-07 23
1,101,4,,10,2014-12-08 00
1,102,3,,10,2014-12-17 20
1,102,4,,10,2014-12-18 09
2,101,4,,10,2014-11-20 12
2,101,3,,10,2014-12-10 08
2,103,3,,20,2014-11-18 00
2,104,3,,30,2014-12-16 11
3,103,4,,20,2014-12-18 15
3,103,4,,20,2014-12-18 15
3,102,3,,10,2014-12-18 00
3,104,4,,30,2014-12-18 07
4,102,1,,10,2014-12-02 13
4,103,1,,20,2014-12-02 13
5,102,1,,10,2014-12-02 13
"""

# Item 101 is listed twice, 104 is missing, and 105 has no events.
EXAMPLE_CATALOG_CSV = """\
101,9q8yy,10
101,9q8yz,10
102,,10
103,,20
105,,20
"""

# Deliberately malformed synthetic lines, mapped to their expected rejection reasons.
BAD_BEHAVIOR_LINES = {
    "": "too_short",
    "1,2,3,,5": "too_short",
    "1\t2\t3\t\t5\t2014-12-01 10": "too_short",
    "x" * 5000: "too_short",
    "user,item,action,place,group,hour": "bad_id",
    ",2,3,,5,2014-12-01 10": "bad_id",
    " 1,2,3,,5,2014-12-01 10": "bad_id",
    '"1",2,3,,5,2014-12-01 10': "bad_id",
    "-1,2,3,,5,2014-12-01 10": "bad_id",
    "1,+2,3,,5,2014-12-01 10": "bad_id",
    "1,2.0,3,,5,2014-12-01 10": "bad_id",
    "1,2 ,3,,5,2014-12-01 10": "bad_id",
    "1,2,9,,５,never": "bad_id",
    "1234567890123456789,2,3,,5,2014-12-01 10": "bad_id",
    "1,2,0,,5,2014-12-01 10": "bad_behavior",
    "1,2,03,,5,2014-12-01 10": "bad_behavior",
    "1,2,,,5,": "bad_behavior",
    "1,2,3,,5,": "bad_time",
    "1,2,3,,5,2014-12-01": "bad_time",
    "1,2,3,,5,2014-12-01 24": "bad_time",
    "1,2,3,,5,2014-11-31 10": "bad_time",
    "1,2,3,,5,2014-02-29 10": "bad_time",
    "1,2,3,,5,0000-01-01 10": "bad_time",
    "1,2,3,,5,2014-12-1 10": "bad_time",
    "1,2,3,,5,2014-12-01 10 ": "bad_time",
    "1,2,3,,5,2014-12-01 10:00:00": "bad_time",
}


def write_rows(path: Path, rows: list[tuple], table_schema: StructType) -> None:
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table_schema)), path)


def write_shop(
    data_dir: Path, tables: dict[str, list[tuple]], *, nullable: bool = False
) -> str:
    """Write every shop table as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, declared_schema in SCHEMAS.items():
        table_schema = declared_schema.toNullable() if nullable else declared_schema
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(data_dir)


def example_tables() -> dict[str, list[tuple]]:
    log = [line.split(",") for line in EXAMPLE_LOG_CSV.splitlines()]
    catalog = [line.split(",") for line in EXAMPLE_CATALOG_CSV.splitlines()]
    return {
        "behavior_log": [
            (
                int(user),
                int(item),
                int(behavior),
                geohash or None,
                int(category),
                hour(event_time[5:]),
            )
            for user, item, behavior, geohash, category, event_time in log
        ],
        "item_catalog": [
            (int(item), geohash or None, int(category))
            for item, geohash, category in catalog
        ],
        "category_model_users": [(1, [1, 0]), (2, [0, 1]), (3, [1, 1])],
        "category_model_categories": [(10, [2, 1]), (20, [1, 2]), (30, [0, 3])],
        "item_model_users": [(1, [1, 0]), (2, [0, 1]), (3, [-1, -1])],
        "item_model_items": [
            (101, [4, 1]),
            (102, [1, 1]),
            (103, [0.5, 3]),
            (104, [0, 3.5]),
        ],
    }


def generate_skewed_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables where one user has a third of the rows and exceeds the recommenders' category limit."""
    rng = random.Random(seed)
    # Several IDs share the same lower 32 bits.
    users = [7, 7 + 2**32, 0, -5, 2**63 - 1, -(2**63), *range(100, 115)]
    items = [9, 9 + 2**32, 0, -3, 2**63 - 1, *range(500, 530)]
    categories = [0, -(2**63), 2**40, *range(20, 170)]
    boundaries = [
        "11-18 00",
        "11-27 23",
        "11-28 00",
        "12-07 23",
        "12-08 00",
        "12-08 23",
        "12-09 00",
    ]
    boundaries += [
        "12-17 00",
        "12-17 23",
        "12-18 00",
        "12-18 01",
        "12-19 00",
        "12-19 01",
        "12-20 00",
    ]
    edge_case_times = [
        *map(hour, [*boundaries, "10-18 23", "10-19 00"]),
        datetime(2015, 1, 2, 3),
    ]
    edge_case_times += [datetime(214, 12, 1, 10), datetime(9999, 12, 31, 23)]

    def generate_event() -> tuple:
        user = users[0] if rng.random() < 1 / 3 else rng.choice(users)
        item = items[0] if rng.random() < 1 / 4 else rng.choice(items)
        use_random_category = user == users[0] or rng.random() < 0.1
        category = (
            rng.choice(categories) if use_random_category else categories[item % 12]
        )
        event_time = hour("11-18 00") + timedelta(hours=rng.randrange(0, 32 * 24, 6))
        event_time = rng.choice(edge_case_times) if rng.random() < 0.4 else event_time
        geohash = rng.choice([None, "ab1", " AB1 "])
        return user, item, rng.choice([1, 1, 2, 3, 3, 4]), geohash, category, event_time

    def generate_factors(ids: list[int]) -> list[tuple]:
        """Generate factors in multiples of 1/4 for exact scores. Some vectors are missing, zero or duplicated."""
        vectors = [[0.0] * 10]
        for _ in ids:
            new_vector = [rng.randrange(-4, 6) / 4 for _ in range(10)]
            vectors.append(rng.choice(vectors) if rng.random() < 0.2 else new_vector)
        factor_rows = [
            row
            for row in zip(ids, vectors[1:])
            if row[0] == ids[0] or rng.random() < 0.85
        ]
        return [
            *factor_rows[:-1],
            (factor_rows[-1][0], vectors[0]),
            (424242, vectors[-1]),
        ]

    def make_line_rows(rows: list[tuple], bad_lines: list[str]) -> list[tuple]:
        lines = [
            ",".join(_format_field(value) for value in row) for row in rows
        ] + bad_lines
        line_rows = [
            (f"file-{line_number % 2}.csv", line_number, line)
            for line_number, line in enumerate(lines, 1)
        ]
        return line_rows + [("clean.csv", 1, lines[0].replace("-5,", "5,"))]

    log = [generate_event() for _ in range(1500)]
    log += rng.sample(log, 200) + [log[0]] * 400
    delta_events = [generate_event() for _ in range(150)] + rng.sample(log, 40)
    delta_events += [
        (999, 888, 3, None, 20, hour("12-19 10")),
        (999, 9, 3, None, 0, hour("11-10 10")),
    ]
    catalog = [
        (rng.choice(items[:25]), rng.choice([None, "x"]), category)
        for category in categories[:-8]
    ]
    catalog += [(items[0], f"place{n}", categories[0]) for n in range(60)] + catalog[
        :10
    ]
    catalog += [(777, None, 5555), (778, None, 21), (779, "x", 21)]
    catalog_export = [
        *catalog[5:40],
        (777, None, 5555),
        (779, None, 21),
        (31337, "new", 22),
    ]
    list_names = ["mailing", "Mailing", "mailing ", "grün", "grün"]
    candidate_pairs = [
        (
            rng.choice([*users[:12], None, 31]),
            rng.choice([*items, None]),
            rng.choice(list_names),
        )
        for _ in range(400)
    ]
    return {
        "behavior_log": log,
        "behavior_delta": [
            (*row, rng.choice([1, 2, 4])) for row in delta_events + delta_events[:30]
        ],
        "item_catalog": catalog,
        "behavior_lines": make_line_rows(log[:400] + log[:5], list(BAD_BEHAVIOR_LINES)),
        "catalog_lines": make_line_rows(
            catalog_export, ["", "item,place,group", "5,x", "0009,,020,more"]
        ),
        "candidate_pairs": [*candidate_pairs, (None, 9, "unusable")],
        "item_model_users": generate_factors(users),
        "item_model_items": generate_factors(items),
        "category_model_users": generate_factors(users),
        "category_model_categories": generate_factors(categories),
    }


def _format_field(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(" ", "hours")
    return "" if value is None else str(value)
