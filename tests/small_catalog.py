"""A hand-written catalog of six resources, plus one database from the previous day. All data is synthetic."""

from catalog_press.sources.schemas import COLUMN, DATABASE, TABLE

DATABASES = [
    dict(zip(DATABASE.schema.names, values))
    for values in [
        (
            "d1",
            "m-d1",
            "sales",
            "core",
            "hive",
            "online",
            1,
            None,
            "ann",
            9,
            "2024-01-02",
        ),
        (
            "d0",
            "m-d0",
            "old",
            "core",
            "hive",
            "online",
            1,
            "stale",
            "ann",
            0,
            "2024-01-01",
        ),
    ]
]

CREATED_AT = "2023-05-01 08:00:00"
TABLES = [
    dict(zip(TABLE.fields, values))
    for values in [
        (
            "t1",
            "m-t1",
            "orders",
            "core",
            "hive",
            "sales",
            2048,
            7,
            "online",
            "订单",
            "ann",
            CREATED_AT,
            None,
            5,
        ),
        (
            "t2",
            "m-t2",
            "users",
            None,
            "mysql",
            "crm",
            7,
            512,
            "offline",
            "",
            "bo",
            None,
            None,
            0,
        ),
    ]
]

COLUMNS = [
    dict(zip(COLUMN.fields, values))
    for values in [
        (
            "c2",
            "m-c2",
            "t1",
            "dt",
            None,
            "string",
            1,
            10,
            98,
            "core",
            "hive",
            "sales",
            "orders",
        ),
        (
            "c1",
            "m-c1",
            "t1",
            "id",
            "key",
            "bigint",
            0,
            2,
            99,
            "core",
            "hive",
            "sales",
            "orders",
        ),
        (
            "c3",
            "m-c3",
            "t9",
            "x",
            "orphan",
            "int",
            0,
            None,
            1,
            "misc",
            "mysql",
            "crm",
            "gone",
        ),
    ]
]


def make_rows_for_days(*days: str) -> tuple[list[dict], list[dict], list[dict]]:
    """Return database, table and column rows for the six resources in each given daily partition."""
    return tuple(
        [row | {"p_day": day} for day in days for row in rows]
        for rows in (DATABASES[:1], TABLES, COLUMNS)
    )
