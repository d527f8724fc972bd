"""Generate a small random catalog with a wide range of data quality issues. All data is synthetic."""

import random

DAYS = [
    "2023-12-28",
    "2023-12-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-03",
]
INVALID_DAYS = ["2023-02-30", "2024-1-1", "2024-01-02\n", "", "latest"]

# Deliberate edge cases: delimiters, escapes, control characters, NFC and NFD accents, and unusual case folding.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "a#b",
    "a\tb",
    " \t\r\n",
    'say "hi"',
    "back\\slash",
    "\x00\x1f\x7f",
    "[x]",
    '},{"col_index":"',
    "caf\u00e9",
    "cafe\u0301",
    "\u212aelvin",
    "\u0130d",
    "\uff5e",
    "😀",
    "手机号",
    "\u00a0",
]
COLUMN_NAMES = [
    "id",
    "ID",
    " id ",
    "dt",
    "amount",
    "Phone2",
    "headphone",
    "member_phone",
    "route",
    "parcel_id",
    "member_id",
    "refund_id",
    "log_00_id",
    "发票金额",
    "note",
    "state",
]
TABLE_NAMES = [
    "parcel",
    "member",
    "refund",
    "log_00",
    "log_01",
    "log_7",
    "_01",
    "log_01\n",
    "a\nb_1",
    "a\nb_2",
]
COMMENTS = [
    "Refund amount, amount due",
    "Route of the parcel",
    "E-mail or EMAIL address",
    "会员邮箱",
    "Row id",
]
TIMESTAMPS = [
    "2020-02-29 23:59:59",
    "2023-10-04 00:00:00",
    "2023-10-03 12:00:00.0",
    "2021-02-29 10:00:00",
    "2021-03-14 02:30:00",
    "1899-12-31 23:59:59",
    "0000-00-00 00:00:00",
    "2022-01-01 24:00:00",
    "2022-01-01 10:00:00\n",
    "1703686664",
    "2031-01-01 00:00:00",
    "2022-1-1 10:00:00",
    "",
    None,
]
SIZES = [None, -1, 0, 1, 4096, 4096, 10**12, 2**62 + 1]
NUMBERS = [None, -1, 0, 1, 2, 3, 10, 2**31 - 1]
ENGINES = ["hive", "mysql", "Hive", "mysql ", "hbase", None]


def generate_messy_rows(seed: int) -> tuple[list[dict], list[dict], list[dict]]:
    """Return shuffled database, table and column rows for daily snapshots of an evolving catalog."""
    rng = random.Random(seed)
    databases = [
        {"db_engine": engine, "db_name": name}
        for engine in ("hive", "mysql")
        for name in ("shop", "crm")
    ]
    schemas = [rng.sample(COLUMN_NAMES, width) for width in (0, 3, 6, 9, 12)] + [
        COLUMN_NAMES + [f"tag{n}" for n in range(17)]
    ]
    tables = [
        _generate_table(rng, f"t{i}", rng.choice(databases), rng.choice(schemas))
        for i in range(30)
    ]

    database_rows = []
    table_rows = []
    column_rows = []
    for day in DAYS + INVALID_DAYS[: seed % 2 * len(INVALID_DAYS)]:
        incomplete_database = rng.choice(databases)
        for database in databases:
            database_rows.append(_make_database_row(rng, database) | {"p_day": day})
        for table in tables:
            _evolve_table(rng, table)
            if table["place"] != incomplete_database or rng.random() < seed % 2 * 0.2:
                table_rows.append(_make_table_row(table) | {"p_day": day})
            if table["place"] != incomplete_database or day == DAYS[2]:
                column_rows += [
                    row | {"p_day": day} for row in _make_column_rows(table)
                ]
    return (
        _corrupt_rows(rng, database_rows, 0.3),
        _corrupt_rows(rng, table_rows, 0.3),
        _corrupt_rows(rng, column_rows, 0.06),
    )


def _generate_table(
    rng: random.Random, gdid: str, database: dict, column_names: list[str]
) -> dict:
    return {
        "gdid": gdid,
        "place": database,
        "table_name": rng.choice(TABLE_NAMES),
        "category": rng.choice(["billing", "risk", "risk,billing", None]),
        "status": rng.choice(["online", "online", "online", "offline", "Offline"]),
        "owner_name": rng.choice(["ann", "bo", "", None]),
        "table_comment": rng.choice(COMMENTS + EDGE_CASE_STRINGS),
        "total_size": rng.choice(SIZES),
        "data_length": rng.choice(SIZES),
        "create_time": rng.choice(TIMESTAMPS),
        "update_time": rng.choice(TIMESTAMPS),
        "columns": [
            [name, "string", rng.choice(COMMENTS * 3 + EDGE_CASE_STRINGS)]
            for name in column_names
        ],
    }


def _evolve_table(rng: random.Random, table: dict) -> None:
    event = rng.randrange(12)
    if event < 3:
        table["gdid"] = (
            table["gdid"].removesuffix("'") if event == 0 else table["gdid"] + "'"
        )
    elif event == 3:
        table.update(
            total_size=rng.choice(SIZES),
            data_length=rng.choice(SIZES),
            owner_name=rng.choice(["ann", "cy"]),
        )
    elif event == 4:
        table["columns"].insert(0, [rng.choice(COLUMN_NAMES), "INT ", None])
    elif event < 7 and table["columns"]:
        rng.choice(table["columns"])[event - 5] = rng.choice(
            ["int", "varchar(8)", "renamed"]
        )


def _make_database_row(rng: random.Random, database: dict) -> dict:
    gdid = ":".join(database.values())
    attributes = {
        "category": "billing",
        "status": "online",
        "db_comment": rng.choice(COMMENTS),
        "owner_name": f"{gdid} team",
    }
    return (
        database
        | attributes
        | {
            "gdid": gdid,
            "gdid_md5": f"#{gdid}",
            "db_level": 1,
            "table_number": rng.randrange(5, 9),
        }
    )


def _make_table_row(table: dict) -> dict:
    attributes = {
        name: value for name, value in table.items() if name not in ("place", "columns")
    }
    return (
        table["place"]
        | attributes
        | {"gdid_md5": f"h{table['gdid']}", "table_cols": len(table["columns"])}
    )


def _make_column_rows(table: dict) -> list[dict]:
    table_fields = (
        table["place"]
        | {"table_gdid": table["gdid"]}
        | {name: table[name] for name in ("table_name", "category")}
    )
    return [
        table_fields
        | {"gdid": f"{table['gdid']}.{name}", "gdid_md5": f"h{table['gdid']}.{name}"}
        | {"column_name": name, "column_type": data_type, "column_comment": comment}
        | {
            "is_partition_column": int(name in ("dt", "state")),
            "column_index": index,
            "ordinal_position": index + 1,
        }
        for index, (name, data_type, comment) in enumerate(table["columns"])
    ]


def _corrupt_rows(rng: random.Random, rows: list[dict], rate: float) -> list[dict]:
    """Randomly drop, duplicate or corrupt rows. A corrupted row may appear alongside its original."""
    output_rows = []
    for row in rows:
        if rng.random() > rate:
            output_rows.append(row)
            continue
        field = rng.choice([name for name in row if name != "p_day"] + ["gdid"])
        corrupted = row | {field: rng.choice(_get_edge_case_values(field))}
        output_rows += rng.choice(
            [
                [],
                [row, row],
                [corrupted],
                [corrupted],
                [row, corrupted],
                [corrupted, corrupted, row],
            ]
        )
    rng.shuffle(output_rows)
    return output_rows


def _get_edge_case_values(field: str) -> list:
    if field in ("total_size", "data_length"):
        return SIZES
    if field in (
        "db_level",
        "table_number",
        "table_cols",
        "is_partition_column",
        "column_index",
        "ordinal_position",
    ):
        return NUMBERS
    if field.endswith("gdid"):
        return [None, "", "NULL", "t1", "a\t#b"]
    return ENGINES if field == "db_engine" else EDGE_CASE_STRINGS + [None] * 5
