"""Test adoption and reconciliation of an externally written table against a pure Python reference implementation."""

import json
import re
from collections import Counter
from collections.abc import Iterator

from catalog_press import Snapshots, catalog_rows
from catalog_press.functions.days import is_day
from catalog_press.operators.documents import DOCUMENT_TEMPLATES
from catalog_press.operators.nesting import ENTRY_FIELDS, LIST_FIELDS
from catalog_press.plans.publishing.adoption import (
    adopt_published_history,
    validate_published_rows,
)
from catalog_press.plans.publishing.reconcile import reconcile_published_day
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import RESOURCE_KINDS, RESOURCE_SCHEMA, TEXT
from catalog_press.sources.snapshots import read_published
from tests.small_catalog import COLUMNS, TABLES
from tests.support import catalog, to_sorted_tuples

PUBLISHED_DAY = "2024-01-01"
DATA_KEYS_BY_TYPE = {
    kind.resource_type: list(DOCUMENT_TEMPLATES[kind]["data"])
    for kind in RESOURCE_KINDS
}


def try_parse_json(text: object) -> object:
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_string_list(values: object) -> bool:
    return isinstance(values, list) and all(isinstance(value, str) for value in values)


def parse_list_entries(text: object) -> list[tuple] | None:
    entries = try_parse_json(text)
    if isinstance(entries, list) and all(
        isinstance(entry, dict)
        and set(entry) == set(ENTRY_FIELDS)
        and is_string_list([*entry.values()])
        for entry in entries
    ):
        return [tuple(entry[name] for name in ENTRY_FIELDS) for entry in entries]
    return None


def parse_document_data(row) -> dict | None:
    document = try_parse_json(row.json_detail)
    return (
        document["data"]
        if isinstance(document, dict) and isinstance(document.get("data"), dict)
        else None
    )


def extract_facts(row) -> Iterator[tuple]:
    yield from [
        ("row", None),
        *((name, row[name]) for name in ("gdid_md5", "resource_name", "category")),
    ]
    if parse_document_data(row) is None:
        yield "unreadable", "json_detail"
    for key, value in (parse_document_data(row) or {}).items():
        if key in LIST_FIELDS and parse_list_entries(value) is not None:
            yield from (
                (f"data.{key}", name, index, *rest)
                for index, name, *rest in parse_list_entries(value)
            )
        elif key not in LIST_FIELDS and is_string_list(
            values := value if key == "tags" else [value]
        ):
            yield from ((f"data.{key}", item) for item in values)
        else:
            yield "unreadable", f"data.{key}"


def get_rejection_reason(row) -> str | None:
    if (
        None in tuple(row)
        or not is_day(row.p_day)
        or row.resource_type not in DATA_KEYS_BY_TYPE
    ):
        return "bad_row"
    data = parse_document_data(row)
    if (
        data is None
        or len(try_parse_json(row.json_detail)) > 1
        or set(data) != set(DATA_KEYS_BY_TYPE[row.resource_type])
    ):
        return "bad_document"
    if not is_string_list(data["tags"]) or not is_string_list(
        [value for key, value in data.items() if key != "tags"]
    ):
        return "bad_document"
    for entries in (
        parse_list_entries(data[name]) for name in LIST_FIELDS if name in data
    ):
        if entries is None or not all(
            re.fullmatch("NULL|0|-?[1-9][0-9]{0,17}", entry[0]) for entry in entries
        ):
            return "bad_list"
    is_consistent = [data["gdid"], data["name"], data["tags"]] == [
        row.gdid,
        row.resource_name,
        [row.category],
    ]
    return None if is_consistent else "conflict"


def to_canonical_json(row) -> str:
    def to_compact_json(value: object) -> str:
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    data = {
        key: parse_document_data(row)[key]
        for key in DATA_KEYS_BY_TYPE[row.resource_type]
    }
    for name in data.keys() & LIST_FIELDS:
        entries = sorted(
            parse_list_entries(data[name]),
            key=lambda entry: (float(entry[0].replace("NULL", "inf")), entry),
        )
        data[name] = to_compact_json(
            [dict(zip(ENTRY_FIELDS, entry)) for entry in entries]
        )
    return re.sub(
        r"(?<=\\u00[01])[a-f]",
        lambda match: match[0].upper(),
        to_compact_json({"data": data}),
    )


def test_sample_reconciliation_matches_reference_implementation(spark, catalogs):
    folder = catalogs["sample"]
    expected_rows = catalog_rows(
        Snapshots.from_folder(spark, folder).on(PUBLISHED_DAY)
    ).collect()
    published_rows = (
        read_published(spark, folder).filter(f"p_day = '{PUBLISHED_DAY}'").collect()
    )
    expected_counts, published_counts = (
        Counter(
            (row.resource_type, row.gdid, *fact, None, None, None)[:7]
            for row in rows
            for fact in extract_facts(row)
        )
        for rows in (expected_rows, published_rows)
    )
    shared_keys = {fact[:2] for fact in expected_counts} & {
        fact[:2] for fact in published_counts
    }
    compared_facts = (
        fact
        for fact in expected_counts | published_counts
        if fact[:2] in shared_keys or fact[2] == "row"
    )
    differences = [
        (*fact, expected_counts[fact], published_counts[fact])
        for fact in compared_facts
        if expected_counts[fact] != published_counts[fact]
    ]
    assert to_sorted_tuples(reconcile_published_day(spark, folder)) == sorted(
        differences, key=repr
    )


def test_sample_adoption_normalizes_or_rejects_every_row(spark, catalogs):
    expected = []
    for row in read_published(spark, catalogs["sample"]).collect():
        reason = get_rejection_reason(row)
        expected.append(
            (
                *row[:5],
                row.json_detail if reason else to_canonical_json(row),
                row.p_day,
                reason,
            )
        )
    assert {row[-1] for row in expected} == {
        None,
        "bad_row",
        "bad_document",
        "bad_list",
        "conflict",
    }
    assert to_sorted_tuples(
        adopt_published_history(spark, catalogs["sample"])
    ) == sorted(expected, key=repr)


def test_catalog_rows_pass_validation_unchanged(spark, catalogs):
    resources_df = catalog_rows(
        Snapshots.from_folder(spark, catalogs["messy"]).on(PUBLISHED_DAY)
    )
    assert to_sorted_tuples(validate_published_rows(resources_df)) == [
        (*row, None) for row in to_sorted_tuples(resources_df)
    ]


# Deliberate document corruptions: (original text, replacement, expected rejection reason).
CORRUPTION_CASES = [
    ("}}", "}} ", None),
    ("}}", "}}}", "bad_document"),
    ("}}", '}},"end":true', "bad_document"),
    ("}}", '},"more":1}', "bad_document"),
    ('"level":"NULL"', '"level":"NULL","level":"NULL"', "bad_document"),
    ('"level":"NULL"', "\"level\":'NULL'", "bad_document"),
    ('"level":"NULL"', '"level":"a\tb"', "bad_document"),
    *(
        (r"\"10\"", rf"\"{col_index}\"", "bad_list")
        for col_index in ("010", "+10", " 10", "-0", "1.0", 2**63)
    ),
    (r"\"10\"", rf"\"{2**63 - 1}\"", None),
    ('["core"]', '["core","core"]', "conflict"),
]


def test_corrupt_documents_get_expected_rejection_reasons(spark):
    row = (
        catalog_rows(catalog(spark, [], TABLES[:1], COLUMNS))
        .filter("gdid = 't1'")
        .first()
    )
    corrupt_rows = [
        (*row[:5], row.json_detail.replace(old, new), row.p_day)
        for old, new, _ in CORRUPTION_CASES
    ]
    validated_df = validate_published_rows(
        create_small_dataframe(
            spark, corrupt_rows, **dict.fromkeys(RESOURCE_SCHEMA.names, TEXT)
        )
    )
    assert [row.reason for row in validated_df.collect()] == [
        reason for *_, reason in CORRUPTION_CASES
    ]
