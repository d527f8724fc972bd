import random
from datetime import UTC, datetime, timedelta

from catalog_press.llm.url_filters import apply_url_lists, build_validity_intervals
from tests.llm.corpora import table, with_extra_columns
from tests.support import to_sorted_tuples

FILTER_ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
CAPTURE_SCHEMA = "number int, url string, fetched_at timestamp"


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def get_filter_results(
    spark, captures: list[tuple], entries: list[tuple]
) -> list[tuple]:
    captures_df = table(
        spark,
        CAPTURE_SCHEMA,
        [(index, *capture) for index, capture in enumerate(captures)],
    )
    result_df = apply_url_lists(
        captures_df, table(spark, FILTER_ENTRY_SCHEMA, entries)
    ).orderBy("number")
    return [
        tuple(row)
        for row in result_df.select(
            "blocked", "matched_list", "matched_pattern"
        ).collect()
    ]


def test_builds_validity_intervals_from_entries(spark):
    actions = [
        (0, "block"),
        (5, "block"),
        (5, "block"),
        (40, "BLOCK"),
        (50, "remove"),
        (70, "allow"),
        (80, "block"),
    ]
    entries = [
        ("ads", "HTTP://Example.com/", action, day(offset))
        for offset, action in actions
    ]
    entries += [
        ("ads", None, "block", day(1)),
        ("ads", "example.com", None, day(1)),
        ("ads", "/", "block", day(1)),
    ]
    intervals_df = build_validity_intervals(table(spark, FILTER_ENTRY_SCHEMA, entries))
    assert to_sorted_tuples(
        intervals_df.selectExpr(
            "pattern", "action", "dayofyear(valid_from) - 1", "dayofyear(valid_to) - 1"
        )
    ) == [
        ("example.com", "allow", 70, 80),
        ("example.com", "block", 0, 50),
        ("example.com", "block", 80, None),
    ]


def test_filter_results_match_point_in_time_replay(spark, either_route):
    rng = random.Random(0)
    hosts, paths = ["test", "a.test", "b.a.test", "ba.test", "c.b.a.test"], [
        "",
        "/x",
        "/xy",
        "/x/y",
    ]
    actions = ["remove", "allow", "block"]
    list_events = [
        (
            rng.choice("pq"),
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(actions),
            rng.randrange(0, 90, 5),
        )
        for _ in range(120)
    ]
    hosts, paths = [*hosts, "d.c.b.a.test"], [*paths, "/x/y/z"]
    fetch_events = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(90)) for _ in range(400)
    ]

    def replay_events(host: str, path: str, fetch_day: int) -> tuple:
        history = sorted(
            (entry for entry in list_events if entry[4] <= fetch_day),
            key=lambda e: (e[4], actions.index(e[3])),
        )
        matches = [
            (
                (-len(domain), -len(prefix), action != "block", name),
                (action == "block", name, domain + prefix),
            )
            for (name, domain, prefix), action in {
                entry[:3]: entry[3] for entry in history
            }.items()
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ]
        return min(matches)[1] if matches else (False, None, None)

    captures = [
        (f"https://{host}{path}", day(offset)) for host, path, offset in fetch_events
    ]
    entries = [
        (name, host + path, action, day(offset))
        for name, host, path, action, offset in list_events
    ]
    assert get_filter_results(spark, captures, entries) == [
        replay_events(*capture) for capture in fetch_events
    ]


def test_matches_on_host_and_path_only(spark):
    blocked_urls = [
        "HTTP://user@WWW.Bad.Test.:8080/ads//x?q=/y#z",
        "bad.test/ads",
        " //bad.test/ads/",
        "http://[::1]:80/",
    ]
    blocked_urls.append(f"http://{'a.' * 50_000}bad.test/ads{'/b' * 50_000}")
    unmatched_urls = [
        "bad.test/Ads",
        "http://bad.test?/ads",
        "http://good.test/bad.test/ads",
        "http://bad.test@good.test/ads",
    ]
    entries = [
        ("ads", "*.bad.test/ads", "block", None),
        ("ads", "[::1]", "block", None),
    ]
    results = get_filter_results(
        spark,
        [
            (url, day(0))
            for url in [*blocked_urls, *unmatched_urls, None, "", "http://", "/ads"]
        ],
        entries,
    )
    assert [blocked for blocked, *_ in results] == [True] * 5 + [False] * 8


def test_capture_with_null_timestamp_uses_latest_list_state(spark):
    entries = [
        (None, "a.test", "block", day(9)),
        ("x", "b.test", "block", None),
        ("x", "b.test", "remove", day(9)),
    ]
    captures = [("a.test", None), ("a.test", None), ("b.test", None)]
    assert get_filter_results(spark, captures, entries) == [
        (True, None, "a.test")
    ] * 2 + [(False, None, None)]


def test_handles_empty_inputs_and_extra_columns(spark):
    captures_df = with_extra_columns(
        table(spark, CAPTURE_SCHEMA, [(1, "a.test", day(0))]),
        "site",
        "pattern",
        "blocked",
    )
    result_df = apply_url_lists(captures_df, table(spark, FILTER_ENTRY_SCHEMA, []))
    assert to_sorted_tuples(result_df.select("site", "pattern", "blocked")) == [
        ("site", "pattern", False)
    ]
    assert get_filter_results(spark, [], [("x", "a.test", "block", None)]) == []
