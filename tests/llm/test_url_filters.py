"""Test the point-in-time filter list join against a replay of list history. All hosts are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from hearthlake.llm.url_filters import ACTIONS, judge_captures
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, make_df, rows


def day(number: int | None) -> datetime | None:
    return (
        None if number is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(number)
    )


def tables(spark, fetches: list[tuple], entries: list[tuple]):
    captures_df = make_df(
        spark,
        "url string, fetched_at timestamp",
        [(url, day(fetch_day)) for url, fetch_day in fetches],
    )
    ddl = "list_name string, pattern string, action string, "
    ddl += "effective_at timestamp, expires_at timestamp"
    entries_df = make_df(
        spark, ddl, [(*entry[:3], *map(day, entry[3:])) for entry in entries]
    )
    return with_conflicting_columns(captures_df.coalesce(2)), entries_df.coalesce(2)


def reference_filter_decision(url: str, fetch_day: int, entries: list[tuple]) -> tuple:
    host, _, path = url.removeprefix("http://").partition("/")
    action_by_rule, matching_rules = {}, []
    sorted_entries = sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 999)
    )
    for name, pattern, action, start, end in sorted_entries:
        if start <= fetch_day:
            action_by_rule[name, pattern] = (
                action if end is None or fetch_day < end else "remove"
            )
    for (name, pattern), action in action_by_rule.items():
        domain, _, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            path_prefix and f"{path_prefix}/"
        )
        if is_match and action != "remove":
            matching_rules.append(
                (len(domain), len(path_prefix), action, name, pattern)
            )
    *_, action, name, pattern = max(matching_rules, default=(None,) * 3)
    return action, name, pattern, action != "block"


def test_random_histories_with_ties_duplicates_and_host_skew(spark, at_scale):
    rng = random.Random(0)
    paths = ["", "/x", "/x/y", "/xy"]
    hosts = ["a.example"] * 3 + [
        "w.a.example",
        "wa.example",
        "v.w.a.example",
        "b.example",
    ]

    def generate_address() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    entries = [
        (
            rng.choice("LM"),
            generate_address(),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 3]),
        )
        for start in rng.choices(range(2, 20), k=150)
    ]
    fetches = [(f"http://{generate_address()}", rng.randrange(25)) for _ in range(400)]
    captures_df, entries_df = tables(spark, fetches, entries * 2)
    result_df = judge_captures(captures_df, entries_df)
    passthrough_rows = rows(captures_df.drop("kept"))
    assert_rows(
        result_df.withColumn("verdict", result_df.kept).drop("kept"),
        [
            (*row, *reference_filter_decision(*fetch, entries))
            for row, fetch in zip(passthrough_rows, fetches)
        ],
    )


def test_handles_obfuscated_urls_and_nulls(spark):
    entries = [
        (None, "*.Bad.example", " Block", None),
        ("L", "https://ok.example/private/", "block", 5),
        ("L", "old.example", "block", 0, 5),
        ("L", None, "block", 0),
        ("L", "/private", "block", 0),
        ("L", "ok.example", None, 0),
        ("L", "a.example/über uns", "block", 0),
        ("L", "a.example/%fc", "block", 0),
        ("L", "Bücher.example", "block", 0),
    ]
    blocked_urls = [
        " HTTP://user:pw@WWW.bad.example.:8080?q",
        "http://%62ad.example/100%",
        "bad.example/" + "a/" * 50_000,
        "https://ok.example//x/../%50rivate/./page#top",
        "https://ok.example/private",
        "http://a.example/%C3%9Cber%20uns",
        "http://xn--bcher-kva.example",
        "http://www.b%C3%BCcher.example",
        "http://bad.example\\@ok.example/",
    ]
    allowed_urls = [
        None,
        "",
        "/private",
        "http://[::1]/",
        "http://notbad.example",
        "http://old.example",
    ]
    allowed_urls += [
        "http://bad.example@ok.example/privateer?u=bad.example",
        "ok.example/private%2Fx",
    ]
    allowed_urls += ["http://a.example/%e4", f"http://{'ü' * 70}.example"]
    fetches = [
        (url, fetch_day)
        for url in blocked_urls + allowed_urls
        for fetch_day in (5, None)
    ]
    result_df = judge_captures(*tables(spark, fetches, entries))
    assert_rows(
        result_df.select("url", "kept"),
        [(url, url in allowed_urls) for url, _ in fetches],
    )


@pytest.mark.parametrize(
    "fetches", [[("http://a.example", 1)], []], ids=["no lists", "nothing"]
)
def test_empty_tables(spark, fetches):
    assert rows(judge_captures(*tables(spark, fetches, [])), "kept") == [(True,)] * len(
        fetches
    )
