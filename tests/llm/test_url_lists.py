"""Tests for URL blocklists and allowlists. All lists are synthetic."""

import math
import random
import re

from pyspark.sql import functions as F

from arrears.llm.url_lists import apply_url_lists, validity_intervals
from arrears.sources.tables import create_small_df
from tests.llm.corpus import (
    to_multiset,
    collect_by_doc_id,
    force_shuffle_joins,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

CHANGES_SCHEMA = "list_name string, verdict string, pattern string, action string, effective_at bigint, expires_at bigint"
CAPTURES_SCHEMA = "doc_id bigint, url string, fetched_at bigint"


def replay_change_log(changes, host, path, fetched_at):
    """Replay the log up to `fetched_at` and return (list_name, blocked, pattern) for the highest-priority match."""
    is_active = {}
    for list_name, verdict, pattern, action, effective_at, expires_at in sorted(
        changes, key=lambda c: (c[4], c[3], c[5] or math.inf)
    ):
        if effective_at <= fetched_at:
            is_active[list_name, verdict, pattern] = action == "add" and fetched_at < (
                expires_at or math.inf
            )
    matches = []
    for list_name, verdict, pattern in filter(is_active.get, is_active):
        rule_host, *rule_path = pattern.split("/")
        if f".{host}".endswith(f".{rule_host}") and path[: len(rule_path)] == rule_path:
            matches.append(
                (
                    len(rule_host),
                    len(rule_path),
                    verdict == "allow",
                    list_name,
                    verdict == "block",
                    pattern,
                )
            )
    return max(matches, default=(None, False, None))[-3:]


def test_builds_validity_intervals_from_change_log(spark):
    additions = [(1, None), (1, 2), (3, None), (5, 7), (8, 8), (9, None)]
    change_log = [("remove", 3, None), *(("add", *times) for times in additions)]
    change_log += [*change_log, ("add", None, 4), (None, 10, None)]
    rows = [("l", "block", "HTTP://*.Ads.test./x/", *change) for change in change_log]
    intervals_df = validity_intervals(
        create_small_df(
            spark, [*rows, ("l", "block", None, "add", 1, None)], CHANGES_SCHEMA
        )
    )
    actual_df = intervals_df.selectExpr(
        "pattern", "bigint(valid_from)", "bigint(valid_to)"
    )
    assert collect_sorted_rows(actual_df) == [
        ("ads.test/x", 1, 3),
        ("ads.test/x", 5, 7),
        ("ads.test/x", 9, None),
    ]


def test_point_in_time_join_matches_change_log_replay(spark):
    rng = random.Random(0)
    hosts = ["a.test", "a.test", "b.a.test", "ba.test", "c.b.a.test"]
    paths = [[], ["x"], ["x", "y"], ["xy"]]
    patterns = ["a.test", "b.a.test", "a.test/x", "ba.test/x/y"]
    time_choices = range(-3_600, 45_000, 1_200), [None, *range(6_000, 60_000, 10_800)]
    column_choices = (
        ["ads", "spam"],
        ["block", "block", "allow"],
        patterns,
        ["add", "remove"],
        *time_choices,
    )
    changes = [tuple(map(rng.choice, column_choices)) for _ in range(120)]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-4_800, 54_000, 600))
        for _ in range(600)
    ]
    urls = (
        f"https://me@{host.upper()}:81/{'/'.join(path)}?q=/x#y"
        for host, path, _ in captures
    )
    rows = [(doc_id, url, captures[doc_id][2]) for doc_id, url in enumerate(urls)]
    verdicts_df = apply_url_lists(
        create_small_df(spark, rows, CAPTURES_SCHEMA),
        create_small_df(spark, changes, CHANGES_SCHEMA),
    )
    actual = collect_by_doc_id(
        verdicts_df.selectExpr(
            "doc_id", "struct(list_name, blocked, pattern) AS decision"
        ),
        "decision",
    )
    assert list(map(tuple, actual)) == [
        replay_change_log(changes, *capture) for capture in captures
    ]
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(verdicts_df)
    )


def test_every_edge_case_capture_gets_a_verdict(spark):
    long_url = f"//{'x.' * 50_000}a.test{'/y' * 50_000}"
    blocked_rows = [
        (1, "a.test", 5),
        (1, "a.test", 5),
        (None, long_url, 5),
        (2, "http://[::1]:80", 5),
    ]
    allowed_rows = [
        (3, None, 5),
        (4, "", 5),
        (5, "://%", 5),
        (6, "http://a.test@b.test", 5),
    ]
    allowed_rows += [(7, "a.test", None), (8, "5000000  a.test", None)]
    captures_df = add_conflicting_columns(
        create_small_df(spark, blocked_rows + allowed_rows, CAPTURES_SCHEMA)
    )
    changes_df = create_small_df(
        spark,
        [(None, "block", host, "add", 5, None) for host in ("a.test", "[::1]")],
        CHANGES_SCHEMA,
    )
    verdicts_df = apply_url_lists(captures_df, changes_df.drop("expires_at"))
    assert to_multiset(verdicts_df.select("doc_id", "blocked")) == to_multiset(
        [(row[0], row in blocked_rows) for row in blocked_rows + allowed_rows]
    )
    assert apply_url_lists(captures_df, changes_df.limit(0)).filter(
        "NOT blocked"
    ).count() == len(blocked_rows + allowed_rows)
    assert apply_url_lists(captures_df.limit(0), changes_df).collect() == []


def test_duplicate_captures_do_not_cause_partition_skew(spark):
    capture_exprs = (
        "IF(id % 2 = 0, 'a.test', NULL) AS url",
        "IF(id % 2 = 0, 5L, NULL) AS fetched_at",
    )
    changes_df = create_small_df(
        spark, [("l", "block", "a.test", "add", 5, None)], CHANGES_SCHEMA
    )
    with force_shuffle_joins(spark):
        verdicts_df = apply_url_lists(
            spark.range(0, 6_400, numPartitions=32).selectExpr(*capture_exprs),
            changes_df,
        )
        partition_counts = (
            verdicts_df.withColumn("task", F.spark_partition_id())
            .groupBy("blocked", "task")
            .count()
            .collect()
        )
    assert [
        sum(count for blocked, _, count in partition_counts if blocked == verdict)
        for verdict in (True, False)
    ] == [3_200] * 2
    assert max(count for _, _, count in partition_counts) < 1_600
