"""Point-in-time matching of captured URLs against blocklists and allowlists, using only built-in Spark functions.

Each list is a timestamped change log that is converted to validity intervals. Each capture is exploded into the few
patterns that could match it, so matching is an equi-join. An as-of join then finds the interval valid at fetch time:
captures and intervals are merged in time order, which costs one sort regardless of how often an entry has changed.
The merge is partitioned by hour and identical timestamps are deduplicated, so hot hosts and hot entries don't skew
a single task. Duplicate captures and rows missing both URL and timestamp are also spread across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.sql import literal
from arrears.llm.documents import let
from arrears.llm.groups import salted_left_join
from arrears.operators.rows import find_hot_keys, skew_join
from arrears.sources.workspace import broadcast_if_small, materialize

# Extracts the host (group 1) and path (group 2) of a URL. The scheme is optional.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_HOUR_MICROS = 3_600_000_000
_ENTRY_KEYS = ["pattern", "list_name", "verdict"]
_RESULT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Return the half-open intervals [``valid_from``, ``valid_to``) when each (pattern, list_name, verdict) was listed.

    ``changes`` has those three columns, an ``action`` of 'add' or 'remove', ``effective_at`` and an optional
    ``expires_at`` for added entries. A pattern is a host with an optional path, and a verdict is 'block' or 'allow'.
    Each change supersedes the previous one. On equal timestamps a removal takes precedence, then the latest expiry.
    Open-ended intervals have a null ``valid_to``. Changes are deduplicated, and those with no host, no timestamp,
    or an unknown action or verdict are ignored.
    """
    expiry_expr = (
        "timestamp(expires_at)"
        if "expires_at" in changes.columns
        else "timestamp(NULL)"
    )
    valid_changes = changes.filter(
        f"size({_host_labels_expr('pattern')}) > 0 AND effective_at IS NOT NULL "
        "AND action IN ('add', 'remove') AND verdict IN ('block', 'allow')"
    ).selectExpr(
        f"{_pattern_expr(_host_labels_expr('pattern'), _path_segments_expr('pattern'))} AS pattern",
        "coalesce(string(list_name), '') AS list_name",
        "verdict",
        "timestamp(effective_at) AS valid_from",
        "action = 'add' AS adds",
        f"{expiry_expr} AS expires_at",
    )
    deduplicated = valid_changes.groupBy(*_ENTRY_KEYS, "valid_from").agg(
        F.expr("every(adds) AS adds"),
        F.expr(
            "IF(every(expires_at IS NOT NULL), max(expires_at), NULL) AS expires_at"
        ),
    )
    # Negate the timestamps so that the forward fill finds the next change instead of the previous one.
    reversed_changes = deduplicated.withColumns(
        dict.fromkeys(["at", "latest"], -F.unix_micros("valid_from"))
    )
    superseded_at = F.timestamp_micros(-F.col("latest"))
    intervals = _forward_fill(reversed_changes, delay=1).withColumn(
        "valid_to", F.least("expires_at", superseded_at)
    )
    return intervals.filter("adds AND (valid_to <= valid_from) IS NOT TRUE").select(
        *_ENTRY_KEYS, "valid_from", "valid_to"
    )


def apply_url_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best matching list entry (nulls if none) to each (url, fetched_at, ...) row.

    The entry columns are ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. A pattern also matches its
    subdomains and subpaths; hosts are compared in lower case, ignoring user and port. Among the entries valid at
    ``fetched_at``, precedence goes to the longest host, then the longest path, then 'allow', then the list name that
    sorts last. Captures with no URL or no timestamp are not blocked.
    """
    intervals = materialize(validity_intervals(changes))
    timestamped = captures.drop(*_RESULT_COLUMNS).selectExpr(
        "unix_micros(timestamp(fetched_at)) AS at", "struct(*) AS row"
    )
    keyed = timestamped.withColumn(
        "capture", F.expr("concat_ws(' ', at, '', string(row.url))")
    )
    valid_captures = keyed.selectExpr(
        "capture", "string(row.url) AS url", "at"
    ).dropna()
    entries = broadcast_if_small(intervals.select(*_ENTRY_KEYS).distinct())
    candidates = _explode_candidate_patterns(valid_captures, intervals).join(
        entries, "pattern"
    )

    precedence = f"size({_host_labels_expr('pattern')}), size({_path_segments_expr('pattern')}), verdict = 'allow'"
    best_entry = F.expr(
        f"max(struct({precedence}, list_name, pattern, verdict, valid_from, valid_to)) AS entry"
    )
    best_matches = materialize(
        _as_of_join(candidates, intervals).groupBy("capture").agg(best_entry)
    )
    # Duplicate captures may be identical in every column, so salt the join with the source partition id.
    joined = skew_join(
        keyed,
        best_matches,
        "capture",
        find_hot_keys(keyed, "capture"),
        F.spark_partition_id(),
        "left",
    )
    return joined.selectExpr(
        "row.*",
        "entry.verdict <=> 'block' AS blocked",
        *(f"entry.{name}" for name in _RESULT_COLUMNS[1:]),
    )


def _host_labels_expr(url: str) -> str:
    return f"array_remove(split(lower(regexp_extract({url}, {literal(_URL_PATTERN)}, 1)), '[.*]'), '')"


def _path_segments_expr(url: str) -> str:
    return f"array_remove(split(regexp_extract({url}, {literal(_URL_PATTERN)}, 2), '/'), '')"


def _pattern_expr(labels: str, segments: str) -> str:
    return f"concat_ws('/', concat_ws('.', {labels}), {segments})"


def _explode_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into every host suffix and path prefix pair, up to the maximum listed pattern depth."""
    depth_exprs = (
        f"coalesce(max(size({parts_expr('pattern')})), 1)"
        for parts_expr in (_host_labels_expr, _path_segments_expr)
    )
    max_labels, max_segments = intervals.selectExpr(*depth_exprs).first()
    pattern = _pattern_expr("slice(labels, -hosts, hosts)", "slice(segments, 1, paths)")
    patterns = f"""IF(size(labels) = 0, array(), flatten(transform(
        sequence(1, least(size(labels), {max_labels})),
        hosts -> transform(sequence(0, least(size(segments), {max_segments})), paths -> {pattern}))))"""
    candidates_expr = let(
        "labels",
        _host_labels_expr("url"),
        let("segments", _path_segments_expr("url"), patterns),
    )
    return captures.selectExpr(
        "capture", "at", f"explode({candidates_expr}) AS pattern"
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the candidates whose entry was valid at their ``at`` timestamp, joined to that validity interval."""
    candidates = materialize(candidates.distinct())
    join_keys = [*_ENTRY_KEYS, "at"]
    interval_starts = intervals.selectExpr(
        *_ENTRY_KEYS,
        "unix_micros(valid_from) AS at",
        "struct(valid_from, valid_to) AS latest",
    )
    lookups = candidates.selectExpr(*join_keys, "true AS is_asked").distinct()
    matches = _forward_fill(
        lookups.unionByName(interval_starts, allowMissingColumns=True), delay=0
    ).filter(
        "is_asked AND latest IS NOT NULL AND (unix_micros(latest.valid_to) <= at) IS NOT TRUE"
    )
    joined = salted_left_join(
        candidates,
        matches.select(*join_keys, "latest.*"),
        join_keys,
        spread_by="capture",
    )
    return joined.filter("valid_from IS NOT NULL")


def _forward_fill(events: DataFrame, delay: int) -> DataFrame:
    """Set ``latest`` to its maximum over the entry's events at least ``delay`` microseconds before ``at``.

    One extra row per entry and hour carries over the earlier hours' maximum, so only these are sorted across hours.
    """
    hourly = events.withColumn("hour", F.expr(f"at - pmod(at, {_HOUR_MICROS})"))
    prior_hours_window = (
        Window.partitionBy(*_ENTRY_KEYS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        hourly.groupBy(*_ENTRY_KEYS, "hour")
        .agg(F.max("latest").alias("latest"))
        .withColumns(
            {
                "latest": F.max("latest").over(prior_hours_window),
                "at": F.col("hour") - 1,
            }
        )
    )
    running_window = (
        Window.partitionBy(*_ENTRY_KEYS, "hour")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -delay)
    )
    merged = hourly.unionByName(carryover, allowMissingColumns=True)
    return merged.withColumn("latest", F.max("latest").over(running_window)).filter(
        "at >= hour"
    )
