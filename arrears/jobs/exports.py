"""Jobs that load spreadsheet exports, either as a full refresh or as an upsert into the accounts table."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.exports import (
    clean_lines,
    latest_accounts,
    parse_export_lines,
    quarantined_lines,
)
from arrears.operators.rows import Lookup
from arrears.schema import CLEAN_COLUMNS
from arrears.session import run_concurrently
from arrears.sources.batch_table import BatchTable
from arrears.sources.csv_files import write_csv
from arrears.sources.tables import write_table
from arrears.sources.workspace import materialize

NUM_MERGE_BATCHES = 3


def clean_export_files(lines: DataFrame, output: str) -> DataFrame:
    """Write valid lines to ``cleaned`` as CSV, and invalid lines with their rejection reason to ``quarantine``."""
    parsed = materialize(parse_export_lines(lines))
    accounts = clean_lines(parsed).select("file_name", "line_no", *CLEAN_COLUMNS)
    write_tasks = [
        lambda: write_csv(accounts, f"{output}/cleaned"),
        lambda: write_table(quarantined_lines(parsed), f"{output}/quarantine"),
    ]
    run_concurrently(lines.sparkSession, lambda task: task(), write_tasks)
    return accounts


def merge_export_files(
    lines: DataFrame, output: str, batches: int = NUM_MERGE_BATCHES
) -> DataFrame:
    """Upsert unprocessed files into the ``accounts`` table, batched by export time, and return the table.

    The merge is idempotent: each account keeps its latest export regardless of arrival order. The
    ``applied_files`` log only avoids reprocessing, and is updated after the corresponding batch is written.
    """
    spark = lines.sparkSession
    files = lines.groupBy("file_name", "exported_at").agg(F.count("*").alias("n_lines"))
    applied_files = BatchTable(spark, f"{output}/applied_files", files.schema)
    pending_files = Lookup.of(
        files.join(applied_files.read(), files.columns, "left_anti"),
        ["file_name", "exported_at"],
    )
    new_lines = pending_files.attach_to(lines, spread_by="line_no").drop("n_lines")
    updates = materialize(clean_lines(parse_export_lines(new_lines)))
    accounts = BatchTable(
        spark, f"{output}/accounts", updates.schema, latest_accounts, ["id"]
    )
    for batch_filter in _build_time_range_filters(pending_files.rows, batches):
        accounts.apply(accounts.next_batch_no(), updates.filter(batch_filter))
        applied_files.apply(
            applied_files.next_batch_no(), pending_files.rows.filter(batch_filter)
        )
    return accounts.read()


def _build_time_range_filters(files: DataFrame, max_ranges: int) -> list[Column]:
    """Return up to ``max_ranges`` filters that partition ``exported_at`` into ranges with similar file counts."""
    seconds = F.unix_seconds("exported_at")
    quantiles = files.select(seconds.alias("time")).approxQuantile(
        "time", [i / max_ranges for i in range(max_ranges)], 0.01
    )
    bounds = [-math.inf, *sorted(set(quantiles))[1:], math.inf] if quantiles else []
    return [
        (seconds >= start) & (seconds < end)
        for start, end in itertools.pairwise(bounds)
    ]
