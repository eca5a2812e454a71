"""Every query with a reference SQL statement returns the same rows as that SQL on the edge-case tables."""

import importlib
import inspect

import pytest

from tests.support import assert_same_rows, run_sql

PLAN_MODULES = [
    "preparation",
    "exploration",
    "features",
    "neighbors",
    "training",
    "uploads",
    "evaluation",
    "streams",
]
# These queries round scores to nine decimals, so two correct results may differ by one unit in the last place.
ROUNDED_QUERIES = {"bayes_classifier", "score_uploads_bayes", "retrain_and_score"}


def iter_queries_with_sql():
    for name in PLAN_MODULES:
        plan_module, sql_module = (
            importlib.import_module(f"arrears.plans.{name}{suffix}")
            for suffix in ("", "_sql")
        )
        for query_name, query in inspect.getmembers(plan_module, inspect.isfunction):
            if hasattr(sql_module, query_name.upper()) and not query_name.startswith(
                "_"
            ):
                yield pytest.param(
                    query, getattr(sql_module, query_name.upper()), id=query_name
                )


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, awkward_dir, query, sql):
    expected = run_sql(sql, awkward_dir)
    assert len(expected) > 0
    assert_same_rows(
        query(spark, awkward_dir),
        expected,
        atol=1.1e-9 if query.__name__ in ROUNDED_QUERIES else 1e-12,
    )
