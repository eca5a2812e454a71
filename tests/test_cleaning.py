"""Tests for account cleaning, encoding and schema alignment. The malformed values are synthetic."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.functions.cells import split_csv_line
from arrears.functions.sql import feature_group, utc_date
from arrears.operators import cleaning, encoding
from arrears.schema import (
    BILL_COLUMNS,
    CLEAN_COLUMNS,
    FEATURE_TYPES,
    FEATURES,
    RAW_LABEL,
    STATUS_COLUMNS,
)
from tests.awkward_tables import csv_line, encode_raw_account, make_raw_account
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("0123456789+-.eE d\t", max_size=6) | st.integers().map(str),
        min_size=150,
        max_size=200,
    )
)
def test_coerce_numbers_accepts_only_finite_decimals(spark, cells):
    def parse_number(cell):
        match = re.fullmatch(
            r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", cell.strip(" ")
        )
        return float(cell) if match and math.isfinite(float(cell)) else None

    parsed_df = cleaning.coerce_numbers(
        spark.createDataFrame([(cell,) for cell in cells], "x string"), ["x"]
    )
    assert [row.x for row in parsed_df.collect()] == [
        parse_number(cell) for cell in cells
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a", é', max_size=4), min_size=1, max_size=5),
        min_size=80,
        max_size=100,
    )
)
def test_split_csv_line_round_trips_quoted_cells(spark, rows):
    lines_df = spark.createDataFrame(
        [(csv_line(cells),) for cells in rows], "line string"
    )
    assert [
        row[0] for row in lines_df.selectExpr(split_csv_line("line")).collect()
    ] == rows


def test_long_cells_are_not_truncated(spark):
    cells = ['say "no", ' * 50_000, "9" * 200_000 + "x", "0" * 200_000 + "7"]
    cells_df = spark.createDataFrame([(csv_line(cells),)], "line string").selectExpr(
        f"explode({split_csv_line('line')}) AS x"
    )
    assert [row.x for row in cells_df.collect()] == cells
    assert [row.x for row in cleaning.coerce_numbers(cells_df, ["x"]).collect()] == [
        None,
        None,
        7.0,
    ]


def test_clean_accepts_spreadsheet_headers_and_pay_1_alias(accounts):
    renamed_df = accounts.toDF(
        *(name.upper() for name in accounts.columns[:-1]), "default payment next month"
    )
    assert_same_rows(cleaning.clean(renamed_df), cleaning.clean(accounts))
    assert_same_rows(
        cleaning.clean(accounts.withColumnRenamed("pay_0", "pay_1")),
        cleaning.clean(accounts),
    )


def test_error_message_lists_missing_columns(accounts):
    with pytest.raises(ValueError, match="age, bill_amt3"):
        cleaning.clean(accounts.drop("age", "bill_amt3"))
    with pytest.raises(ValueError, match=r"pay_1 \(or pay_0\), pay_5"):
        encoding.with_payment_history(accounts.drop("pay_0", "pay_5"))


def test_coerce_numbers_converts_nan_and_infinity_to_null(spark):
    df = spark.createDataFrame([(1.5,), (math.nan,), (-math.inf,), (None,)], "x double")
    assert [row.x for row in cleaning.coerce_numbers(df, ["x"]).collect()] == [
        1.5,
        None,
        None,
        None,
    ]


def test_cleaning_and_encoding_run_in_one_stage_and_parse_each_cell_once(accounts):
    plan = get_executed_plan(encoding.encode(cleaning.clean(accounts)))
    assert not re.search("Exchange|Python|Arrow|Filter ", plan)


def test_avg_bill_requires_all_six_bill_columns(accounts):
    assert (
        "avg_bill"
        not in encoding.with_payment_history(
            cleaning.clean(accounts).drop(BILL_COLUMNS[0])
        ).columns
    )
    assert not set(STATUS_COLUMNS) & set(
        encoding.with_payment_history(cleaning.clean(accounts)).columns
    )


def test_prepare_table_builds_all_features_for_single_unlabelled_row(spark):
    raw_account = make_raw_account(random.Random(1), 7)
    prepared_df = encoding.prepare_table(
        spark.createDataFrame([raw_account]).drop(RAW_LABEL)
    )
    assert prepared_df.first().asDict() == {
        "id": "7",
        **{k: float(v) for k, v in encode_raw_account(raw_account).items()},
    }


def test_prepare_table_aligns_encoded_input_without_recomputing(spark):
    columns = ["PAY_1_delay", "EDUCATION_high school", "AGE", "remark", "BILL_AMT1"]
    prepared_df = encoding.prepare_table(
        spark.createDataFrame([("2.0", "True", "?", "x", 60)], columns)
    )
    provided_values = {
        "pay_1_delay": 2.0,
        "education_high_school": 1.0,
        "bill_amt1": 60.0,
    }
    assert prepared_df.first().asDict() == {
        **dict.fromkeys(FEATURES, 0.0),
        **provided_values,
    }


def test_restores_types_after_cast_to_string(splits):
    string_df = splits.selectExpr(
        "id",
        "split_name",
        *(f"string({name}) AS {name}" for name in ("label", *FEATURES)),
    )
    restored_df = encoding.restore_types(string_df)
    assert dict(restored_df.dtypes[3:]) == FEATURE_TYPES
    assert_same_rows(restored_df, splits, atol=0)


def test_one_hot_applies_fitted_levels_to_new_data(spark):
    levels = encoding.fit_levels(
        spark.createDataFrame([("b",), ("a",), (None,)], "tier string"), ["tier"]
    )
    wide_df = encoding.one_hot(
        spark.createDataFrame([(1, "b"), (2, "new"), (3, None)], "id int, tier string"),
        levels,
    )
    assert wide_df.columns == ["id", "tier_a", "tier_b"]
    assert collect_sorted_rows(wide_df) == [
        (1, False, True),
        (2, False, False),
        (3, False, False),
    ]


def test_levels_differing_only_in_case_survive_parquet_round_trip(spark, output):
    levels = ["auto", "AUTO", "auto_2", "a.`b` "]
    df = spark.createDataFrame(enumerate(levels), "id int, kind string")
    encoding.one_hot(df, encoding.fit_levels(df, ["kind"])).write.parquet(output)
    long_df = encoding.unpivot_dummies(spark.read.parquet(output))
    assert collect_sorted_rows(long_df.filter("is_set")) == [
        (i, f"kind_{level}", True) for i, level in enumerate(levels)
    ]


def test_text_features_returns_categorical_columns(accounts):
    assert encoding.text_features(cleaning.clean(accounts)) == [
        "sex",
        "education",
        "marriage",
    ]


def test_zero_fill_imputes_features_but_not_label(spark):
    df = spark.createDataFrame(
        [(None, math.nan, None, None)], "label int, x double, n int, flag boolean"
    )
    assert collect_sorted_rows(encoding.zero_fill(df, ["x", "n", "flag"])) == [
        (None, 0.0, 0, False)
    ]


def test_all_null_column_produces_no_dummies(spark):
    df = spark.createDataFrame([(1, None)], "id int, tier string")
    assert (
        encoding.unpivot_dummies(
            encoding.one_hot(df, encoding.fit_levels(df, ["tier"]))
        ).count()
        == 0
    )


def test_fit_levels_raises_when_max_levels_exceeded(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        encoding.fit_levels(spark.range(6), ["id"], max_levels=5)


def test_clean_handles_empty_input(accounts):
    cleaned_df = cleaning.clean(accounts.filter("false"))
    assert (cleaned_df.columns, cleaned_df.count()) == (list(CLEAN_COLUMNS), 0)


def test_feature_groups(spark):
    expected_groups = {
        "pay_1_delay": "Payment_Delays",
        "pay_3": "Payment_Status",
        "pay_amt1": "Payment_Amounts",
        "pc1": "Other",
    }
    names_df = spark.createDataFrame(
        [(name,) for name in expected_groups], "name string"
    )
    assert (
        dict(names_df.selectExpr("name", feature_group("name")).collect())
        == expected_groups
    )


def test_utc_date_ignores_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps_df = tokyo_session.sql(
        "SELECT explode(array(timestamp'2024-03-01 23:59:59Z', timestamp'1969-12-31 23:00:00Z')) t"
    )
    assert [
        str(row[0]) for row in timestamps_df.selectExpr(utc_date("t")).collect()
    ] == ["2024-03-01", "1969-12-31"]
