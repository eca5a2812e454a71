"""DuckDB SQL equivalents of the preparation queries."""

from arrears.schema import (
    BILL_COLUMNS,
    CLEAN_COLUMNS,
    FEATURE_TYPES,
    FEATURES,
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    RAW_COLUMNS,
    STATUS_COLUMNS,
)


def number(text: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or yields null if it is invalid."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def csv_cells(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""list_transform({raw_fields}, lambda c: IF(c LIKE '"%"', replace(c[2:-2], '""', '"'), c))"""


def decoded(raw_table: str, keep: str = "") -> str:
    """Return SQL that decodes a raw relation into the 25 cleaned columns, retaining rows with nulls.

    ``keep`` lists passthrough columns and must end with a comma.
    """
    numeric_exprs = ", ".join(
        f"{number(f'{name}::VARCHAR')} AS {name}" for name in RAW_COLUMNS[1:]
    )
    status_exprs = ", ".join(
        f"IF({source} = floor({source}), TRY_CAST({source} AS INT), NULL) AS {name}"
        for name, source in zip(STATUS_COLUMNS, ("pay_0", *STATUS_COLUMNS[1:]))
    )
    return f"""
SELECT {keep} id, limit_bal,
       CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
       CASE education WHEN 1 THEN 'graduate school' WHEN 2 THEN 'university'
                      WHEN 3 THEN 'high school' WHEN 4 THEN 'others' END AS education,
       CASE marriage WHEN 1 THEN 'married' WHEN 2 THEN 'single' WHEN 3 THEN 'divorce' END AS marriage,
       age, {status_exprs}, {", ".join(BILL_COLUMNS + PAYMENT_COLUMNS)},
       CASE default_payment_next_month WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label
FROM (SELECT {keep} nullif(trim(id::VARCHAR, ' '), '') AS id, {numeric_exprs} FROM {raw_table})"""


def filled(columns: tuple[str, ...]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def unpivot_sql(table: str, features: tuple[str, ...], keep: str = "") -> str:
    """Return SQL that unpivots the features into (feature, feature_no, value) rows.

    ``keep`` lists passthrough columns and must end with a comma.
    """
    return f"""
SELECT {keep} unnest({list(features)}) AS feature, unnest(range({len(features)})) AS feature_no,
       unnest([{", ".join(f"{name}::DOUBLE" for name in features)}]) AS value
FROM {table}"""


TRAIN = "(SELECT * FROM feature_splits WHERE split_name = 'train')"
TEST = "(SELECT * FROM feature_splits WHERE split_name = 'test')"

_HISTORY_COLUMNS = ", ".join(
    f"""coalesce({status} = -2, false) AS {status}_no_consumption, coalesce({status} = -1, false) AS {status}_paid_duly,
        IF({status} < 0, 0, {status}) AS {status}_delay"""
    for status in STATUS_COLUMNS
)
_AVG_BILL = f"({' + '.join(BILL_COLUMNS)}) / 6 AS avg_bill"
FEATURE_COLUMNS = f"""{", ".join(NUMERIC_COLUMNS)}, {_HISTORY_COLUMNS}, {_AVG_BILL},
    sex = 'female' AS sex_female, sex = 'male' AS sex_male,
    education = 'graduate school' AS education_graduate_school, education = 'high school' AS education_high_school,
    education = 'others' AS education_others, education = 'university' AS education_university,
    marriage = 'divorce' AS marriage_divorce, marriage = 'married' AS marriage_married,
    marriage = 'single' AS marriage_single"""
_SCALED_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] != "boolean")

PREVIEW_ACCOUNTS = "SELECT * FROM card_accounts ORDER BY id LIMIT 10"

DECODE_ACCOUNTS = f"""
SELECT *,
       list_position(['high school', 'university', 'graduate school', 'others'], education) - 1 AS education_rank,
       list_position(['single', 'married', 'divorce'], marriage) - 1 AS marriage_rank,
       {filled(CLEAN_COLUMNS)} AS is_complete
FROM ({decoded("card_accounts")})"""

CLEAN_ACCOUNTS = (
    f"SELECT * FROM ({decoded('card_accounts')}) WHERE {filled(CLEAN_COLUMNS)}"
)

_EXPORTED_CELLS = f"""(
SELECT file_name, line_no, exported_at, {", ".join(f"cells[{i + 1}] AS {name}" for i, name in enumerate(RAW_COLUMNS))}
FROM (SELECT *, {csv_cells("line_text")} AS cells FROM export_lines WHERE line_no > 2)
WHERE len(cells) = 25 AND cells[1] != 'ID')"""
_EXPORTED_ACCOUNTS = f"""
SELECT * FROM ({decoded(_EXPORTED_CELLS, "file_name, line_no, exported_at,")}) WHERE {filled(CLEAN_COLUMNS)}"""

CLEAN_EXPORT_FILES = f"SELECT * EXCLUDE (exported_at) FROM ({_EXPORTED_ACCOUNTS})"

MERGE_EXPORT_FILES = f"""
SELECT {", ".join(CLEAN_COLUMNS)}, file_name, line_no, exported_at
FROM ({_EXPORTED_ACCOUNTS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1"""

PAYMENT_HISTORY_FEATURES = f"""
SELECT id, {_HISTORY_COLUMNS}, list_avg([{", ".join(map(number, BILL_COLUMNS))}]) AS avg_bill
FROM (SELECT *, pay_0 AS pay_1 FROM card_accounts)"""

TRANSFORM_ACCOUNTS = f"SELECT * EXCLUDE ({', '.join(STATUS_COLUMNS)}), {_HISTORY_COLUMNS}, {_AVG_BILL} FROM ({CLEAN_ACCOUNTS})"

ENCODE_ACCOUNTS = f"SELECT id, label, {FEATURE_COLUMNS} FROM ({CLEAN_ACCOUNTS})"

ONE_HOT_FITTED = """
WITH cells AS (
    SELECT c_custkey, unnest(['c_mktsegment', 'c_nationkey']) AS name,
           unnest([c_mktsegment, c_nationkey::VARCHAR]) AS value
    FROM customer
)
SELECT c_custkey, name || '_' || level AS dummy, coalesce(value = level, false) AS is_set
FROM cells JOIN (SELECT DISTINCT name, value AS level FROM cells WHERE value IS NOT NULL) USING (name)"""

RESTORE_SPLIT_TYPES = (
    f"SELECT id, split_name, label, {', '.join(FEATURES)} FROM feature_splits"
)

CONSTANT_FEATURES = f"""
SELECT feature, min(value) AS min_value, max(value) AS max_value, min(value) < max(value) AS kept
FROM ({unpivot_sql(TRAIN, FEATURES)}) GROUP BY feature"""


def _z_score_sql(name: str) -> str:
    stddev_expr = f"IF(min({name}) = max({name}), 1, stddev_pop({name}))"
    return f"({name} - (SELECT avg({name}) FROM {TRAIN})) / (SELECT {stddev_expr} FROM {TRAIN}) AS {name}"


STANDARDIZE_FEATURES = f"""
SELECT id, split_name, label, {", ".join(_z_score_sql(name) if name in _SCALED_FEATURES else name for name in FEATURES)}
FROM feature_splits"""

SUMMARY_COLUMNS = """count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""

RELOAD_SPLIT_SUMMARY = f"""
SELECT split_name, feature, n,
       {", ".join(f"IF(abs({stat}) < 1e-9, 0, {stat}) AS {stat}" for stat in "mean std min_value q1 median q3 max_value".split())}
FROM (
    SELECT split_name, feature, {SUMMARY_COLUMNS}
    FROM ({unpivot_sql(f"({STANDARDIZE_FEATURES})", _SCALED_FEATURES, "split_name,")}) GROUP BY ALL
)"""

STRATIFIED_FOLDS = f"""
SELECT id, label, (r * 3 // m)::INT AS fold_3, (r * 5 // m)::INT AS fold_5, (r * 10 // m)::INT AS fold_10
FROM (
    SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY id) - 1 AS r,
           count(*) OVER (PARTITION BY label) AS m
    FROM {TRAIN}
)"""

CLASS_BALANCE = """
SELECT split_name, label, count(*) AS n, (sum(count(*)) OVER (PARTITION BY split_name))::BIGINT AS split_rows,
       n / split_rows AS share
FROM feature_splits GROUP BY split_name, label"""
