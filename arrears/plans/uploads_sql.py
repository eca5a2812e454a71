"""DuckDB SQL equivalents of the upload queries."""

from arrears.plans.neighbors_sql import nearest
from arrears.plans.preparation_sql import (
    ENCODE_ACCOUNTS,
    FEATURE_COLUMNS,
    TRAIN,
    csv_cells,
    decoded,
    filled,
    unpivot_sql,
    number,
)
from arrears.plans.training_sql import (
    PREDICTION_EXPR,
    bayes_model_sql,
    bayes_scores_sql,
)
from arrears.schema import ACCOUNT_COLUMNS, FEATURES, RAW_COLUMNS

_LINE_KEY_COLUMNS = "upload_id, line_no, id"

_HEADERS = f"""
SELECT header_line,
       list_transform({csv_cells("header_line")}, lambda h: replace(lower(trim(h, ' ')), ' ', '_')) AS names
FROM (SELECT DISTINCT header_line FROM upload_lines)"""

_LAYOUTS = f"""
SELECT *, layout = 'encoded' OR len(absent) = 0 AS accepted
FROM (
    SELECT *, list_filter(IF(layout = 'encoded', {list(FEATURES)}, {list(RAW_COLUMNS[:-1])}), lambda wanted:
                  NOT list_contains(names, wanted)
                  AND NOT (wanted = 'pay_0' AND list_contains(names, 'pay_1'))) AS absent
    FROM (
        SELECT *, IF(len(list_filter(names, lambda n:
                      starts_with(n, 'pay_') AND regexp_matches(n, '_delay|_no_consumption|_paid_duly'))) > 0,
                  'encoded', 'raw') AS layout
        FROM ({_HEADERS})
    )
)"""

CHECK_UPLOAD_HEADERS = f"""
SELECT upload_id, header_line, layout, len(names)::INT AS n_columns, count(DISTINCT line_no) AS n_lines,
       coalesce(array_to_string(list_sort(absent), ','), '') AS missing_columns, accepted
FROM upload_lines JOIN ({_LAYOUTS}) USING (header_line)
GROUP BY upload_id, header_line, layout, names, absent, accepted"""

UPLOAD_COLUMN_TYPES = f"""
WITH lines AS (
    SELECT upload_id, {csv_cells("header_line")} AS headings, {csv_cells("line_text")} AS cells
    FROM (SELECT DISTINCT * FROM upload_lines)
), cells AS (
    SELECT upload_id, column_no, column_name,
           IF(fits AND trim(cell, ' ') NOT IN ('', 'NaN', 'nan', 'NULL', 'null', 'NA', 'N/A', 'n/a'),
              trim(cell, ' '), NULL) AS cell
    FROM (
        SELECT upload_id, len(cells) = len(headings) AS fits, unnest(range(1, len(headings) + 1)) AS column_no,
               unnest(headings) AS column_name, unnest(cells[:len(headings)]) AS cell
        FROM lines
    )
)
SELECT upload_id, column_no::INT AS column_no, column_name, count(cell) AS n_filled,
       CASE WHEN n_filled = 0 THEN 'empty'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN count({number("cell")}) = n_filled THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY upload_id, column_no, column_name"""


def _cell_value_sql(name: str) -> str:
    alias_position = "list_position(names, 'pay_1'), " if name == "pay_0" else ""
    return f"cells[coalesce({alias_position}list_position(names, '{name}'))]"


_FEATURE_CELLS = (
    f"list_transform({list(FEATURES)}, lambda name: cells[list_position(names, name)])"
)
_ENCODED_FEATURE_VALUES = f"""list_transform({_FEATURE_CELLS}, lambda cell:
    coalesce({number("cell")}, (lower(trim(cell, ' ')) = 'true')::DOUBLE, 0))"""

_PARSED_CELLS = f"""(
SELECT upload_id, line_no, uploaded_at, {_ENCODED_FEATURE_VALUES} AS given, layout, accepted, len(cells) = len(names) AS fits,
       {", ".join(f"{_cell_value_sql(name)} AS {name}" for name in RAW_COLUMNS)}
FROM (SELECT DISTINCT *, {csv_cells("line_text")} AS cells FROM upload_lines) JOIN ({_LAYOUTS}) USING (header_line))"""

PARSED_LINES = f"""
SELECT upload_id, line_no, uploaded_at, given, layout, id, label, {FEATURE_COLUMNS},
       CASE WHEN NOT accepted THEN 'rejected' WHEN NOT fits THEN 'malformed'
            WHEN layout = 'encoded' OR {filled(ACCOUNT_COLUMNS)} THEN 'usable' ELSE 'incomplete' END AS status
FROM ({decoded(_PARSED_CELLS, "upload_id, line_no, uploaded_at, given, layout, accepted, fits,")})"""

PREPARE_UPLOADS = f"""
SELECT {_LINE_KEY_COLUMNS}, label,
       {", ".join(f"IF(layout = 'raw', {name}::DOUBLE, given[{i}]) AS {name}" for i, name in enumerate(FEATURES, 1))}
FROM ({PARSED_LINES}) WHERE status = 'usable'"""

_LONG_FEATURES = unpivot_sql(f"({PREPARE_UPLOADS})", FEATURES, f"{_LINE_KEY_COLUMNS},")

_COMPONENTS = f"""
SELECT {_LINE_KEY_COLUMNS}, 'pc' || j AS feature, sum((value - center) / spread * weight) AS value
FROM ({_LONG_FEATURES})
JOIN (SELECT *, unnest(weights) AS weight, generate_subscripts(weights, 1) AS j FROM saved_projection) USING (feature)
GROUP BY {_LINE_KEY_COLUMNS}, j"""

_SAVED_BAYES_MODEL = """
SELECT label, class_prior, 'pc' || generate_subscripts(means, 1) AS feature, unnest(means) AS mean,
       unnest(variances) AS variance
FROM saved_bayes"""


def _tree_leaves_sql(
    features_sql: str, model_kinds: str, keys: str = _LINE_KEY_COLUMNS
) -> str:
    """Return SQL that traverses each saved tree of the given model kinds to find the leaf node for each key.

    ``features_sql`` provides the input as long-format (keys, feature, value) rows.
    """
    return f"""
WITH RECURSIVE cells AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY {keys}) AS row_no FROM ({features_sql})),
walk AS (
    SELECT row_no, model_kind, tree_no, node_no
    FROM (SELECT DISTINCT row_no FROM cells) JOIN saved_trees ON node_no = 0 AND model_kind IN ({model_kinds})
    UNION ALL
    SELECT row_no, model_kind, tree_no, IF(value <= threshold, left_node, right_node)
    FROM walk JOIN saved_trees USING (model_kind, tree_no, node_no) LEFT JOIN cells USING (row_no, feature)
    WHERE left_node != -1
)
SELECT * FROM walk JOIN saved_trees USING (model_kind, tree_no, node_no)
JOIN (SELECT DISTINCT row_no, {keys} FROM cells) USING (row_no) WHERE left_node = -1"""


SCORE_UPLOADS_BAYES = bayes_scores_sql(
    _COMPONENTS, _SAVED_BAYES_MODEL, _LINE_KEY_COLUMNS
)

SCORE_UPLOADS_TREES = f"""
SELECT upload_id, line_no, model_kind, id, avg(leaf_value) AS score, {PREDICTION_EXPR}
FROM ({_tree_leaves_sql(_LONG_FEATURES, "'tree', 'forest'")}) GROUP BY {_LINE_KEY_COLUMNS}, model_kind"""

SCORE_UPLOADS_BOOSTING = f"""
SELECT {_LINE_KEY_COLUMNS}, 1 / (1 + exp(-sum(leaf_value))) AS score, {PREDICTION_EXPR}
FROM ({_tree_leaves_sql(_COMPONENTS, "'boosting'")}) GROUP BY {_LINE_KEY_COLUMNS}"""

SCORE_UPLOADS_KNN = f"""
SELECT {_LINE_KEY_COLUMNS}, avg(neighbor_label) AS score, {PREDICTION_EXPR}
FROM ({nearest(f"({PREPARE_UPLOADS})", TRAIN, ("upload_id", "line_no", "id"), 10)}) GROUP BY {_LINE_KEY_COLUMNS}"""

UPLOAD_PREDICTION_COUNTS = f"""
SELECT upload_id, outcome, count(line_no) AS n
FROM (
    SELECT upload_id, unnest(['No Default', 'Default']) AS outcome, unnest([0, 1]) AS prediction
    FROM (SELECT DISTINCT upload_id FROM upload_lines)
) LEFT JOIN ({SCORE_UPLOADS_BAYES}) USING (upload_id, prediction)
GROUP BY upload_id, outcome"""

RETRAIN_AND_SCORE = bayes_scores_sql(
    _LONG_FEATURES, bayes_model_sql(f"({ENCODE_ACCOUNTS})"), _LINE_KEY_COLUMNS
)

SCORE_ACCOUNTS = f"""
SELECT id, label, leaf_value AS score, {PREDICTION_EXPR}
FROM ({_tree_leaves_sql(unpivot_sql(f"({ENCODE_ACCOUNTS})", FEATURES, "id, label,"), "'tree'", "id, label")})"""
