"""DuckDB reference SQL for the exploration queries."""

from arrears.plans.preparation_sql import (
    CLEAN_ACCOUNTS,
    DECODE_ACCOUNTS,
    SUMMARY_COLUMNS,
    unpivot_sql,
)
from arrears.schema import CATEGORICAL_COLUMNS, CLEAN_COLUMNS, NUMERIC_COLUMNS


def _unpivot_as_text(table: str, columns: tuple[str, ...]) -> str:
    cast_exprs = ", ".join(f"{name}::VARCHAR" for name in columns)
    return f"SELECT label, unnest({list(columns)}) AS feature, unnest([{cast_exprs}]) AS level FROM ({table})"


def axes(key: str, bins: str) -> str:
    """Build SQL for the value range and bin count of each ``key`` in the ``charted`` relation."""
    return f"""
SELECT {key}, min(value) - IF(min(value) = max(value), 0.5, 0) AS lo,
       max(value) + IF(min(value) = max(value), 0.5, 0) AS hi, {bins} AS b
FROM charted GROUP BY {key}"""


def density_curves(key: str, series_keys: str) -> str:
    """Build SQL for a Gaussian KDE of ``charted``, grouped by ``series_keys``, over the ranges in ``axes``."""
    return f"""
SELECT {series_keys}, point_no::INT AS point_no, x, IF(height < 1e-9, 0, height) AS height
FROM (
    SELECT {series_keys}, point_no, x,
           sum((hi - lo) / b * exp(-0.5 * ((x - value) / h) ** 2) / (h * sqrt(2 * pi()))) AS height
    FROM (
        SELECT *, lo + (point_no - 1) * (hi - lo) / 199 AS x
        FROM (SELECT *, unnest(range(1, 201)) AS point_no FROM axes)
        JOIN (
            SELECT {series_keys}, stddev_samp(value - lo) * count(*) ** (-0.2) AS h
            FROM charted JOIN axes USING ({key}) GROUP BY ALL HAVING min(value) < max(value)
        ) USING ({key})
    ) JOIN charted USING ({series_keys})
    GROUP BY ALL
)"""


_LEVEL_COLUMNS = (*CATEGORICAL_COLUMNS, "label")

COLUMN_PROFILE = f"""
SELECT feature AS column_name,
       CASE WHEN feature IN {NUMERIC_COLUMNS} THEN 'double'
            WHEN feature IN ('id', 'sex', 'education', 'marriage') THEN 'string' ELSE 'int' END AS data_type,
       count(*) AS n_rows, count(level) AS n_filled, n_rows - n_filled AS n_missing,
       IF(feature IN {_LEVEL_COLUMNS}, count(DISTINCT level), NULL) AS n_distinct
FROM ({_unpivot_as_text(DECODE_ACCOUNTS, CLEAN_COLUMNS)}) GROUP BY feature"""

DROP_AUDIT = f"""
SELECT count(*) AS rows_before, count(*) FILTER (is_complete) AS rows_after, rows_before - rows_after AS rows_removed,
       (SELECT sum(n_missing)::BIGINT FROM ({COLUMN_PROFILE})) AS missing_cells
FROM ({DECODE_ACCOUNTS})"""

LEVEL_FREQUENCIES = f"""
SELECT feature, level, n, n / sum(n) OVER (PARTITION BY feature) AS share,
       (row_number() OVER (PARTITION BY feature ORDER BY n DESC, level))::INT AS rank_no
FROM (SELECT feature, level, count(*) AS n FROM ({_unpivot_as_text(CLEAN_ACCOUNTS, _LEVEL_COLUMNS)}) GROUP BY ALL)"""

LUMP_RARE_LEVELS = f"""
SELECT feature, IF(share < 0.01, 'others', level) AS level, sum(n)::BIGINT AS n, sum(share) AS share,
       count(*)::INT AS n_levels
FROM ({LEVEL_FREQUENCIES}) GROUP BY 1, 2"""

DEFAULT_SHARE_BY_LEVEL = f"""
SELECT feature, level, wanted AS label, count(*) FILTER (label = wanted) AS n, n / count(*) AS share
FROM (SELECT *, unnest([0, 1]) AS wanted FROM ({_unpivot_as_text(CLEAN_ACCOUNTS, CATEGORICAL_COLUMNS)}))
GROUP BY feature, level, wanted"""

# The chi-square survival function is a finite sum of Poisson terms.
# Odd degrees of freedom add an erfc term, approximated here with Simpson's rule.
_UPPER_TAIL = """
coalesce(list_sum(list_transform(range(dof // 2), lambda i:
    exp((i + dof % 2 / 2) * ln(chi2 / 2) - chi2 / 2 - lgamma(i + dof % 2 / 2 + 1)))), 0)
+ dof % 2 * 2 / sqrt(pi()) / 12000 * list_sum(list_transform(range(28000), lambda i:
    IF(i = 0, 1, 2 + i % 2 * 2) * exp(-((sqrt(chi2 / 2) + i / 4000) ** 2))))"""

CHI_SQUARE_TESTS = f"""
WITH cells AS (
    SELECT feature, n AS observed, sum(n) OVER (PARTITION BY feature) AS total,
           sum(n) OVER (PARTITION BY feature, level) * sum(n) OVER (PARTITION BY feature, label) / total AS expected,
           (count(DISTINCT level) OVER (PARTITION BY feature) - 1)
           * (count(DISTINCT label) FILTER (n > 0) OVER (PARTITION BY feature) - 1) AS dof
    FROM ({DEFAULT_SHARE_BY_LEVEL})
), tests AS (
    SELECT feature, total::BIGINT AS n, dof::INT AS dof, min(expected) AS min_expected,
           sum(IF(dof = 0, 0, greatest(abs(observed - expected) - IF(dof = 1, 0.5, 0), 0) ** 2 / expected)) AS chi2
    FROM cells WHERE expected > 0 GROUP BY 1, 2, 3
)
SELECT feature, n, dof, chi2, IF(tail < 1e-300, 0, tail) AS p_value, min_expected,
       IF(dof = 0, NULL, sqrt(chi2 / n)) AS cramers_v
FROM (SELECT *, IF(chi2 = 0, 1, {_UPPER_TAIL}) AS tail FROM tests)"""

_VALUES = unpivot_sql(f"({CLEAN_ACCOUNTS})", NUMERIC_COLUMNS, "label,")
_CHART = f"""
WITH charted AS (SELECT * FROM ({_VALUES}) WHERE feature NOT LIKE 'pay%' OR value <= 15000),
axes AS ({axes("feature", "CASE WHEN feature LIKE 'bill%' THEN 30 WHEN feature LIKE 'pay%' THEN 60 ELSE 20 END")})"""

HISTOGRAMS_BY_LABEL = f"""{_CHART}
SELECT feature, label, bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / b AS bin_left,
       lo + bin_no * (hi - lo) / b AS bin_right, coalesce(n, 0) AS n
FROM (SELECT *, unnest([0, 1]) AS label FROM (SELECT *, unnest(range(1, b + 1)) AS bin_no FROM axes))
LEFT JOIN (
    SELECT feature, label, least(1 + floor((value - lo) * b / (hi - lo)), b) AS bin_no, count(*) AS n
    FROM charted JOIN axes USING (feature) GROUP BY ALL
) USING (feature, label, bin_no)"""

DENSITY_BY_LABEL = f"{_CHART} {density_curves('feature', 'feature, label')}"

BOX_STATS_BY_LABEL = f"""
WITH cells AS ({_VALUES})
SELECT feature, label, n,
       least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low, q1, median, q3,
       greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM cells JOIN (SELECT feature, label, {SUMMARY_COLUMNS} FROM cells GROUP BY ALL) USING (feature, label)
GROUP BY feature, label, n, q1, median, q3"""

DESCRIBE_NUMERICS = (
    f"SELECT feature, {SUMMARY_COLUMNS} FROM ({_VALUES}) GROUP BY feature"
)

CORRELATION_MATRIX = f"""
WITH cells AS ({unpivot_sql(f"({CLEAN_ACCOUNTS})", (*NUMERIC_COLUMNS, "label"), "id,")})
SELECT a.feature AS feature_a, b.feature AS feature_b,
       IF(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM cells a JOIN cells b USING (id) GROUP BY 1, 2"""

EXPLORATION_REPORT = f"""
SELECT column_name AS feature, IF(data_type = 'double', 'numeric', 'categorical') AS role, n_missing,
       (SELECT count(*) FROM ({CLEAN_ACCOUNTS})) AS n_rows, n_levels, coalesce(cramers_v, correlation) AS association
FROM ({COLUMN_PROFILE})
LEFT JOIN (
    SELECT feature AS column_name, count(*) AS n_levels FROM ({LEVEL_FREQUENCIES}) GROUP BY 1
) USING (column_name)
LEFT JOIN (SELECT feature AS column_name, cramers_v FROM ({CHI_SQUARE_TESTS})) USING (column_name)
LEFT JOIN ({CORRELATION_MATRIX}) ON feature_a = column_name AND feature_b = 'label'
WHERE column_name NOT IN ('id', 'label')"""
