"""DuckDB reference SQL for the feature selection queries. PCA is omitted because SQL has no eigendecomposition."""

from arrears.plans.preparation_sql import ENCODE_ACCOUNTS, TRAIN, unpivot_sql
from arrears.schema import FEATURES, NUMERIC_COLUMNS


def _mutual_info_cte(table: str) -> str:
    """Build a WITH clause defining ``shared`` (pairwise mutual information) and ``relevance`` (one row per feature)."""
    return f"""
WITH RECURSIVE cells AS ({unpivot_sql(table, (*FEATURES, "label"), "id,")}),
levels AS MATERIALIZED (
    SELECT id, feature_no,
           IF(feature IN {(*NUMERIC_COLUMNS, "avg_bill")},
              10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // count(*) OVER (PARTITION BY feature),
              value) AS level
    FROM cells
), joint AS (
    SELECT x.feature_no AS a, y.feature_no AS b, x.level AS level_a, y.level AS level_b,
           count(*) / sum(count(*)) OVER (PARTITION BY x.feature_no, y.feature_no) AS p
    FROM levels x JOIN levels y USING (id) GROUP BY 1, 2, 3, 4
), shared AS MATERIALIZED (
    SELECT a, b, IF(sum(term) < 1e-12, 0, sum(term)) AS mutual_info
    FROM (
        SELECT a, b, sum(p) OVER (PARTITION BY a, b, level_a) AS p_a, sum(p) OVER (PARTITION BY a, b, level_b) AS p_b,
               p * ln(p / p_a / p_b) AS term
        FROM joint
    ) GROUP BY a, b
), relevance AS MATERIALIZED (
    SELECT feature, feature_no, varies, mutual_info,
           (row_number() OVER (ORDER BY round(mutual_info, 12) DESC, feature_no))::INT AS rank_no
    FROM (SELECT feature, feature_no, min(value) < max(value) AS varies FROM cells GROUP BY ALL)
    JOIN shared ON a = feature_no AND b = {len(FEATURES)} AND a < b
)"""


def _mrmr_cte(table: str) -> str:
    """Extend ``_mutual_info_cte`` with a recursive ``steps`` CTE that runs 20 mRMR iterations."""
    return f"""{_mutual_info_cte(table)},
steps(step, chosen, feature, relevance, redundancy) AS (
    SELECT 0, []::BIGINT[], NULL::VARCHAR, NULL::DOUBLE, NULL::DOUBLE
    UNION ALL
    SELECT step + 1, list_append(chosen, feature_no), feature, mutual_info, redundancy
    FROM (
        SELECT *, mutual_info / greatest(coalesce(redundancy, 1), 1e-12) AS merit
        FROM (
            SELECT step, chosen, r.feature, r.feature_no, r.mutual_info,
                   avg(shared.mutual_info) FILTER (list_contains(chosen, b)) AS redundancy
            FROM steps
            JOIN relevance r ON varies AND NOT list_contains(chosen, feature_no)
            JOIN shared ON a = feature_no
            WHERE step < 20 GROUP BY ALL
        ) QUALIFY merit >= max(merit) OVER () * (1 - 1e-6)
    ) QUALIFY feature_no = min(feature_no) OVER ()
)"""


MUTUAL_INFO_BINNED = (
    f"{_mutual_info_cte(TRAIN)} SELECT feature, mutual_info, rank_no FROM relevance"
)

FEATURE_REDUNDANCY = f"""{_mutual_info_cte(TRAIN)}
SELECT x.feature AS feature_a, y.feature AS feature_b, shared.mutual_info
FROM shared JOIN relevance x ON x.feature_no = a JOIN relevance y ON y.feature_no = b WHERE a < b"""

MRMR_RANKING = f"{_mrmr_cte(TRAIN)} SELECT step, feature, relevance, redundancy FROM steps WHERE step > 0"

BUILD_MRMR_DATASET = f"""{_mrmr_cte(TRAIN)},
first_14 AS (SELECT feature FROM steps WHERE step BETWEEN 1 AND 14),
last_place AS (
    SELECT feature FROM relevance LEFT JOIN steps USING (feature)
    WHERE varies AND feature NOT IN (FROM first_14)
    ORDER BY feature = 'avg_bill' DESC,
             IF((SELECT varies FROM relevance WHERE feature = 'avg_bill'), rank_no, step) NULLS LAST
    LIMIT 1
)
SELECT id, feature, split_name, label, value AS feature_value
FROM ({unpivot_sql("feature_splits", FEATURES, "id, split_name, label,")})
WHERE feature IN (FROM first_14 UNION ALL FROM last_place)"""

TOP_FEATURES_PINNED = f"""{_mutual_info_cte(TRAIN)}
SELECT (row_number() OVER (ORDER BY pinned, rank_no))::INT AS slot, feature, mutual_info, pinned
FROM (SELECT *, feature = 'avg_bill' AS pinned FROM relevance WHERE varies ORDER BY pinned DESC, rank_no LIMIT 20)"""

BUILD_RELEVANCE_DATASET = f"""
SELECT id, feature, slot, split_name, label, value AS feature_value
FROM ({unpivot_sql("feature_splits", FEATURES, "id, split_name, label,")}) JOIN ({TOP_FEATURES_PINNED}) USING (feature)"""

SELECTION_REPORT = f"""{_mrmr_cte(f"({ENCODE_ACCOUNTS})")}
SELECT feature, (row_number() OVER (ORDER BY relevance.rank_no))::INT AS rank_no,
       CASE WHEN feature LIKE '%delay' THEN 'Payment_Delays'
            WHEN feature LIKE '%paid_duly' THEN 'On_Time_Payments'
            WHEN feature LIKE '%no_consumption' THEN 'No_Consumption'
            WHEN feature LIKE 'sex%' THEN 'Gender'
            WHEN feature LIKE 'education%' THEN 'Education'
            WHEN feature LIKE 'marriage%' THEN 'Marital_Status'
            WHEN feature LIKE 'bill%' THEN 'Bill_Amounts'
            WHEN feature LIKE 'pay_amt%' THEN 'Payment_Amounts'
            WHEN feature = 'avg_bill' THEN 'Derived_Features'
            ELSE 'Demographics_Basic' END AS feature_group,
       IF(feature IN {NUMERIC_COLUMNS}, 'Numerical', 'Discrete') AS feature_type, mutual_info
FROM relevance WHERE feature IN (SELECT feature FROM steps)"""

SELECTION_GROUP_COUNTS = f"""
SELECT feature_group, count(*)::INT AS n_selected, 100 * (1 - sum(count(*)) OVER () / 42) AS reduction_percent
FROM ({SELECTION_REPORT}) GROUP BY feature_group"""
