"""DuckDB SQL equivalents of the deterministic classifier queries."""

from arrears.plans.neighbors_sql import nearest
from arrears.plans.preparation_sql import STRATIFIED_FOLDS, TEST, TRAIN, unpivot_sql
from arrears.schema import FEATURES

PREDICTION_EXPR = "(score > 0.5)::INT AS prediction"


def bayes_model_sql(table: str) -> str:
    """Return SQL that fits Gaussian naive Bayes to a relation, yielding one row per label and feature."""
    return f"""
WITH cells AS ({unpivot_sql(table, FEATURES, "label,")})
SELECT label, feature, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS class_prior,
       avg(value) AS mean,
       var_pop(value) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(value) AS v FROM cells GROUP BY feature)) AS variance
FROM cells GROUP BY label, feature"""


def bayes_scores_sql(features_sql: str, model_sql: str, keys: str) -> str:
    """Return SQL that computes a score and prediction per key from long-format (keys, feature, value) rows.

    ``model_sql`` provides the model parameters in the format produced by ``bayes_model_sql``.
    """
    return f"""
SELECT {keys}, round(1 / (1 + exp(least(sum(IF(class = 0, log_likelihood, -log_likelihood)), 700))), 9) AS score,
       {PREDICTION_EXPR}
FROM (
    SELECT {keys}, class,
           ln(any_value(class_prior)) - sum(ln(variance) + (value - mean) ** 2 / variance) / 2 AS log_likelihood
    FROM ({features_sql}) JOIN (SELECT * RENAME (label AS class) FROM ({model_sql})) USING (feature) GROUP BY ALL
) GROUP BY {keys}"""


BAYES_CLASSIFIER = bayes_scores_sql(
    unpivot_sql(TEST, FEATURES, "id, label,"), bayes_model_sql(TRAIN), "id, label"
)

KNN_CLASSIFIER = f"""
SELECT id, label, avg(neighbor_label) AS score, {PREDICTION_EXPR}
FROM ({nearest(TEST, TRAIN, ("id", "label"), 10)}) GROUP BY id, label"""

KNN_GRID_SEARCH = f"""
WITH folded AS (SELECT * FROM {TRAIN} JOIN ({STRATIFIED_FOLDS}) USING (id, label)),
votes AS (
    SELECT k, fold_10, id, label, (avg(neighbor_label) > 0.5)::INT AS prediction
    FROM ({nearest("folded", "folded", ("id", "label", "fold_10"), 38, "q.fold_10 != p.fold_10")})
    JOIN range(2, 40, 2) ks(k) ON rank_no <= k GROUP BY ALL
), folds AS (
    SELECT k, coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1
    FROM votes GROUP BY k, fold_10
)
SELECT k::INT AS k, mean_f1, row_number() OVER (ORDER BY round(mean_f1, 12) DESC, k) = 1 AS is_best
FROM (SELECT k, sum(f1) / 10 AS mean_f1 FROM folds GROUP BY k)"""
