"""DuckDB reference SQL for the evaluation queries."""

from arrears.plans.exploration_sql import axes, density_curves
from arrears.plans.preparation_sql import CLEAN_ACCOUNTS

EVENTS = "(SELECT DISTINCT * REPLACE (IF(isnan(score), NULL, score) AS score) FROM model_scores)"
CELL_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0) AS recall"

_KNOWN = f"(SELECT * FROM {EVENTS} WHERE label IN (0, 1) AND prediction IN (0, 1))"
_METRICS = f"""count(*) AS n, {CELL_COUNTS}, (tp + tn) / n AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", {RECALL},
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    avg(label) AS actual_default_rate, avg(prediction) AS predicted_default_rate"""

ATTACH_OUTCOMES = f"""
SELECT score_id, run_id, id, prediction, score,
       IF(default_payment_next_month IN (0, 1), default_payment_next_month, NULL) AS outcome
FROM {EVENTS} JOIN card_accounts USING (id)"""

BINARY_METRICS = f"SELECT run_id, {_METRICS} FROM {_KNOWN} GROUP BY run_id"

CONFUSION_MATRIX = f"""
SELECT run_id, label, prediction, cell AS n, 100 * cell / total AS percent
FROM (
    SELECT run_id, n AS total, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
           unnest([tn, fp, fn, tp]) AS cell
    FROM ({BINARY_METRICS})
)"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, class::VARCHAR AS entry, {_METRICS}, tp + fn AS support
    FROM (
        SELECT run_id, class, (label = class)::INT AS label, (prediction = class)::INT AS prediction
        FROM (SELECT *, unnest([0, 1]) AS class FROM {_KNOWN})
    ) GROUP BY run_id, class
)
SELECT run_id, entry, "precision", recall, f1, support FROM classes
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, n FROM classes WHERE entry = '1'
UNION ALL SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), n FROM classes GROUP BY run_id, n
UNION ALL SELECT run_id, 'weighted avg', sum("precision" * support) / n, sum(recall * support) / n,
                 sum(f1 * support) / n, n FROM classes GROUP BY run_id, n"""

METRICS_BY_SEGMENT = f"""
SELECT run_id, feature, level, n, actual_default_rate, predicted_default_rate, "precision", recall
FROM (
    SELECT run_id, feature, level, {_METRICS}
    FROM {_KNOWN} JOIN (
        SELECT id::BIGINT AS id, unnest(['sex', 'education', 'marriage']) AS feature,
               unnest([sex, education, marriage]) AS level
        FROM ({CLEAN_ACCOUNTS})
    ) USING (id) GROUP BY run_id, feature, level
)"""

_THRESHOLDS = f"""
SELECT *, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
       (sum(pos) OVER (PARTITION BY run_id))::BIGINT AS positives,
       (sum(neg) OVER (PARTITION BY run_id))::BIGINT AS negatives,
       row_number() OVER down > 1 AND pos = lead(pos) OVER down AND neg = lead(neg) OVER down AS redundant
FROM (
    SELECT run_id, score AS threshold, sum(label) AS pos, sum(1 - label) AS neg
    FROM {EVENTS} WHERE label IN (0, 1) AND isfinite(score) GROUP BY ALL
) WINDOW down AS (PARTITION BY run_id ORDER BY threshold DESC)"""

ROC_CURVE = f"""
WITH points AS ({_THRESHOLDS})
SELECT run_id, tp, fp, threshold, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (
    SELECT run_id, tp, fp, threshold, positives, negatives FROM points WHERE redundant IS NOT TRUE
    UNION ALL SELECT DISTINCT run_id, 0, 0, 'inf'::DOUBLE, positives, negatives FROM points
)"""

ROC_AUC = f"""
SELECT run_id, positives, negatives, sum(pos * (negatives - fp + neg / 2)) / nullif(positives * negatives, 0) AS roc_auc
FROM ({_THRESHOLDS}) GROUP BY run_id, positives, negatives"""

PRECISION_RECALL_CURVE = f"""
WITH points AS ({_THRESHOLDS})
SELECT run_id, tp + fp AS flagged, threshold, tp / (tp + fp) AS "precision",
       IF(positives = 0, 1, tp / positives) AS recall
FROM points
UNION ALL SELECT DISTINCT run_id, 0, NULL, 1, 0 FROM points"""

AVERAGE_PRECISION = f"""
SELECT run_id, count(*) AS n_thresholds,
       coalesce(sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0), 0) AS average_precision,
       (1 + sum(tp / (tp + fp))) / (1 + count(*)) AS mean_precision
FROM ({_THRESHOLDS}) GROUP BY run_id"""

_CHART = f"""
WITH charted AS (SELECT run_id, score AS value FROM {EVENTS} WHERE isfinite(score)), axes AS ({axes("run_id", "20")})"""

SCORE_HISTOGRAM = f"""{_CHART}
SELECT run_id, bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / b AS bin_left,
       lo + bin_no * (hi - lo) / b AS bin_right, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, b + 1)) AS bin_no FROM axes)
LEFT JOIN (
    SELECT run_id, least(1 + floor((value - lo) * b / (hi - lo)), b) AS bin_no, count(*) AS n
    FROM charted JOIN axes USING (run_id) GROUP BY ALL
) USING (run_id, bin_no)"""

SCORE_DENSITY = f"{_CHART} {density_curves('run_id', 'run_id')}"

COMPARE_VARIANTS = f"""
SELECT model_runs.*, coalesce(positives + negatives, 0) AS n, roc_auc,
       IF(roc_auc IS NULL, NULL, row_number() OVER (PARTITION BY model_kind ORDER BY roc_auc DESC, run_id))::INT
           AS rank_no
FROM model_runs LEFT JOIN ({ROC_AUC}) USING (run_id)"""

EVALUATE_RUNS = f"""
SELECT model_runs.*, coalesce(n, 0) AS n, accuracy, "precision", recall, f1, actual_default_rate,
       predicted_default_rate, roc_auc, average_precision
FROM model_runs
LEFT JOIN ({BINARY_METRICS}) USING (run_id)
LEFT JOIN ({ROC_AUC}) USING (run_id)
LEFT JOIN ({AVERAGE_PRECISION}) USING (run_id)"""
