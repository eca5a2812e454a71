"""DuckDB SQL that computes the final results of the streaming jobs over all available input."""

from arrears.plans.evaluation_sql import CELL_COUNTS, EVENTS, RECALL
from arrears.plans.preparation_sql import TRAIN
from arrears.plans.training_sql import bayes_model_sql
from arrears.plans.uploads_sql import PARSED_LINES, SCORE_UPLOADS_BOOSTING

STREAM_SCORE_UPLOADS = f"""
SELECT upload_id, line_no, uploaded_at, id, score, prediction
FROM ({SCORE_UPLOADS_BOOSTING})
JOIN (SELECT DISTINCT upload_id, line_no, uploaded_at FROM upload_lines) USING (upload_id, line_no)"""

STREAM_UPLOAD_AUDIT = f"""
SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS upload_day, status, count(*) AS n
FROM ({PARSED_LINES}) GROUP BY ALL"""

STREAM_LATEST_SCORES = f"""
SELECT run_id, id, score_id, scored_at, prediction, score
FROM {EVENTS} WHERE id IS NOT NULL AND prediction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY scored_at DESC, score_id DESC) = 1"""

STREAM_DAILY_METRICS = f"""
SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day, count(*) AS n, {CELL_COUNTS},
       avg(prediction) AS predicted_default_rate, {RECALL}
FROM {EVENTS} WHERE prediction IN (0, 1) GROUP BY 1, 2"""

STREAM_BAYES_FIT = bayes_model_sql(TRAIN)
