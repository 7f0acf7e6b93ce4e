-- uses: steps
-- The scores under each task's own metrics in order, followed by MASE with epsilon 0.
WITH wanted AS (
    SELECT task_id, upper(unnest(metrics).name) AS name, generate_subscripts(metrics, 1) AS place,
        coalesce(nullif(unnest(metrics).epsilon, 'nan'::DOUBLE), 0) AS eps
    FROM (SELECT *, [eval_metric] || extra_metrics || [{name: 'MASE', epsilon: 0}] AS metrics FROM eval_tasks)
), terms AS (
    SELECT *,
        CASE
            WHEN name IN ('MAE', 'WAPE') THEN abs(e)
            WHEN name IN ('MSE', 'RMSE') THEN e * e
            WHEN name IN ('MQL', 'WQL') THEN loss
            WHEN name = 'MAPE' THEN abs(e) / abs(y)
            WHEN name = 'SMAPE' THEN 2 * abs(e) / (abs(y) + abs(f))
            WHEN name = 'MASE' THEN abs(e) / if(a < eps, eps, a)
            WHEN name = 'RMSSE' THEN e * e / if(s < eps, eps, s)
            WHEN name = 'SQL' THEN loss / if(a < eps, eps, a)
            WHEN name = 'RMSLE' AND y >= -1 AND f >= -1
                THEN pow(if(y = -1, '-inf'::DOUBLE, ln(1 + y)) - if(f = -1, '-inf'::DOUBLE, ln(1 + f)), 2)
        END AS term
    FROM steps JOIN wanted USING (task_id)
), pooled AS (
    SELECT submitted, task_id, model_name, place, name, eps, window_idx, target_name,
        avg(term) FILTER (if(name IN ('MAPE', 'SMAPE', 'MASE', 'RMSSE', 'SQL'), isfinite(term), NOT isnan(term))) AS m,
        avg(abs(y)) FILTER (NOT isnan(y)) AS size
    FROM terms GROUP BY ALL
), by_window AS (
    SELECT submitted, task_id, model_name, place, window_idx,
        avg(coalesce(
            CASE WHEN name LIKE 'RMS%' THEN sqrt(m) WHEN name LIKE 'W%' THEN m / greatest(size, eps) ELSE m END,
            'nan')) AS score
    FROM pooled GROUP BY ALL
)
SELECT submitted, task_id, model_name, list(nullif(score, 'nan'::DOUBLE) ORDER BY place) AS scores
FROM (SELECT submitted, task_id, model_name, place, avg(score) AS score FROM by_window GROUP BY ALL)
GROUP BY ALL
