-- uses: usable
SELECT task_id, model_name, window_idx, target_name, count(*) AS n_series,
    median(mase) FILTER (isfinite(mase)) AS median_mase,
    sum(rmsse * volume) FILTER (isfinite(rmsse)) / nullif(sum(volume) FILTER (isfinite(rmsse)), 0) AS weighted_rmsse
FROM (
    SELECT *, [actual[k] - forecast[k] FOR k IN range(1, horizon + 1) IF isfinite(actual[k])] AS errors,
        list_avg([abs(e) FOR e IN errors]) / a AS mase, pow(list_avg([e * e FOR e IN errors]) / s, 0.5) AS rmsse,
        coalesce(list_sum([abs(v) FOR v IN past[greatest(len(past) - horizon, 0) + 1:] IF isfinite(v)]), 0) AS volume
    FROM usable)
GROUP BY ALL
