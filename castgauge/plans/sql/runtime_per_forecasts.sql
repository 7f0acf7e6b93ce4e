-- uses: latest_summaries
SELECT model_name, count(*) AS n_setups, median(training_time_s / n * 100) AS median_training_time_s_per100,
    median(inference_time_s / n * 100) AS median_inference_time_s_per100,
    median((training_time_s + inference_time_s) / n * 100) AS median_e2e_time_s_per100
FROM latest_summaries
JOIN (
    SELECT setup_id, min(num_forecasts) AS n FROM latest_summaries
    GROUP BY ALL HAVING count(DISTINCT num_forecasts) = 1 AND n > 0) USING (setup_id)
GROUP BY ALL
