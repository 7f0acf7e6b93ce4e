-- uses: latest_summaries
SELECT s.*, b.test_error AS baseline
FROM latest_summaries s JOIN latest_summaries b USING (setup_id)
WHERE b.model_name = 'seasonal_naive' AND isfinite(b.test_error) AND b.test_error > 0
