-- uses: standings
SELECT model_name, win_rate, skill_score, median(training_time_s) AS median_training_time_s,
    median(inference_time_s) AS median_inference_time_s,
    median(training_time_s + inference_time_s) AS median_e2e_time_s,
    avg(trained_on_this_dataset::INT) AS training_corpus_overlap, count(*) - count(test_error) AS num_failures
FROM standings JOIN result_grid USING (model_name) GROUP BY ALL
