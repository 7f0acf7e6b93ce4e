-- uses: latest_summaries
SELECT model_name, count(*) AS n_setups, avg(shared) AS mean_rank
FROM (
    SELECT model_name, avg(place) OVER (PARTITION BY setup_id, test_error) AS shared
    FROM (
        SELECT *, row_number() OVER (PARTITION BY setup_id ORDER BY test_error) AS place
        FROM latest_summaries WHERE test_error IS NOT NULL))
GROUP BY ALL
