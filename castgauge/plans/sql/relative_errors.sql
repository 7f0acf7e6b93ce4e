-- uses: ranked
SELECT setup_id, model_name, test_error / baseline AS relative_error,
    if(test_error IS NULL, NULL, least(greatest(relative_error, 0.01), 100)) AS clipped_error
FROM ranked
