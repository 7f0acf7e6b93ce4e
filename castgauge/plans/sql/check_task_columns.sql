SELECT DISTINCT task_id, role, column_name, if(column_type IS NULL, 'absent', 'wrong_kind') AS problem
FROM (
    SELECT task_id, role, unnest(names) AS column_name
    FROM (
        SELECT task_id, unnest(['target', 'known', 'past', 'static']) AS role,
            unnest([target, known_dynamic_columns, past_dynamic_columns, static_columns]) AS names
        FROM eval_tasks))
LEFT JOIN (DESCRIBE series) USING (column_name)
WHERE column_name IS NOT NULL AND (
    column_type IS NULL OR column_name IN ('dataset_id', 'series_id', 'timestamps')
    OR ends_with(column_type, '[]') = (role = 'static'))
