SELECT dataset_id, arg_max(status, log_id) AS status, arg_max(download_url, log_id) AS download_url,
    arg_max(url_type, log_id) AS url_type, arg_max(local_path, log_id) AS local_path,
    arg_max(file_size_bytes, log_id) AS file_size_bytes, arg_max(error_message, log_id) AS error_message,
    arg_max(logged_at, log_id) AS logged_at
FROM download_log GROUP BY ALL
