SELECT file_id, file_name, strlen(content) AS bytes,
       min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM source_files
QUALIFY file_id > first_file_id
