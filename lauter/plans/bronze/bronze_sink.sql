SELECT feed_id, file_name, content FROM bronze_files
