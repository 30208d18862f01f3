SELECT file_path, file_stem, table_name FROM (${replication.files})
