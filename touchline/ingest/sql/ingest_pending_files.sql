SELECT path, match_id, file_type FROM expected_files WHERE old_size_bytes IS NULL
