SELECT * FROM row_snapshots WHERE table_name IS NOT NULL AND create_time IS NOT NULL AND row_count >= 0
