WITH {{judged_attempts}}
SELECT run_id, page, per_page, n_records FROM landed WHERE attempt = 1
