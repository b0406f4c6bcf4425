SELECT * EXCLUDE (kind, run_at, page_no, place) FROM json_records WHERE kind = 'line'
