SELECT file_path, line_no, outcome AS reason, column_name
FROM verdicts WHERE table_name = 'stg_events' AND outcome NOT IN ('loaded', 'blank')
