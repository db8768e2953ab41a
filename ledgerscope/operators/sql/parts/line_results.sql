SELECT * EXCLUDE (logical_name) FROM result_rows WHERE logical_name = 'gl_journal_lines'
