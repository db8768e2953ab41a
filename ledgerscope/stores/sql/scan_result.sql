{{latest_rows:gl_journal_tx}}
