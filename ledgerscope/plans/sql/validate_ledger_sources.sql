{{source_checks:journal_lines}}
