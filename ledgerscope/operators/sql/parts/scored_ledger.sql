WITH accepted AS ({{accepted_lines}})
{{scored_lines:accepted}}
