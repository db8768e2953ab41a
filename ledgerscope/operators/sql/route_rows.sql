SELECT * FROM ({{routed_lines}}) WHERE outcome = 'ROUTED'
