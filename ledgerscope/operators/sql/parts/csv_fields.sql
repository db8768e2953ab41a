CASE WHEN regexp_full_match({{}}, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*))*')
     THEN [CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
           FOR f IN regexp_extract_all({{}} || ',', '("([^"]|"")*"|[^",\r\n]*),')] END
