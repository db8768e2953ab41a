SELECT * FROM result_rows WHERE risk >= 3000
