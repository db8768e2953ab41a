SELECT * FROM result_rows WHERE effective_date BETWEEN '2022-04-01' AND '2022-05-31'
