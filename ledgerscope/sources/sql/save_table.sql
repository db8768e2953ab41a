SELECT * FROM revenue_results
