SELECT * EXCLUDE (last_update) FROM revenue_results
