SELECT *, (risk * 0.01)::DECIMAL(12,2) AS risk_percent FROM result_rows
