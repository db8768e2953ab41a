-- The chart of accounts of each analysis.
SELECT analysis_id, account_id, account_name AS chart_name, parent_account_id, category,
       coalesce(verified AND category IS NOT NULL, false) AS verified
FROM analyses JOIN account_chart USING (engagement_id)
