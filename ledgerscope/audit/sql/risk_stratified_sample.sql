WITH banded AS (
  SELECT *, {{risk_band:risk}} AS band,
         CASE band WHEN 'HIGH' THEN 25 WHEN 'MEDIUM' THEN 10 ELSE 5 END AS quota
  FROM ({{latest_rows:gl_journal_tx}}) WHERE risk IS NOT NULL
)
SELECT analysis_id, rowid, txid, risk, band,
       (row_number() OVER (stratum ORDER BY sha256(analysis_result_id || ':' || rowid)))::INT
         AS draw_order,
       count(*) OVER stratum AS band_size, band_size / least(band_size, quota) AS sampling_weight
FROM banded
WINDOW stratum AS (PARTITION BY analysis_id, band)
QUALIFY draw_order <= quota
