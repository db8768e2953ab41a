WITH requests AS (
  SELECT *, CASE WHEN export_query IS NULL THEN '{}'
                 WHEN json_valid(export_query) THEN export_query END AS doc
  FROM ({{requests}})
), members AS (
  SELECT request_id, field, json_extract(doc, '$."' || field || '"') AS member
  FROM (SELECT request_id, doc, unnest(json_keys(doc)) AS field FROM requests)
), operands AS (
  SELECT request_id, field, operator,
         if(operator = '=', member, json_extract(member, '$."' || operator || '"')) AS operand
  FROM (SELECT *, unnest(if(len(json_keys(member)) > 0, json_keys(member), ['='])) AS operator
        FROM members)
), conditions AS (
  SELECT *, operand ->> '$' AS text,
         operator IN ('=', '$gte', '$lt') AND CASE
           WHEN field IN ('rowid', 'txid', 'risk') THEN json_type(operand) IN ('BIGINT', 'UBIGINT')
           WHEN field = 'company_code' THEN json_type(operand) = 'VARCHAR'
           WHEN field = 'effective_date' THEN length(text) = 10 AND {{strict_date:text}} IS NOT NULL
         END AS valid
  FROM operands
), candidates AS (
  SELECT request_id, export_fields, r.*
  FROM requests q JOIN result_rows r USING (analysis_result_id)
  WHERE logical_name = export_table AND json_type(doc) = 'OBJECT'
    AND request_id NOT IN (SELECT request_id FROM conditions WHERE valid IS NOT TRUE)
), compared AS (
  SELECT request_id, rowid, operator,
         CASE field WHEN 'rowid' THEN rowid - try_cast(text AS HUGEINT)
                    WHEN 'txid' THEN txid - try_cast(text AS HUGEINT)
                    WHEN 'risk' THEN risk - try_cast(text AS HUGEINT)
                    WHEN 'effective_date' THEN effective_date - try_cast(text AS DATE)
                    ELSE (company_code > text)::INT - (company_code < text)::INT END AS difference
  FROM candidates JOIN conditions USING (request_id)
), failed AS (
  SELECT * FROM compared
  WHERE CASE operator WHEN '=' THEN difference = 0 WHEN '$gte' THEN difference >= 0
                      ELSE difference < 0 END IS NOT TRUE
)
SELECT request_id, rowid, txid,
  if(export_fields IS NULL OR 'risk' IN export_fields, risk, NULL) AS risk,
  if(export_fields IS NULL OR 'effective_date' IN export_fields, effective_date, NULL)
    AS effective_date,
  if(export_fields IS NULL OR 'company_code' IN export_fields, company_code, NULL) AS company_code
FROM candidates ANTI JOIN failed USING (request_id, rowid)
