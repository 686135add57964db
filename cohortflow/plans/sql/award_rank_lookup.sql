SELECT DISTINCT e.field_values[1] AS award_type,
       CAST(CASE WHEN trim(e.field_values[8]) = '' THEN '0' ELSE trim(e.field_values[8]) END AS INTEGER) AS award_rank
FROM code_tables e
WHERE upper(rtrim(e.table_name)) = 'AWARD-LVL' AND upper(rtrim(e.status)) = 'A'
  AND e.field_values[1] IS NOT NULL AND e.field_values[8] IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM programs p
      WHERE upper(rtrim(p.award_type)) = upper(rtrim(e.field_values[1]))
        AND trim(p.eff_term) <> '' AND trim(p.end_term) = '')
