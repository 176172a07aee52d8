-- uses: enriched
SELECT report_id, priority_level, mobile_clean AS mobile_phone, report_number, esp,
  mobile_clean, prefix, operator
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(prefix, '[0-9]{3}') THEN
      CASE WHEN CAST(prefix AS INTEGER) BETWEEN 300 AND 309 OR CAST(prefix AS INTEGER) BETWEEN 320 AND 329 THEN 'Mobilink'
           WHEN CAST(prefix AS INTEGER) BETWEEN 310 AND 319 THEN 'Zong'
           WHEN CAST(prefix AS INTEGER) BETWEEN 330 AND 337 THEN 'Ufone'
           WHEN CAST(prefix AS INTEGER) BETWEEN 340 AND 349 THEN 'Telenor' END
    END AS operator
  FROM (
    SELECT *, substr(mobile_clean, 3, 3) AS prefix FROM (
      SELECT report_id, priority_level, report_number, esp,
        regexp_replace(regexp_replace(replace(mobile_phone, '+', ''), '^00', ''), '^0', '92') AS mobile_clean
      FROM enriched WHERE mobile_phone IS NOT NULL
    ) a
  ) b
) c WHERE operator IS NOT NULL
