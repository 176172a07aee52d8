-- uses: classify_numbers
SELECT split_part(split_part(source_key, '/', 2), '.', 1) AS report_id, mobile_phone,
  any_value(mobile_clean) AS mobile_clean, any_value(prefix) AS prefix, count(*) AS results
FROM classify_numbers
WHERE mobile_phone IS NOT NULL AND operator IS NULL
GROUP BY 1, 2
