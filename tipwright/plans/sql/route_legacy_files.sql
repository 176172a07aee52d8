-- uses: legacy_enriched_rows
SELECT lower(operator) AS route, report_id, priority_level, report_number, esp, mobile_phone, mobile_clean,
  prefix, operator, NULL AS ip_address, NULL AS timestamp_pkt, NULL AS hosting_company
FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, mobile_phone
    ORDER BY priority_level ASC NULLS LAST, report_number ASC NULLS LAST, esp ASC NULLS LAST) AS rn
  FROM (
    SELECT report_id, priority_level, mobile_clean AS mobile_phone, report_number, esp, mobile_clean, prefix,
      CASE WHEN regexp_full_match(prefix, '[0-9]{3}') THEN
        CASE WHEN CAST(prefix AS INTEGER) BETWEEN 300 AND 309 OR CAST(prefix AS INTEGER) BETWEEN 320 AND 329 THEN 'Mobilink'
             WHEN CAST(prefix AS INTEGER) BETWEEN 310 AND 319 THEN 'Zong'
             WHEN CAST(prefix AS INTEGER) BETWEEN 330 AND 337 THEN 'Ufone'
             WHEN CAST(prefix AS INTEGER) BETWEEN 340 AND 349 THEN 'Telenor' END
      END AS operator
    FROM (
      SELECT *, substr(mobile_clean, 3, 3) AS prefix FROM (
        SELECT *, regexp_replace(regexp_replace(replace(mobile_phone, '+', ''), '^00', ''), '^0', '92') AS mobile_clean
        FROM legacy_enriched_rows WHERE mobile_phone IS NOT NULL
      ) a
    ) b
  ) c WHERE operator IS NOT NULL
) m WHERE rn = 1
UNION ALL
SELECT 'ptcl', report_id, priority_level, report_number, esp, NULL, NULL, NULL, NULL, ip_address, timestamp_pkt,
  hosting_company
FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, ip_address, timestamp_pkt
    ORDER BY priority_level ASC NULLS LAST, report_number ASC NULLS LAST, esp ASC NULLS LAST,
             hosting_company ASC NULLS LAST) AS rn
  FROM legacy_enriched_rows
  WHERE contains(hosting_company, 'PTCL') OR contains(hosting_company, 'Pakistan Telecommunication')
) i WHERE rn = 1
