SELECT file_id, source_key AS file_key, CAST(i AS INTEGER) AS row_no,
  list_transform(string_split(recs[1], ','), lambda h: trim(h)) AS header,
  list_transform(
    regexp_extract_all(',' || recs[i + 1], ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda v: nullif(CASE WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END, '')
  ) AS vals
FROM (
  SELECT *, unnest(range(1, len(recs))) AS i FROM (
    SELECT file_id, source_key,
      regexp_extract_all(csv_text, '((?:"[^"]*(?:""[^"]*)*"|[^"\r\n])+)', 1) AS recs
    FROM (
      SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY written_at DESC, file_id DESC) AS rn
      FROM legacy_enriched
    ) f WHERE rn = 1
  ) r
) x
