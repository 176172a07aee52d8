-- uses: current_results
SELECT CAST(row_number() OVER (ORDER BY reports DESC, esp ASC) AS INTEGER) AS rank, esp, reports
FROM (
  SELECT esp, count(DISTINCT report_id) AS reports
  FROM current_results WHERE is_object AND esp IS NOT NULL GROUP BY esp
) a
ORDER BY reports DESC, esp ASC LIMIT 20
