-- uses: result_event_records
SELECT * FROM result_event_records
