-- uses: enriched
SELECT * FROM enriched
