-- uses: announced_enriched
SELECT * FROM announced_enriched
