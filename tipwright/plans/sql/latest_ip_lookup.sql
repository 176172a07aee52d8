-- uses: latest_lookups
SELECT * FROM latest_lookups
