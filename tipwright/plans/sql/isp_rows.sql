-- uses: enriched
SELECT * FROM enriched
WHERE contains(hosting_company, 'PTCL') OR contains(hosting_company, 'Pakistan Telecommunication')
