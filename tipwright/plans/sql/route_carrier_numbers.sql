-- uses: carrier_routes
SELECT * FROM carrier_routes
