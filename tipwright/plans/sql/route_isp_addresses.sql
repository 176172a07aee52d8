-- uses: isp_routes
SELECT * FROM isp_routes
