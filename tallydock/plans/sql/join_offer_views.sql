-- uses: view_windows
SELECT * EXCLUDE (offer_type) FROM view_windows WHERE offer_type = 'informational'
