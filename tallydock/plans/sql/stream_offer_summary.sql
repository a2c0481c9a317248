-- uses: offer_summary
SELECT * EXCLUDE (difficulty, reward, duration) FROM offer_summary
