-- uses: offer_summary
SELECT row_number() OVER (ORDER BY coalesce(-completion_rate_pct, 1), offer_id) AS offer_rank,
       * EXCLUDE (difficulty, reward, duration, total_viewed)
FROM offer_summary
