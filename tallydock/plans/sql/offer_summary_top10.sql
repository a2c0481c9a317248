-- uses: top_offers
FROM offer_summary WHERE offer_id IN (SELECT offer_id FROM top_offers WHERE offer_rank <= 10)
