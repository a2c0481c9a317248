-- uses: top_offers, offer_influence
SELECT t.*, influenced_transactions, transactions_per_view FROM top_offers t LEFT JOIN offer_influence USING (offer_id)
