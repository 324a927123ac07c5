SELECT offer_status, count(*) AS total_offers, {half_up: 100 * count(*); sum(count(*)) OVER (); 10} AS pct_of_offers,
       {half_up: sum(offer_amount) * 100; count(*) * 100; 1}::BIGINT AS avg_offer_amount,
       round(min(offer_amount))::BIGINT AS min_offer, round(max(offer_amount))::BIGINT AS max_offer
FROM silver_offers
WHERE offer_amount IS NOT NULL
GROUP BY offer_status
