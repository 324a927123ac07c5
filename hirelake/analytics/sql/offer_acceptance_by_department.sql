WITH sums AS (
    SELECT department, count(*) AS total_offers, count(*) FILTER (is_accepted) AS offers_accepted,
           count(*) FILTER (offer_status = 'declined') AS declines,
           count(*) FILTER (offer_status = 'expired') AS expired,
           (100 * sum(offer_amount) FILTER (is_accepted))::HUGEINT AS won_cents,
           count(offer_amount) FILTER (is_accepted) AS won,
           (100 * sum(offer_amount) FILTER (offer_status = 'declined'))::HUGEINT AS lost_cents,
           count(offer_amount) FILTER (offer_status = 'declined') AS lost
    FROM fact_offers
    GROUP BY department
)
SELECT department, total_offers, offers_accepted,
       {half_up: 100 * offers_accepted; total_offers; 10} AS acceptance_rate_pct,
       {half_up: won_cents; 100 * won; 1}::BIGINT AS avg_accepted_amount,
       {half_up: lost_cents; 100 * lost; 1}::BIGINT AS avg_declined_amount,
       {half_up: won_cents * lost - lost_cents * won; 100 * won * lost; 1}::BIGINT AS accepted_vs_declined_gap,
       declines, expired
FROM sums
WHERE department IS NOT NULL AND total_offers >= 3
