WITH stripped AS (
    SELECT *, regexp_replace(upper(offer_amount), '[ ,€£$]|EUR|GBP|USD|PLN', '', 'g') AS bare FROM bronze_offers
), amounts AS (
    SELECT *, try_cast(CASE
        WHEN regexp_full_match(bare, '\d+(\.\d+)?K') THEN round(try_cast(bare[:-2] AS DECIMAL(30, 18)) * 1000, 2)
        WHEN offer_amount NOT LIKE '%,%' AND regexp_full_match(bare, '\d*\.\d\d\d')
            THEN try_cast(replace(bare, '.', '') AS DECIMAL(12, 2))
        WHEN regexp_full_match(bare, '\d+(\.\d+)?') THEN try_cast(bare AS DECIMAL(12, 2))
    END AS DECIMAL(12, 2)) AS amount
    FROM stripped
)
SELECT offer_id, application_id, {mixed: offer_date} AS offer_date, amount AS offer_amount, offer_currency,
       {yes: equity_offered} AS equity_offered, {fold: offer_status} AS offer_status, decline_reason,
       {mixed: accepted_date} AS accepted_date,
       if(bare IS NOT NULL AND amount IS NULL, 'AMOUNT_PARSE_ERROR', '') AS dq_amount_flag
FROM amounts
