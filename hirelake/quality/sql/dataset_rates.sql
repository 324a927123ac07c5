WITH counts (metric, numerator, denominator) AS (
    SELECT 'referral_applications', count(*) FILTER (regexp_matches(source, 'Referral|referral|EE Ref')), count(*)
    FROM bronze_applications
    UNION ALL SELECT 'referral_hires', count(*) FILTER (regexp_matches(source, 'Referral|referral')), count(*)
    FROM bronze_applications WHERE {yes: hired}
    UNION ALL SELECT 'offer_acceptance', count(*) FILTER ({fold: offer_status} = 'accepted'), count(*)
    FROM bronze_offers
    UNION ALL SELECT 'ats_link', count(ats_candidate_id), count(*)
    FROM bronze_employees
    UNION ALL SELECT 'missing_rejection_reason', count(*) - count(rejection_reason), count(*)
    FROM bronze_stage_events WHERE {fold: event_type} = 'rejected'
    UNION ALL SELECT 'non_canonical_source', count(*) - count(source_name), count(*)
    FROM bronze_applications LEFT JOIN dim_source ON source = source_name
    UNION ALL SELECT 'canonical_source_any_case', count(source_name), count(*)
    FROM bronze_applications LEFT JOIN dim_source ON {fold: source} = {fold: source_name}
)
SELECT *, numerator / nullif(denominator, 0) AS rate FROM counts
