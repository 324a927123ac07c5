SELECT application_id, s.source,
       CASE WHEN s.source <> 'LinkedIn Organic' OR {fold: b.source} = 'linkedin organic' THEN s.source
            WHEN {fold: s.source_subtype} = 'sponsored job' THEN 'LinkedIn Paid'
            WHEN {fold: s.source_subtype} = 'inmail outreach' THEN 'LinkedIn Recruiter'
            ELSE s.source END AS refined_source,
       refined_source <> s.source AS changed
FROM silver_applications s
JOIN bronze_applications b USING (application_id)
