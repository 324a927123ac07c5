SELECT source_name, source_category, total_applications, total_hires, conversion_rate_pct FROM source_effectiveness
