SELECT * REPLACE ({whole: rating} AS rating, {iso: submitted_date} AS submitted_date)
FROM bronze_performance_reviews
