"""Statistical models trained with MLlib on rows pre-aggregated into weighted feature combinations."""
