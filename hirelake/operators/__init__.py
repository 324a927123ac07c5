"""General-purpose DataFrame operators that keep the work per task bounded regardless of key skew."""
