"""Data quality reports and optional, stricter cleaning rules that do not modify the silver layer."""
