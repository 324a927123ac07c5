"""Recruiting and workforce analytics on Apache Spark.

Raw applicant-tracking, HR and finance exports are ingested (bronze), cleaned and flagged (silver) and modelled as a
star schema (gold). Reports, forecasts, record linkage and data-quality checks are built on those layers.
"""

__version__ = "0.1.0"
