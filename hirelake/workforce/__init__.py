"""Workforce analytics: headcount, payroll, cohorts, org hierarchy and headcount plan allocation."""
