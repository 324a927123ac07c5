"""Headcount forecasts from recent hiring and attrition, and their comparison with the finance plan.

The large tables are aggregated to a few counts and the projection is closed-form arithmetic in the same Spark plan.
Values are kept as exact fractions until output, where they are rounded half to even (banker's rounding).
"""
