"""The silver layer: typed, standardized tables with data-quality flags.

Cleaning never drops or adds rows. Each function takes a bronze DataFrame, whose null tokens have already been
converted to nulls, and passes through the columns that it does not clean.
"""
