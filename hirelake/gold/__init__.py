"""Gold layer: a star schema with five dimension tables and four fact tables.

The job and source attributes that reports group by are denormalized into the fact tables, so reports need no joins.
"""
