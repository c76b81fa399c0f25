"""Analyses that take and return DataFrames.

Unless documented otherwise, ``reviews`` has the five columns of ``schemas.REVIEW_SCHEMA``, no nulls
and finite scores (see ``cleaning.usable_reviews``), and duplicate rows are counted separately.
"""
