"""Merchant analytics for a food-delivery marketplace, expressed as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame that computes its result for all
stores and partners at once. ``marketlens.jobs`` binds the operators to the tables stored in a
folder, and ``marketlens.plans`` composes them into the chain, store, advertising, cohort and
search-demand reports.
"""

__all__ = ["jobs"]
