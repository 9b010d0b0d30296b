"""Data preparation operators that work on any DataFrame.

Missing values are represented as null, and every operator treats NaN as null. Results are exact
and independent of partitioning unless the caller requests an approximation.
"""
