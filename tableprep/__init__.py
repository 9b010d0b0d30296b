"""Turn raw tables into model-ready data with Spark.

``functions`` contains column expressions, ``operators`` table-agnostic transformations,
``sources`` readers and writers, ``plans`` end-to-end batch jobs and ``streaming`` their
incremental counterparts.
"""

__version__ = "0.1.0"
