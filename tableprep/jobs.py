"""Registry of the jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tableprep.plans import (
    acquisition,
    charting,
    classification_prep,
    cleaning,
    customers,
    evaluation,
    features,
    model_selection,
    modelling,
    profiling,
    property_prep,
    regression_prep,
)
from tableprep.streaming import customer_files, monitoring, transactions

JOB_MODULES = [
    acquisition,
    property_prep,
    regression_prep,
    customers,
    classification_prep,
    profiling,
    cleaning,
    features,
    modelling,
    model_selection,
    evaluation,
    charting,
    transactions,
    customer_files,
    monitoring,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
