"""Models that impute missing catalogue values and generate recommendations.

Each predictive model is trained only on titles that started before ``holdout_year``. Later titles
form the test set, and each model's module has a function to evaluate it against a naive baseline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_YEAR = 2015


def time_split(has_label: Column, unlabelled_split: str, holdout_year: int) -> Column:
    """Return ``train`` or ``test`` by start year, or ``unlabelled_split`` for unlabelled titles."""
    split_by_year = F.when(F.col("startYear") >= holdout_year, "test").otherwise(
        "train"
    )
    return F.when(has_label, split_by_year).otherwise(unlabelled_split)
