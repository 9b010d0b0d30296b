"""Invariants of a valid train/validate/test split, regardless of how rows are assigned."""

import numpy as np
import pandas as pd

SPLIT_RATIOS = {"train": 0.56, "validate": 0.24, "test": 0.20}


def assert_split_sizes(pdf: pd.DataFrame) -> None:
    """Assert that 80% of rows are non-test and 70% of those are train, both rounded down."""
    n_non_test = len(pdf) * 8 // 10
    sizes = [(pdf.split == name).sum() for name in SPLIT_RATIOS]
    assert sizes == [
        n_non_test * 7 // 10,
        n_non_test - n_non_test * 7 // 10,
        len(pdf) - n_non_test,
    ]


def assert_stratified(pdf: pd.DataFrame, label_col: str) -> None:
    """Assert proportional class counts, up to rounding, in test and in train among non-test rows."""
    assert_split_sizes(pdf)
    for split, population in (("test", pdf), ("train", pdf[pdf.split != "test"])):
        for _, stratum in population.groupby(label_col, dropna=False):
            expected_count = (
                len(stratum) * (population.split == split).sum() / len(population)
            )
            assert abs((stratum.split == split).sum() - expected_count) < 1


def assert_split_independent(pdf: pd.DataFrame, groups: pd.Series) -> None:
    """Assert that each group's split ratios match the overall ratios within sampling error."""
    for _, group in pdf.groupby(groups):
        for name, ratio in SPLIT_RATIOS.items():
            assert abs((group.split == name).mean() - ratio) < 2 / np.sqrt(len(group))


def assert_scaled_by_train(raw: pd.Series, scaled: pd.Series, split: pd.Series) -> None:
    """Assert that min-max scaling was fitted on the training rows only."""
    train = raw[split == "train"]
    expected = (raw - train.min()) / (train.max() - train.min() or 1)
    np.testing.assert_allclose(
        scaled.astype(float), expected, atol=1e-12, err_msg=raw.name
    )
