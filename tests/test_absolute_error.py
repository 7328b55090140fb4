"""Tests for the absolute-error models against exhaustive searches on small datasets."""

import random
from itertools import combinations
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest

from pricing_lake.models.absolute_error.regression import fit_median_regression
from pricing_lake.models.absolute_error.segments import grow_segment_tree
from pricing_lake.queries import training
from pricing_lake.schemas import SIZE_COLUMNS
from tests.builders import NAN, make_df
from tests.comparison import assert_same_rows

SCHEMA = "a double, b double, price double"


def make_noisy_rows(count, seed):
    """Return raw rows with missing values, ties and outliers, plus the expected imputed rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        a, b = float(rng.randrange(5)), float(rng.randrange(60))
        price = 20 * a + b // 10 * 8 + rng.choice([0, 0, 0.125, 3, -7, 900])
        rows.append((rng.choice([a] * 8 + [None, NAN]), b, float(price)))
    mean = fmean(a for a, _, _ in rows if a is not None and a == a)
    imputed = [(mean if a is None or a != a else a, b, price) for a, b, price in rows]
    return [*rows, (1.0, 1.0, None), (99.0, 1.0, NAN)], imputed


def total_absolute_error(prices):
    median_price = median(prices)
    return sum(abs(price - median_price) for price in prices)


def build_reference_tree(rows, path="T", names="ab"):
    cents = [int(price * 100 + (0.5 if price > 0 else -0.5)) for *_, price in rows]
    splits = []
    for column, name in enumerate(names):
        for threshold in {row[column] for row in rows}:
            left = [c for c, row in zip(cents, rows) if row[column] <= threshold]
            right = [c for c, row in zip(cents, rows) if row[column] > threshold]
            if len(path) <= 3 and min(len(left), len(right)) >= 5:
                splits.append(
                    (
                        total_absolute_error(left) + total_absolute_error(right),
                        name,
                        threshold,
                        column,
                    )
                )
    node = (path, len(rows), float(median(cents)), int(total_absolute_error(cents)))
    if not splits or min(splits)[0] >= total_absolute_error(cents):
        return [(*node, None, None)]
    _, name, threshold, column = min(splits)
    return [
        (*node, name, threshold),
        *build_reference_tree(
            [row for row in rows if row[column] <= threshold], path + "L", names
        ),
        *build_reference_tree(
            [row for row in rows if row[column] > threshold], path + "R", names
        ),
    ]


@pytest.mark.parametrize(
    ("count", "thresholds_per_pass"), [(9, 32), (40, 32), (300, 6)]
)
def test_segment_tree_matches_exhaustive_search(spark, count, thresholds_per_pass):
    raw, imputed = make_noisy_rows(count, seed=count)
    df = make_df(spark, SCHEMA, *raw)
    tree = grow_segment_tree(df, ["b", "a"], thresholds_per_pass=thresholds_per_pass)
    assert_same_rows(tree, build_reference_tree(imputed))


def test_split_ties_break_by_feature_name_then_lowest_threshold(spark):
    rows = [(float(n // 6), float(n // 6), 10.0 * (n // 6)) for n in range(18)]
    tree = grow_segment_tree(make_df(spark, SCHEMA, *rows), ["b", "a"])
    assert tree.where("node_path = 'T'").first()[-2:] == ("a", 0.0)
    assert_same_rows(tree, build_reference_tree(rows))


def test_median_regression_minimizes_mae(spark):
    raw, imputed = make_noisy_rows(40, seed=3)
    x = np.array([(1, a, b) for a, b, _ in imputed])
    y = np.array([row[2] for row in imputed])
    # At least one optimal plane passes through three of the points.
    planes = (
        np.linalg.lstsq(x[[*indices]], y[[*indices]])[0]
        for indices in combinations(range(40), 3)
    )
    min_mae = min(np.abs(y - x @ plane).mean() for plane in planes)
    fit = fit_median_regression(make_df(spark, SCHEMA, *raw), ["a", "b"])
    assert fit.num_rows == 40
    assert fit.mae == pytest.approx(
        np.abs(y - x @ [fit.intercept, *fit.weights.values()]).mean()
    )
    assert fit.mae <= 1.002 * min_mae


def test_median_regression_handles_perfect_fit_and_degenerate_features(spark):
    data = [(float(n), 2.0 * n, 4.0, None, 3.0 * n + 1) for n in range(9)]
    df = make_df(
        spark,
        "a double, twice double, constant double, void double, price double",
        *data,
    )
    fit = fit_median_regression(df, df.columns[:-1])
    assert fit.mae == pytest.approx(0, abs=1e-9)
    assert fit.weights["void"] == 0


@pytest.fixture(scope="module")
def sizes_and_prices(data_dir):
    listings_pdf = pd.read_parquet(
        f"{data_dir}/listings.parquet", columns=[*SIZE_COLUMNS, "price"]
    )
    priced_pdf = listings_pdf.dropna(subset="price")
    return priced_pdf.fillna(priced_pdf.mean()).to_numpy()


def test_listing_size_segments_match_exhaustive_search(
    spark, data_dir, sizes_and_prices
):
    expected = build_reference_tree(sizes_and_prices.tolist(), names=SIZE_COLUMNS)
    assert_same_rows(training.absolute_error_tree(spark, data_dir), expected)


def test_median_regression_on_listings_is_near_optimal(
    spark, data_dir, sizes_and_prices
):
    terms = (
        training.median_price_regression(spark, data_dir).toPandas().set_index("term")
    )
    x = np.insert(sizes_and_prices[:, :-1], 0, 1, axis=1)
    y = sizes_and_prices[:, -1]
    mae = np.abs(y - x @ terms.weight[["intercept", *SIZE_COLUMNS]]).mean()
    assert set(terms.num_rows) == {len(y)} and list(terms.mae) == pytest.approx(
        [mae] * 5
    )
    coefficients = np.zeros(5)
    for _ in range(2000):
        scale = np.abs(y - x @ coefficients).clip(1e-9) ** -0.5
        coefficients = np.linalg.lstsq(x * scale[:, None], y * scale)[0]
    assert mae <= 1.002 * np.abs(y - x @ coefficients).mean()
