"""Test that approximate aggregates match exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from barwright.operators.activity import volume_quantiles
from barwright.operators.cleaning import clean_bars
from barwright.queries import analytics
from barwright.sources.datasets import read_clean_bars, read_table
from tests.builders import make_bar, make_bronze_df, rows_of
from tests.compare import sample_dir


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, data_dir) -> str:
    return data_dir if request.param == "awkward" else sample_dir(request.param)


def test_volume_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    volumes = defaultdict(list)
    for volume, root, time in rows_of(
        read_clean_bars(spark, folder), "volume", "root", "bar_time"
    ):
        volumes[root, time.hour].append(volume)

    for row in analytics.approx_volume_quantiles(spark, folder).collect():
        group = volumes.pop((row.root, row.hour_of_day))
        assert row.n_bars == len(group)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.002) * len(group)), 1)
            assert (
                estimate
                in group[min_rank - 1 : math.ceil((quantile + 0.002) * len(group))]
            )
    assert not volumes


def test_volume_quantiles_preserve_decimal_precision(spark):
    volume = Decimal("123456789012.345678")
    bars = clean_bars(
        make_bronze_df(spark, make_bar("ESH25", "20250115 143000", volume=volume))
    )
    assert rows_of(volume_quantiles(bars)) == [("ES", 14, 1, volume, volume, volume)]


def test_frequent_price_levels_have_exact_counts(spark, folder):
    closes = rows_of(read_clean_bars(spark, folder), "root", "close_price")
    totals = Counter(root for root, _ in closes)
    assert rows_of(analytics.frequent_price_levels(spark, folder)) == [
        (root, close, count, totals[root])
        for (root, close), count in Counter(closes).items()
        if 500 * count >= totals[root]
    ]
