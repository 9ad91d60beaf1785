"""Cluster trading days into market regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from barwright.functions import contracts
from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import log_ratio
from barwright.sources.scratch import materialize

_FEATURES = {
    "range_z": log_ratio("high_price", "low_price"),
    "return_z": log_ratio("close_price", "open_price"),
    "volume_z": "log1p(double(volume))",
}


def cluster_days(daily_bars: DataFrame, n_regimes: int = 4) -> DataFrame:
    """Cluster daily bars by range, return and volume, each standardised within its root.

    One k-means model covers all roots. Regimes are numbered from 0 by ascending mean range.
    """
    features_df = materialize(_standardise_features(daily_bars))
    if features_df.isEmpty():
        return features_df.select("*", *alias_exprs(regime="0"))
    vectors_df = features_df.withColumn("features", array_to_vector(array(*_FEATURES)))
    model = KMeans(k=n_regimes, seed=0, maxIter=100, tol=0.01).fit(vectors_df)
    clustered_df = model.transform(vectors_df)
    mean_ranges = clustered_df.groupBy("prediction").avg("range_z").collect()
    sorted_clusters = ", ".join(
        str(cluster) for cluster, _ in sorted(mean_ranges, key=lambda row: row[1])
    )
    regime_expr = f"int(array_position(array({sorted_clusters}), prediction)) - 1"
    return clustered_df.select(*features_df.columns, *alias_exprs(regime=regime_expr))


def _standardise_features(daily_bars: DataFrame) -> DataFrame:
    """Compute feature z-scores per root. A root has few daily bars, so its window is small."""
    over_root = f"OVER (PARTITION BY {contracts.extract_root('contract')})"
    z_score_exprs = {
        name: f"if(min({name}) {over_root} = max({name}) {over_root}, 0,"
        f" ({name} - avg({name}) {over_root}) / stddev_pop({name}) {over_root})"
        for name in _FEATURES
    }
    unscaled_df = daily_bars.select("contract", "trade_date", *alias_exprs(**_FEATURES))
    return unscaled_df.select("contract", "trade_date", *alias_exprs(**z_score_exprs))
