"""Predict the probability that a contract's next bar closes higher."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import log_ratio
from barwright.operators.activity import with_bar_return
from barwright.operators.chunked import DAY_WINDOW
from barwright.sources.scratch import materialize

# Log-return features: open-to-close, close-to-close, and close-to-close lagged by one bar.
_PRICE_FEATURES = {
    "body": log_ratio("close_price", "open_price"),
    "last_return": "bar_return",
    "return_before": f"lag(bar_return) OVER ({DAY_WINDOW})",
}


def predict_direction(bars: DataFrame, split_date: date) -> DataFrame:
    """Fit a logistic regression on the days before `split_date` and score the bars from then on.

    A bar is used only if it has a previous and a next bar in its trading day and the next close
    differs from its own. Features do not look ahead.
    """
    examples = materialize(_build_examples(bars))
    probability_expr = _fit_logistic_regression(
        examples.filter(f"trade_date < DATE'{split_date}'"), list(_PRICE_FEATURES)
    )
    return examples.filter(f"trade_date >= DATE'{split_date}'").select(
        "contract", "bar_time", "went_up", *alias_exprs(p_up=probability_expr)
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    """Build labelled examples, scaling features to [-1, 1] against price levels and bad ticks."""
    window_cols = alias_exprs(
        next_close=f"lead(close_price) OVER ({DAY_WINDOW})",
        usual=f"avg(abs(bar_return)) OVER ({DAY_WINDOW} ROWS 9 PRECEDING)",
    )
    feature_exprs = {
        name: f"nvl(try_divide({name}, abs({name}) + usual), 0)"
        for name in _PRICE_FEATURES
    }
    return (
        with_bar_return(bars)
        .select("*", *window_cols, *alias_exprs(**_PRICE_FEATURES))
        .filter("bar_return IS NOT NULL AND next_close <> close_price")
        .select(
            "contract",
            "trade_date",
            "bar_time",
            *alias_exprs(went_up="next_close > close_price", **feature_exprs),
        )
    )


def _fit_logistic_regression(train_df: DataFrame, feature_cols: list[str]) -> str:
    """Return the fitted probability as a SQL expression, constant if either class is missing."""
    n_examples, n_up = train_df.selectExpr("count(*)", "count_if(went_up)").first()
    if n_up in (0, n_examples):
        return f"{(n_up + 1) / (n_examples + 2)}D"
    labelled_df = train_df.select(
        *alias_exprs(label="double(went_up)"),
        array_to_vector(array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled_df)
    terms = (
        f"{w}D * {name}"
        for w, name in zip(model.coefficients, feature_cols, strict=True)
    )
    return f"1 / (1 + exp(-({' + '.join([f'{model.intercept}D', *terms])})))"
