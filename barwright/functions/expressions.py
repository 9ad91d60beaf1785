"""Build aliased columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `select` and `agg`."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def alias_exprs_once(**expressions: str) -> Column:
    """Like `alias_exprs`, but for expensive expressions used in a downstream filter.

    Predicate pushdown copies a projected expression into each filter pushed below the projection.
    A filter on a generator's output is not pushed down, so these are evaluated once per row.
    """
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return expr(f"inline(array(struct({fields})))")


def first_matching_label(
    conditions: dict[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition, defaulting to `otherwise` or null."""
    branches = " ".join(
        f"WHEN {cond} THEN '{label}'" for label, cond in conditions.items()
    )
    return (
        f"CASE {branches} ELSE '{otherwise}' END"
        if otherwise
        else f"CASE {branches} END"
    )
