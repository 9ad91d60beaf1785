"""File names, contract codes, listings and the expiry calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from barwright.functions import contracts
from barwright.functions.expressions import first_matching_label, alias_exprs

FILE_EXTENSION = ".txt"

# Root symbols and their month codes, used when no listings are provided.
DEFAULT_LISTINGS = {"ES": "HMUZ", "NQ": "HMUZ"}


def default_listings(spark: SparkSession) -> DataFrame:
    """Return `DEFAULT_LISTINGS` as one row per root and month code."""
    rows = ", ".join(
        f"('{root}', '{month}')"
        for root, months in DEFAULT_LISTINGS.items()
        for month in months
    )
    return spark.sql(f"VALUES {rows} AS listings (root, month_code)")


def stem(file_name: str) -> str:
    """Return a SQL expression that strips one trailing `.txt` from a file name, if present."""
    stripped = f"left({file_name}, length({file_name}) - {len(FILE_EXTENSION)})"
    return f"if(endswith({file_name}, '{FILE_EXTENSION}'), {stripped}, {file_name})"


def candidate_files(entries: DataFrame) -> DataFrame:
    """Return the landing files eligible for loading, each with its stem as `source_file`."""
    candidates = entries.filter(
        f"NOT is_folder AND endswith(file_name, '{FILE_EXTENSION}')"
    )
    return candidates.select("*", *alias_exprs(source_file=stem("file_name"))).drop(
        "is_folder"
    )


def with_contract_code(df: DataFrame, code_col: str = "source_file") -> DataFrame:
    """Add `root`, `month_code`, `contract_month` and `contract_year`; null for invalid codes."""
    month = contracts.delivery_month(code_col)
    return df.select(
        "*",
        *alias_exprs(
            root=f"if({contracts.is_contract_code(code_col)}, {contracts.extract_root(code_col)}, NULL)",
            month_code=contracts.month_code(month),
            contract_month=f"month({month})",
            contract_year=f"year({month})",
        ),
    )


def with_contract_window(df: DataFrame, code_col: str = "source_file") -> DataFrame:
    """Add `window_start` and `expiry`, both inclusive; null for invalid codes."""
    month = contracts.delivery_month(code_col)
    return df.select(
        "*",
        *alias_exprs(
            window_start=contracts.window_start(month),
            expiry=contracts.expiry_date(month),
        ),
    )


def with_listing(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `root_known` and `month_listed` to rows that have `root` and `month_code`.

    Listings are aggregated to one row per well-formed root with at most twelve month codes, so
    the broadcast size is bounded regardless of the table's contents.
    """
    is_valid_month = (
        f"length(month_code) = 1 AND contains('{contracts.MONTH_CODES}', month_code)"
    )
    months_by_root = (
        listings.filter(contracts.is_root("root"))
        .groupBy("root")
        .agg(
            *alias_exprs(
                listed_months=f"collect_set(month_code) FILTER (WHERE {is_valid_month})"
            )
        )
    )
    return df.join(broadcast(months_by_root), "root", "left").select(
        *df.columns,
        *alias_exprs(
            root_known="listed_months IS NOT NULL",
            month_listed="coalesce(array_contains(listed_months, month_code), false)",
        ),
    )


def check_names(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Validate file names, adding the parsed contract code fields and `name_status`."""
    status = first_matching_label(
        {
            "NAME_FORMAT": "root IS NULL",
            "NAME_ROOT": "NOT root_known",
            "NAME_MONTH": "NOT month_listed",
        },
        otherwise="OK",
    )
    return with_listing(with_contract_code(files), listings).select(
        "*", *alias_exprs(name_status=status)
    )


def contract_windows(df: DataFrame) -> DataFrame:
    """Return the root and window of each distinct contract code in the `source_file` column."""
    codes = df.selectExpr("source_file AS contract").distinct()
    codes = codes.filter(contracts.is_contract_code("contract"))
    return with_contract_window(
        codes.select("contract", *alias_exprs(root=contracts.extract_root("contract"))),
        "contract",
    )


def listed_contracts(date_ranges: DataFrame, listings: DataFrame) -> DataFrame:
    """Expand each row to its root's listed contracts whose window overlaps the row's date range.

    `date_ranges` must have `root`, `span_start` and `span_end`. The result adds `contract`,
    `month_code`, `window_start` and `expiry`.
    """
    months = date_ranges.select(
        "*",
        *alias_exprs(
            month="explode(sequence(trunc(span_start, 'MM'), add_months(span_end, 3),"
            " INTERVAL 1 MONTH))"
        ),
    )
    overlapping = months.select(
        *date_ranges.columns,
        *alias_exprs(
            contract=contracts.contract_code("root", "month"),
            month_code=contracts.month_code("month"),
            window_start=contracts.window_start("month"),
            expiry=contracts.expiry_date("month"),
        ),
    ).filter(
        "contract IS NOT NULL AND window_start <= span_end AND expiry >= span_start"
    )
    return (
        with_listing(overlapping, listings)
        .filter("month_listed")
        .drop("root_known", "month_listed")
    )


def expiry_calendar(windows: DataFrame, listings: DataFrame) -> DataFrame:
    """Return every listed contract from each root's first to its last expiry in `windows`."""
    date_ranges = windows.groupBy("root").agg(
        *alias_exprs(span_start="min(expiry)", span_end="max(expiry)")
    )
    calendar = listed_contracts(date_ranges, listings).filter("expiry <= span_end")
    return calendar.select("contract", "root", "expiry")
