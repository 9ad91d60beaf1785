"""Column names and types shared by all layers."""

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_FIELDS = (*PRICE_FIELDS, "volume")

# The six fields of a line in a contract file, in order.
BAR_FIELDS = ("bar_timestamp", *OHLCV_FIELDS)

NUMBER_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"

OHLCV_COLUMNS = dict.fromkeys(OHLCV_FIELDS, NUMBER_TYPE)

BRONZE_COLUMNS = {
    "id": "bigint",
    "bar_timestamp": "string",
    **OHLCV_COLUMNS,
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
}

# Composite key identifying the load that a bronze row belongs to.
LOAD_COLUMNS = {"source_file": "string", "loaded_at": "timestamp_ntz"}
LOAD_KEY = list(LOAD_COLUMNS)

# Columns of a bar aggregated from finer-grained bars.
ROLLUP_COLUMNS = {
    **dict.fromkeys(PRICE_FIELDS, NUMBER_TYPE),
    "volume": TOTAL_TYPE,
    "n_bars": "bigint",
}

# Columns that uniquely identify a delivered file, even if a later file reuses its path.
FILE_COLUMNS = {
    "folder": "string",
    "file_name": "string",
    "file_size": "bigint",
    "modified_at": "timestamp_ntz",
}

LOG_COLUMNS = {"log_id": "bigint", "line_no": "bigint", "log_line": "string"}


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string for Spark readers from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
