"""Ingestion steps and reports on pending files in the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import admission, deliveries, identity, naming, parsing
from barwright.plans.bronze import quarantine_rejected_lines
from barwright.plans.ingest import audit_delivery, ingest_delivery
from barwright.plans.warehouse import Warehouse, create_scratch_warehouse
from barwright.schemas import BAR_FIELDS
from barwright.sources.database import BarDatabase
from barwright.sources.datasets import read_recorded_delivery, read_table
from barwright.sources.jdbc import CONNECTIONS, embedded_database_url
from barwright.sources.scratch import materialize

_FILE_KEY = ("folder", "source_file")
_LINE_KEY = (*_FILE_KEY, "line_no")
_CONTRACT_CODE_COLUMNS = ("root", "month_code", "contract_month", "contract_year")


def _read_candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return naming.candidate_files(read_table(spark, data_dir, "landing_files"))


def _read_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    files, lines = read_recorded_delivery(spark, data_dir)
    return admission.tag_lines(files.select("file_id", *_FILE_KEY), lines)


def _validate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery = read_recorded_delivery(spark, data_dir)
    return admission.validate_files(*delivery, read_table(spark, data_dir, "listings"))


def _load_validation_results_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        materialize(_validate_delivery(spark, data_dir)),
        read_recorded_delivery(spark, data_dir).lines,
    )


def contract_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file's stem into root, month and year, or nulls if it is not a contract code."""
    return naming.with_contract_code(_read_candidate_files(spark, data_dir)).select(
        *_FILE_KEY, *_CONTRACT_CODE_COLUMNS
    )


def contract_listing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's root is listed and whether its month is listed for that root."""
    name_checks = naming.check_names(
        _read_candidate_files(spark, data_dir), read_table(spark, data_dir, "listings")
    )
    return name_checks.select(
        *_FILE_KEY, "root_known", "month_listed", "contract_month"
    )


def contract_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's contract code and name status: OK or the first validation error."""
    name_checks = naming.check_names(
        _read_candidate_files(spark, data_dir), read_table(spark, data_dir, "listings")
    )
    return name_checks.select(*_FILE_KEY, *_CONTRACT_CODE_COLUMNS, "name_status")


def contract_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date window and expiry of every contract in landing or bronze."""
    pending_files = _read_candidate_files(spark, data_dir).select("source_file")
    loaded_files = read_table(spark, data_dir, "bronze_bars").select("source_file")
    return naming.contract_windows(pending_files.union(loaded_files))


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expiries for all listed contracts from each root's first to last stored contract."""
    stored_contracts = naming.contract_windows(
        read_table(spark, data_dir, "bronze_bars")
    )
    return naming.expiry_calendar(
        stored_contracts, read_table(spark, data_dir, "listings")
    )


def source_file_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip whitespace from each line and tag it with its source file's stem."""
    return parsing.strip_lines(_read_tagged_lines(spark, data_dir)).select(
        *_LINE_KEY, "line"
    )


def bar_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date used to validate each line, or null if it has no valid leading timestamp."""
    dated_lines = admission.with_line_date(_read_tagged_lines(spark, data_dir))
    return dated_lines.selectExpr(*_LINE_KEY, "line_date AS bar_date")


def bar_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed bar, or report the constraint it violates."""
    return parsing.parse_lines(_read_tagged_lines(spark, data_dir)).select(
        *_LINE_KEY, *BAR_FIELDS, "fault"
    )


def row_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file that violate bronze constraints, and report the first one."""
    summaries = admission.summarize_files(*read_recorded_delivery(spark, data_dir))
    return summaries.select(*_FILE_KEY, "n_lines", "n_faulty", "first_faulty_line")


def file_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's line count and the dates of its first and last lines."""
    summaries = admission.summarize_files(*read_recorded_delivery(spark, data_dir))
    return summaries.select(*_FILE_KEY, "n_lines", "first_date", "last_date")


def date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dates of each file's first and last lines against its contract's window."""
    summaries = admission.summarize_files(*read_recorded_delivery(spark, data_dir))
    return admission.check_date_range(summaries).select(
        *_FILE_KEY, "first_date", "last_date", "window_start", "expiry", "in_range"
    )


def file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return each file's status: LOADED or the rejection reason."""
    return _validate_delivery(spark, data_dir).select(*_FILE_KEY, "status", "n_lines")


def bronze_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append accepted files to a bronze table and return the new rows, including duplicates."""
    load = ingest_delivery(
        warehouse or create_scratch_warehouse(spark),
        read_recorded_delivery(spark, data_dir),
        read_table(spark, data_dir, "listings"),
    )
    return load.bars.select(*_LINE_KEY, *BAR_FIELDS)


def bronze_id_and_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted line's id and load time, assuming one load at the last file's arrival."""
    last_id = (
        read_table(spark, data_dir, "bronze_bars")
        .selectExpr("nvl(max(id), 0)")
        .first()[0]
    )
    validation_results, _ = identity.reserve_ids(
        _validate_delivery(spark, data_dir), last_id, materialize
    )
    loaded_at = validation_results.selectExpr(
        "nvl(max(arrived_at), localtimestamp())"
    ).first()[0]
    rows = identity.bronze_rows(
        validation_results, read_table(spark, data_dir, "landing_lines"), loaded_at
    )
    return rows.select(*_LINE_KEY, "id", "loaded_at")


def ingest_audit_log(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return an audit record (timestamp, level and message) for each attempted file."""
    records = audit_delivery(
        warehouse or create_scratch_warehouse(spark),
        read_recorded_delivery(spark, data_dir),
        read_table(spark, data_dir, "listings"),
    )
    return records.select(
        *_FILE_KEY, "status", "level", "message", "detail", "logged_at"
    )


def bronze_jdbc_sink(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Load accepted files into the database at `url` (default: embedded) and read the table back."""
    database = BarDatabase(
        spark, url or embedded_database_url(spark), connections=connections
    )
    database.load(
        read_recorded_delivery(spark, data_dir), read_table(spark, data_dir, "listings")
    )
    return database.read()


def rejected_line_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine all lines from rejected files, flagging those that caused the rejection."""
    return quarantine_rejected_lines(
        warehouse or create_scratch_warehouse(spark),
        read_recorded_delivery(spark, data_dir),
        read_table(spark, data_dir, "listings"),
    )


def accepted_file_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid timestamps in accepted files that the first/last line check misses."""
    return deliveries.audit_accepted_times(
        *_load_validation_results_and_lines(spark, data_dir)
    )


def misnamed_file_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching listed contract for each file that failed date validation."""
    return deliveries.suggest_contracts(
        *_load_validation_results_and_lines(spark, data_dir),
        read_table(spark, data_dir, "listings")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending files with identical lines, which a load would append as duplicates."""
    return deliveries.duplicate_deliveries(*read_recorded_delivery(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in each accepted file that are new, already in bronze, or corrections."""
    bronze = read_table(spark, data_dir, "bronze_bars")
    return deliveries.redelivery_diff(
        *_load_validation_results_and_lines(spark, data_dir), bronze
    )


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up deliveries by arrival month and status, with subtotals, to monitor rejection rates."""
    return deliveries.delivery_rollup(_validate_delivery(spark, data_dir))
