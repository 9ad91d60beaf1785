"""Test that queries with a SQL equivalent match the results of that SQL in DuckDB."""

from pathlib import Path

import pytest

from barwright.queries import analytics, landing, sql
from barwright.queries.registry import QUERIES
from barwright.schemas import BAR_FIELDS
from tests.compare import assert_matches_sql, get_query_plan

QUERIES_WITH_SQL = sorted(
    {file.stem for file in Path(sql.__file__).parent.glob("*.sql")} & set(QUERIES)
)


def test_contract_filter_is_pushed_down_to_bronze_scan(spark, data_dir):
    filtered_df = analytics.running_vwap(spark, data_dir).filter("contract = 'ESH25'")
    assert "EqualTo(source_file,ESH25)" in get_query_plan(filtered_df, "formatted")


def test_audit_log_messages_match_reference_sql(spark, data_dir):
    audit_df = landing.ingest_audit_log(spark, data_dir)
    assert_matches_sql(
        audit_df.drop("detail", "logged_at"), sql.statement("audit_messages"), data_dir
    )
    missing_error_detail = "startswith(message, 'Unexpected') AND detail IS NULL"
    assert audit_df.filter(f"logged_at IS NULL OR {missing_error_detail}").isEmpty()


def test_jdbc_sink_writes_accepted_bars(spark, data_dir):
    stored_df = landing.bronze_jdbc_sink(spark, data_dir)
    columns = ", ".join((*BAR_FIELDS, "source_file"))
    expected_sql = f"SELECT {columns} FROM ({sql.statement('bronze_append')})"
    n_rows = assert_matches_sql(
        stored_df.drop("id", "loaded_at"), expected_sql, data_dir
    )
    assert stored_df.selectExpr("count(DISTINCT id)", "count(loaded_at)").first() == (
        n_rows,
        n_rows,
    )
