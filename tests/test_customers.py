"""Customer, status and gate analyses compared with their DuckDB statements, also on dirty tables."""

import pytest

from compare import data_dir, duckdb_rows, same_rows, spark_rows
from pipewright.plans import customers, flights, posts, transactions
from pipewright.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (customers.run_order_line_status_mix, customers.ORDER_LINE_STATUS_MIX_SQL),
    (customers.run_products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.run_job_customer_retention, customers.JOB_CUSTOMER_RETENTION_SQL),
    (flights.run_flight_gate_changes, flights.FLIGHT_GATE_CHANGES_SQL),
    (posts.run_question_answer_times, posts.QUESTION_ANSWER_TIMES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, tables, run, sql):
    df = run(spark, data_dir(tables))
    columns, expected = duckdb_rows(data_dir(tables), sql)
    assert df.columns == columns and expected
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])  # the smaller tables hold no conflict
def test_gate_conflicts_equal_comparing_all_pairs(spark, tables):
    columns, expected = duckdb_rows(data_dir(tables), flights.GATE_CONFLICTS_SQL)
    df = flights.run_gate_conflicts(spark, data_dir(tables))
    assert df.columns == columns and expected
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_status_steps_add_up(spark, tables_dir):
    requests = read_table(spark, tables_dir, "txn_requests")
    writes = transactions.stored_writes(transactions.classify_requests(requests))
    steps = transactions.run_transaction_status_changes(spark, tables_dir).agg({"steps": "sum"}).first()[0]
    assert steps == writes.count() - writes.select("transaction_id").distinct().count()
