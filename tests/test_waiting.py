"""Times to the next order and users reached, compared with exact statements, also on dirty tables."""

import pytest

from compare import data_dir, duckdb_rows, same_rows, spark_rows
from pipewright.jobs import reach
from pipewright.plans import waiting


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (waiting.run_session_to_order_lag, waiting.SESSION_TO_ORDER_LAG_SQL),
    (waiting.run_reorder_waiting_times, waiting.REORDER_WAITING_TIMES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, tables, run, sql):
    df = run(spark, data_dir(tables))
    columns, expected = duckdb_rows(data_dir(tables), sql)
    assert df.columns == columns and expected
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_waiting_curve_of_a_worked_example(spark):
    # user 1 orders again after 2 and 5 days, user 2 after 2, the last orders wait to day 10
    rows = [(1, 1, 0), (2, 1, 2), (3, 1, 7), (4, 2, 1), (5, 2, 3), (6, 3, 10)]
    orders = spark.createDataFrame(rows, "order_id bigint, user_id bigint, d int").selectExpr(
        "order_id", "user_id", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_interval(0, 0, 0, d) AS created_at")
    got = [(r.days, r.waiting, r.reordered, r.censored, round(r.share_waiting, 6)) for r in waiting.reorder_waiting_times(orders).orderBy("days").collect()]
    assert got == [(0, 6, 0, 1, 1.0), (2, 5, 2, 0, 0.6), (3, 3, 0, 1, 0.6), (5, 2, 1, 0, 0.3), (7, 1, 0, 1, 0.3)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, tables):
    got = {(r.period, r.start_date): r for r in reach.run_job_reach_report(spark, data_dir(tables)).collect()}
    _, exact = duckdb_rows(data_dir(tables), reach.REACH_SQL)
    assert len(got) == len(exact)
    for period, start, clickers, buyers, both in exact:
        r = got[period, start]
        assert abs(r.clickers - clickers) <= 0.05 * clickers and abs(r.buyers - buyers) <= 0.05 * buyers
        assert abs(r.clicked_and_bought - both) <= 0.05 * (clickers + buyers - both)
