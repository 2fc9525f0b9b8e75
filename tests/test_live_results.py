"""Streams whose results are corrected by late rows: compared with exact statements, also in many small steps."""

import pytest

from compare import data_dir, duckdb_rows, same_rows, spark_rows
from pipewright.session import new_run_dir
from pipewright.sources.tables import read_table, stream_table
from pipewright.streaming import conversion, returns


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (returns.run_job_net_sales, returns.JOB_NET_SALES_SQL),
    (conversion.run_job_live_conversion, conversion.JOB_LIVE_CONVERSION_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, tables, run, sql):
    df = run(spark, data_dir(tables))
    columns, expected = duckdb_rows(data_dir(tables), sql)
    assert df.columns == columns and expected
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_results_do_not_depend_on_steps_or_restarts(spark, tables_dir, tmp_path):
    """The rows arrive in shuffled files, one per micro-batch, the last of them after a restart."""
    root = new_run_dir(spark, "steps")
    names = ("line_updates", "click_events", "ecom_orders")
    parts = {name: read_table(spark, tables_dir, name).randomSplit([0.4, 0.3, 0.3], seed=3) for name in names}
    stream = lambda name: stream_table(spark, str(tmp_path), name, max_files=1)
    sold = returns.sold_lines(*[read_table(spark, tables_dir, t) for t in ("ecom_orders", "order_lines", "shop_users")])
    for some in (slice(0, 2), slice(2, 3)):
        for name in names:
            for part in parts[name][some]:
                part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        net = returns.follow_line_updates(spark, stream("line_updates"), sold, f"{root}/net")
        share = conversion.live_conversion(spark, stream("click_events"), stream("ecom_orders"), f"{root}/conversion")
    for df, sql in ((net, returns.JOB_NET_SALES_SQL), (share, conversion.JOB_LIVE_CONVERSION_SQL)):
        ok, message = same_rows(spark_rows(df), duckdb_rows(tables_dir, sql)[1])
        assert ok, message
