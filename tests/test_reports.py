from rigflow.plans import reports
from rigflow.plans.sql import sql_text
from tests.oracle import assert_same_rows, duck

def test_publish_report_views_counts(spark, sf001):
    out = {r.view_name: (r.n_linhas, r.n_colunas) for r in reports.run_publish_report_views(spark, sf001).collect()}
    assert {k: v[1] for k, v in out.items()} == {
        "measure_detail": 43, "measure_report": 30, "notification_report": 31,
        "work_order_report": 25, "operation_report": 25,
    }
    assert out["measure_report"][0] == out["measure_detail"][0]
    assert spark.sql("SELECT count(*) FROM work_order_report").first()[0] == out["work_order_report"][0]


def test_measure_detail_with_every_key_salted_matches_reference_sql(spark, odd_dir):
    from rigflow.sources.tables import Tables

    t = Tables(spark, odd_dir)
    df = reports.measure_detail(t.notifications, t.measures, t.long_text, t.status_history, hot_rows=1)
    assert_same_rows(df, duck(odd_dir), sql_text("measure_detail"))
