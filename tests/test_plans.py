"""Physical plans: no Python in the row path, pruned scans, one scan per input."""

from lifeboat.plans import feature_jobs, run_metrics
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_runs_without_python(spark):
    plan = _plan(feature_jobs.feature_table(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Ticket" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_run_report_scans_each_table_once(spark):
    plan = _plan(run_metrics.evaluation_report(spark, tables_dir("sf0.001")))
    assert plan.count("scored_rows.parquet") == 1
    assert plan.count("passenger_train.parquet") == 1
    assert "BatchEvalPython" not in plan


def test_run_curves_join_once(spark):
    for job in (run_metrics.weighted_f1, run_metrics.threshold_curve_binned):
        plan = _plan(job(spark, tables_dir("sf0.001")))
        assert plan.count("scored_rows.parquet") == 1 and plan.count("passenger_train.parquet") == 1
        assert plan.count("Join") == 1


def test_run_filter_reaches_the_scan(spark):
    plan = _plan(run_metrics.vector_stack(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [In(run_id" in plan or "PushedFilters: [IsNotNull(prediction), In(run_id" in plan


def test_csv_parser_runs_once_per_record(spark):
    from lifeboat.plans import manifest_jobs
    from lifeboat.sources.tables import manifest_lines

    plan = _plan(manifest_jobs.good_records(manifest_lines(spark, tables_dir("sf0.001"))))
    assert plan.count("from_csv") == 1
    assert "EvalPython" not in plan
