"""Study tables in the session's catalog, equal to the jobs that read files."""

import os
from collections import Counter

from carepanel.plans import queries, warehouse
from carepanel.session import store_dir
from carepanel.sources.tables import Inputs


def test_study_tables_equal_the_jobs_and_are_replaced(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = warehouse.warehouse_study_tables(spark, folder)
    rows = Counter(map(tuple, first.collect()))
    schema = next(s.name for s in spark.catalog.listDatabases() if s.name.startswith("study_"))
    assert {t.name for t in spark.catalog.listTables(schema) if not t.isTemporary} == set(
        warehouse.OUTPUTS)
    for name, column in zip(warehouse.OUTPUTS[1:], ("readings", "infusions", "pressor_intervals")):
        expected = Counter(map(tuple, getattr(queries, name)(spark, folder).collect()))
        assert Counter(map(tuple, spark.table(f"{schema}.{name}").collect())) == expected
        at = first.columns.index(column)
        assert sum(r[at] * n for r, n in rows.items()) == expected.total()
    assert rows.total() == queries.sepsis_cohort(spark, folder).count()
    assert Counter(map(tuple, warehouse.warehouse_study_tables(spark, folder).collect())) == rows


def test_extracts_do_not_shuffle_the_readings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    place = f"{store_dir(spark, folder)}/plan-test"
    warehouse.import_tables(Inputs(spark, folder), "plan_test", place)
    run = warehouse.WarehousePipeline(spark, "plan_test", "plan_test_study", place)
    run.save = lambda df, name, **_: df
    allowed = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run.cohort_windows = queries.anchor_windows(spark, folder)
        plan = run.window_chart_readings._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", allowed)
    assert "SortMergeJoin" in plan and plan.count("Exchange ") == 1     # of the windows
