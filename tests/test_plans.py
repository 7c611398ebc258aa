"""Physical-plan properties that keep the jobs scalable."""

import pytest

from txnflow import operators as op
from txnflow.plans import batch


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def topic_scans(plan):
    return sum(1 for line in plan.split("\n") if "FileScan" in line and "value#" in line)


def test_versioned_summary_is_hash_aggregated(spark, small):
    df = op.transaction_summary(batch.topic_messages(spark, small), latest=True)
    plan = executed(df)
    assert "SortAggregate" not in plan
    assert "ObjectHashAggregate" in plan


def test_running_total_reads_checkpointed_rows(spark, small):
    plan = executed(batch.running_total(spark, small))
    assert topic_scans(plan) == 0


def test_no_python_in_any_batch_plan(spark, small):
    for name in ("transaction_summary", "account_summary", "validate_messages", "parse_loss_report", "nest_transactions"):
        plan = executed(getattr(batch, name)(spark, small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


@pytest.mark.parametrize("job", [batch.category_totals, batch.merchant_totals, batch.daily_account_stats, batch.daily_category_totals])
def test_totals_group_narrow_rows(spark, small, job):
    plan = executed(job(spark, small))
    assert plan.count("Exchange") == 2 and "collect_list" not in plan
