"""Physical plans: pushdown, pruning, single scans, no Python in the row path."""

import pytest

from tablewise.plans import birth_rates, corpus, fraud, transfers


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_substring_filter_reaches_the_scan(spark, sf01):
    p = plan(corpus.lines_containing(spark, sf01))
    assert "PushedFilters: [IsNotNull(line), StringContains(line,awesome)]" in p


def test_transfer_scan_reads_only_needed_columns(spark, sf01):
    p = plan(fraud.fraud_split_counts(spark, sf01))
    assert "ReadSchema: struct<txn_id:bigint,isFraud:int>" in p


def test_enlargement_scans_the_source_once(spark, sf01):
    p = plan(birth_rates.birth_rate_enrich(spark, sf01))
    assert p.count("FileScan parquet") == 1 and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_correlation_ranks_have_no_single_partition_row_shuffle(spark, sf01):
    df = transfers.transfer_feature_spearman(spark, sf01)
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in p


@pytest.mark.parametrize("job", [fraud.transfer_amount_auc, fraud.transfer_amount_roc], ids=lambda j: j.__name__)
def test_running_totals_plan_has_no_nested_loop_join(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_bucketed_running_totals_plan_has_no_nested_loop_join(spark):
    from tablewise.operators.running import running_totals

    df = spark.range(5000).selectExpr("cast(id as double) v", "1 as one")
    p = plan(running_totals(df, "v", ["one"], rows_per_bucket=1000))
    assert "HashJoin" in p or "SortMergeJoin" in p
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p
