"""Physical plans: series work is spread over (symbol, block) partitions,
filters reach the scan, and no row-at-a-time Python runs."""

from tickwise.operators import indicators as I
from tickwise.plans import forecasts


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def without_subqueries(text):
    """The plan text with scalar-subquery subtrees left out."""
    kept, skip_deeper_than = [], None
    for line in text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_deeper_than is not None and depth > skip_deeper_than:
            continue
        skip_deeper_than = None
        if "Subquery subquery" in line:
            skip_deeper_than = depth
            continue
        kept.append(line)
    return "\n".join(kept)


def test_indicator_plan_partitions_by_block_and_uses_no_row_udf(spark, sf001):
    p = plan(I.indicators(sf001))
    assert "hashpartitioning(symbol" in p and "_blk" in p
    assert "SinglePartition" not in without_subqueries(p)
    assert "BatchEvalPython" not in p
    assert p.count("FlatMapGroupsInArrow") == 1


def test_scan_prunes_columns(spark):
    from tests.conftest import data_dir
    p = plan(forecasts.price_extremes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<symbol:string,ts:timestamp,price:double>" in p
    p = plan(forecasts.market_summary(spark, data_dir("sf0.001")))
    assert "IsNotNull(symbol)" in p and "IsNotNull(ts)" in p


def test_summary_aggregates_partially_before_shuffle(spark, sf001):
    from tickwise.operators.summary import market_summary
    p = plan(market_summary(sf001))
    assert "partial_min_by" in p or "partial_max_by" in p


def test_model_routing_broadcasts_the_registry(spark):
    from tests.conftest import data_dir
    df = forecasts.model_route(spark, data_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in plan(df)


def test_forecast_inputs_are_pruned_before_copies_are_removed(spark):
    from tests.conftest import data_dir
    p = plan(forecasts.unsupported_symbol_report(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<symbol:string,seq:bigint>" in p
    assert "volume" not in plan(forecasts.forecast(spark, data_dir("sf0.001")))


def test_tick_counts_shuffle_only_group_and_key(spark, sf001):
    from tickwise.operators.summary import market_summary
    p = plan(market_summary(sf001))
    keyed = [line for line in p.splitlines() if "hashpartitioning(symbol" in line and "seq" in line]
    assert keyed and "partial_count(distinct" not in p and "merge_min_by" not in p


def test_series_positions_join_without_moving_the_ticks(spark, sf001):
    from tickwise.operators import series as S
    p = plan(S.number_series(S.valid_ticks(sf001)))
    assert "BroadcastHashJoin" in p and "hashpartitioning" not in p


def test_block_tasks_grow_with_the_rows(spark, sf001):
    from tickwise.operators import series as S
    n = S.valid_ticks(sf001).distinct().count()
    assert f", {n // 50 + 1}), " in plan(S.prepare(S.valid_ticks(sf001), halo=5, block_rows=50))
