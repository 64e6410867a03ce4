"""Plan shape: filters and column pruning reach the scan, the hot paths stay in the JVM, one shuffle per grain."""

from tidemark.plans import marts as M
from tidemark.plans import staging as S
from tidemark.sources.tables import raw_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_entity_filters_and_prunes_columns(spark, sf0001):
    plan = _plan(S.stage_tickers(raw_records(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(source), IsNotNull(entity), IsNotNull(is_valid), EqualTo(source,ccxt)" in plan
    assert "validation_errors" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_models_run_without_python(spark, sf0001):
    raw = raw_records(spark, sf0001)
    for df in [M.ohlcv_daily(raw), M.mart_order_books(raw), S.stage_macro_series(raw), S.stage_csv_ohlcv(raw)]:
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_dedup_is_a_partial_aggregate_not_a_window(spark, sf0001):
    plan = _plan(S.stage_coin_ohlc(raw_records(spark, sf0001)))
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan


def test_rollup_adds_one_shuffle_on_its_group(spark, sf0001):
    plan = _plan(M.daily_candles(raw_records(spark, sf0001)))
    assert plan.count("Exchange hashpartitioning") == 2


def test_partitions_sized_from_the_input(spark, sf0001):
    from tidemark.session import input_bytes, size_partitions

    size = input_bytes(spark, f"{sf0001}/raw_records.parquet")
    assert size > 0
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        n = size_partitions(spark, f"{sf0001}/raw_records.parquet", target_bytes=size // 3)
        assert n >= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
