"""Landing: envelope rules, validation, first copy wins, replay inserts nothing, summary laws."""

import datetime as dt

from pyspark.sql import functions as F

from builders import extracted_df, raw_df, raw_row, t
from tidemark.operators import landing as L

# made-up records, some deliberately broken
GOOD = '{"id": "bitcoin", "symbol": "btc", "name": "Bitcoin"}'
ROWS = [
    (1, "coingecko", "coins_list", GOOD, t(2026, 1, 1), None, "bitcoin", None),
    (2, "coingecko", "coins_list", '{"name": "Bitcoin", "symbol": "btc", "id": "bitcoin"}', t(2026, 1, 2), None,
     "bitcoin", None),                                                       # re-capture, other key order
    (3, "coingecko", "coins_list", '{"id": "eth", "symbol": 5, "name": "Ether"}', t(2026, 1, 1), None, "eth", None),
    (4, "CoinGecko", "coins_list", GOOD, t(2026, 1, 1), None, "x", None),   # upper case source
    (5, "coingecko", "coins-list", GOOD, t(2026, 1, 1), None, "x", None),   # dash in entity
    (6, "coingecko", "coins_list", "[]", t(2026, 1, 1), None, "x", None),
    (7, "coingecko", "coins_list", '{"id": "x"', t(2026, 1, 1), None, "x", None),
    (8, "coingecko", "coins_list", GOOD, None, None, "x", None),
    (9, "coingecko", "coins_list", GOOD, t(2026, 1, 1), None, "s" * 513, None),
    (10, "coingecko", "coins_list", GOOD, t(2026, 1, 1), None, "x", ""),
    (11, "coingecko", "coins_list", GOOD, t(2026, 1, 1), None, "x", "b" * 129),
    (12, "field_kit", "note", '{"anything": [1, 2]}', t(2026, 1, 1), None, "n1", "own-batch"),
    (13, "s" * 65, "note", GOOD, t(2026, 1, 1), None, "x", None),
]
LOAD = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def test_envelope_breaches_one_row_per_field(spark):
    got = sorted((r["input_seq"], r["field"]) for r in L.envelope_check(extracted_df(spark, ROWS)).collect())
    assert got == [(4, "source"), (5, "entity"), (6, "payload"), (7, "payload"), (8, "extracted_at"),
                   (9, "source_record_id"), (10, "batch_id"), (11, "batch_id"), (13, "source")]


def test_validation_flags_schema_breaches_and_leaves_unknown_entities_valid(spark):
    prepared = {r["input_seq"]: r for r in L.prepare(extracted_df(spark, ROWS), "default").collect()}
    assert prepared[1]["is_valid"] and prepared[1]["schema_name"] == "CoinListPayload"
    assert not prepared[3]["is_valid"]
    assert [(e["path"], e["type"]) for e in prepared[3]["validation_errors"]] == [("symbol", "string_type")]
    assert prepared[12]["is_valid"] and prepared[12]["schema_name"] is None and prepared[12]["schema_version"] is None
    assert prepared[12]["batch_id"] == "own-batch" and prepared[1]["batch_id"] == "default"


def test_validation_error_kinds(spark):
    rows = [
        (1, "coingecko", "coins_ohlc", '{"coin_id": "c", "vs_currency": "usd", "days": "30", "interval": "4h", '
                                       '"timestamp_ms": 1, "open": "NaN?", "high": "1.5", "low": true, "close": null}',
         t(2026, 1, 1), t(2026, 1, 1), "k", None),
        (2, "coingecko", "global", '{"active_cryptocurrencies": 1.5, "markets": 2, "total_market_cap": {"usd": "x"}}',
         t(2026, 1, 1), None, "global", None),
        (3, "ccxt", "order_book", '{"exchange_id": "e", "symbol": "s", "base_asset": "b", "quote_asset": "q", '
                                  '"limit": 20, "bids": [[1, 2], ["a", 2]], "asks": "no", "raw_response": {}}',
         t(2026, 1, 1), None, "ob", None),
    ]
    got = {r["input_seq"]: [(e["path"], e["type"]) for e in r["validation_errors"]]
           for r in L.prepare(extracted_df(spark, rows), "d").collect()}
    assert got[1] == [("open", "float_parsing"), ("close", "float_type")]
    assert got[2] == [("active_cryptocurrencies", "int_from_float"), ("total_market_cap.usd", "float_parsing")]
    assert got[3] == [("bids.1.0", "float_parsing"), ("asks", "list_type")]


def test_first_copy_wins_and_replay_inserts_nothing(spark, tmp_path):
    ex = extracted_df(spark, ROWS)
    empty_raw = spark.createDataFrame([], "id string")
    first = L.land(ex, empty_raw, LOAD, "default")
    rows = {r["source_record_id"]: r for r in first.collect()}
    assert rows["bitcoin"]["extracted_at"].day == 1  # input_seq 1 beats its re-capture
    assert set(rows) == {"bitcoin", "eth", "n1"}
    target = str(tmp_path / "raw")
    L.append_raw(first, target)
    again = L.land(ex, spark.read.parquet(target), LOAD, "default")
    assert again.count() == 0


def test_landing_does_not_depend_on_partitioning(spark):
    ex = extracted_df(spark, ROWS)
    empty_raw = spark.createDataFrame([], "id string")
    a = sorted(r["id"] for r in L.land(ex, empty_raw, LOAD, "d").collect())
    b = sorted(r["id"] for r in L.land(ex.repartition(7, "input_seq"), empty_raw, LOAD, "d").collect())
    assert a == b


def test_validation_agrees_with_landed_rows_for_recaptures(spark, sf001):
    """A re-capture has the same content address as its landed row, so it must get the same validity.

    Rows with a boolean are left out: most of them landed when booleans did not yet pass as numbers.
    """
    from tidemark.sources.tables import raw_records, read_table

    batch = read_table(spark, sf001, "extracted_records").where(~F.col("payload").rlike(r":\s*(true|false)\b"))
    prepared = L.prepare(batch, "d").select(
        "id", "is_valid", F.to_json("validation_errors").alias("errors"), "schema_name")
    landed = raw_records(spark, sf001).select(
        "id", F.col("is_valid").alias("landed_valid"), F.to_json("validation_errors").alias("landed_errors"),
        F.col("schema_name").alias("landed_schema"))
    both = prepared.join(landed, "id")
    assert both.count() > 100
    differ = both.where((F.col("is_valid") != F.col("landed_valid")) | (F.col("errors") != F.col("landed_errors"))
                        | ~F.col("schema_name").eqNullSafe(F.col("landed_schema")))
    assert differ.count() == 0


def test_strict_runs_refuse_a_conflicting_batch_id(spark):
    import pytest

    ex = extracted_df(spark, ROWS)
    assert [r["input_seq"] for r in L.batch_id_conflicts(ex, "own-batch").collect()] == [10, 11]
    with pytest.raises(L.BatchIdConflict):
        L.require_single_batch(ex, "run-7")
    L.require_single_batch(ex.where("input_seq < 10"), "own-batch")


def test_identity_check_finds_changed_rows_only(spark):
    rows = [raw_row("s", "e", '{"a": 1.0, "b": [2]}', extracted_at=t(2026, 1, 5), source_record_id=str(i)) for i in range(4)]
    landed = L.with_record_id(raw_df(spark, rows).drop("id"))
    number = F.col("source_record_id")
    moved = (landed.withColumn("payload", F.when(number == "1", '{"b":[2],"a":1.0}').when(number == "2", "[1]").otherwise(F.col("payload")))
             .withColumn("id", F.when(number == "3", F.upper("id")).otherwise(F.col("id")))
             .withColumn("batch_id", F.lit("other")).drop("payload_hash"))
    ids = {r["source_record_id"]: r["id"] for r in moved.collect()}
    found = {r["id"] for r in L.identity_check(moved).where("mismatched").collect()}
    assert found == {ids["2"], ids["3"]}


def test_a_batch_is_computed_once_while_it_lands(spark, tmp_path):
    """Records can be costly to form, so dividing a batch from its breaching records must not form them again."""
    formed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def payload(i):
        formed.add(1)
        return '{"id": "a%d", "name": "A"}' % i if i else "[]"

    batch = spark.range(4).select(
        F.col("id").alias("input_seq"), F.lit("coingecko").alias("source"), F.lit("asset_platforms_list").alias("entity"),
        payload.asNondeterministic()("id").alias("payload"), F.lit("2026-01-01").cast("timestamp").alias("extracted_at"),
        F.lit(None).cast("timestamp").alias("observed_at"), F.col("id").cast("string").alias("source_record_id"),
        F.lit(None).cast("string").alias("batch_id"))
    raw = spark.createDataFrame([], L.RAW_SCHEMA)
    tagged = L.land_batch(batch, raw, str(tmp_path), dt.datetime(2026, 1, 2), "b")
    assert tagged.where("inserted and is_valid and batch_id = 'b'").count() == 3
    refused = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert [(r.input_seq, r.payload, r.batch_id, r.breaches) for r in refused] == [(0, "[]", None, ["payload"])]
    assert formed.value == 4
