"""Every job runs on the copy of the tables with nulls, repeated rows and repeated keys, and keeps its key unique."""

import pytest

from tidemark import jobs

KEYS = {
    "stage_coins": ["coin_id"], "stage_asset_platforms": ["asset_platform_id"],
    "stage_global_market": ["source_record_id", "extracted_at"], "stage_global_defi": ["source_record_id", "extracted_at"],
    "stage_coin_markets": ["coin_id", "observed_at"], "stage_coin_ohlc": ["coin_id", "vs_currency", "observed_at"],
    "stage_market_chart": ["coin_id", "vs_currency", "interval", "observed_at"],
    "stage_tickers": ["exchange_id", "symbol", "observed_at"], "stage_order_books": ["exchange_id", "symbol", "observed_at"],
    "stage_daily_prices": ["raw_record_id"], "stage_csv_ohlcv": ["raw_record_id"], "stage_macro_series": ["raw_record_id"],
    "ohlc_daily_rollup": ["coin_id", "vs_currency", "observed_at"], "mart_coins": ["coin_id"],
    "mart_order_books": ["exchange_id", "symbol", "observed_at"], "mart_curated_assets": ["internal_asset_id"],
    "mart_curated_platforms": ["internal_asset_platform_id"], "mart_provider_mappings": ["line_no"],
    "asset_identity_join": None, "envelope_check": ["input_seq", "field"], "payload_validate": ["input_seq"],
    "payload_hash": ["input_seq"], "raw_record_id": ["input_seq"], "idempotent_append": ["id"],
    "land_extracted_records": ["id"], "route_by_entity": ["source", "entity", "extracted_date"],
    "entity_run_summary": ["source", "entity", "batch_id"], "source_run_summary": ["source"],
    "validation_error_report": None, "completion_gate": ["source", "entity"],
    "request_grid": ["coin_id", "vs_currency"], "response_error_split": ["response_id"],
    "response_list_explode": ["response_id", "position"], "response_object_unwrap": ["response_id"],
    "response_keyed_explode": ["response_id", "trading_date"], "page_cutoff": ["response_id"],
    "market_snapshot_records": ["response_id", "position"], "ohlc_array_records": ["response_id", "position"],
    "market_chart_align": ["response_id", "timestamp_ms"], "ticker_records": ["response_id"],
    "order_book_records": ["response_id"], "capture_api_responses": None, "market_universe": ["line_no"],
    "mapped_provider_ids": ["provider_asset_id"], "csv_contract_scan": ["file_id", "row_number", "header"],
    "csv_header_check": ["file_id"], "csv_filename_identity": ["file_id"], "csv_header_identity": ["file_id"],
    "csv_row_envelope": ["file_id", "row_number"], "csv_row_checks": ["file_id", "row_number", "error"],
    "csv_backfill_window": ["file_id", "row_number"], "import_csv_files": ["id"],
    "import_change_records": ["db_file", "id"], "prune_audit_log": ["line_no"], "check_not_null": None,
    "check_unique": ["value"], "check_unique_grain": ["symbol", "trading_date"],
    "check_accepted_values": ["column", "value"], "check_expression": None, "run_data_checks": ["model", "check"],
    "coin_monthly_summary": ["coin_id", "vs_currency", "month"], "daily_volume_rank": ["coin_id", "vs_currency", "observed_at"],
    "daily_close_change": ["coin_id", "vs_currency", "observed_at"], "ticker_hourly_buckets": ["exchange_id", "symbol", "hour"],
    "widest_spreads_top_k": ["rank"], "approx_distinct_instruments": ["source", "entity", "extracted_date"],
    "ticker_spread_quantiles": ["exchange_id", "symbol"], "ohlcv_daily": ["coin_id", "vs_currency", "observed_at"],
    "land_api_responses": ["id"], "capture_run_summary": ["source", "entity"], "refresh_on_completion": ["mart"],
    "merge_change_stores": ["source", "entity", "id"], "ticker_range_check": ["exchange_id", "symbol", "observed_at"],
    "daily_candle_versions": ["coin_id", "vs_currency", "observed_at", "known_from"],
    "candle_price_check": ["coin_id", "vs_currency", "observed_at", "exchange_id", "symbol"],
    "coin_move_correlation": ["vs_currency", "coin_a", "coin_b"], "instruments_by_month": ["source", "entity", "month"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    rows = df.collect()
    key = KEYS[name]
    if key:
        seen = [tuple(r[c] for c in key) for r in rows]
        assert len(seen) == len(set(seen)), f"{name}: repeated key"
