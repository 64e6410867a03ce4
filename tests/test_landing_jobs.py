"""Landing jobs run twice on one folder, and odd rows that must not stop a run."""

from collections import Counter

import pytest

from builders import extracted_df, t
from tidemark import jobs
from tidemark.functions.json import payload_hash
from tidemark.functions.time import parse_iso_instant
from tidemark.operators import landing as L
from tidemark.plans import marts as M
from tidemark.sources.tables import raw_records, read_table


@pytest.mark.parametrize("job", [jobs.land_extracted_records, jobs.import_csv_files])
def test_a_second_run_on_the_same_folder_inserts_nothing(spark, sf0001, tmp_path, job):
    run = str(tmp_path / "run")
    first = job(spark, sf0001, run).count()
    assert first > 0
    assert job(spark, sf0001, run).count() == 0
    assert L.read_landed(spark, f"{run}/raw").count() == first


def test_a_stream_job_goes_on_where_it_stopped(spark, sf0001, tmp_path):
    run = str(tmp_path / "run")
    first = jobs.stream_landing(spark, sf0001, run).count()
    assert first > 0
    assert jobs.stream_landing(spark, sf0001, run).count() == first


def test_captured_responses_can_be_landed_once(spark, sf0001, tmp_path):
    captured = jobs.capture_api_responses(spark, sf0001)
    nothing = spark.createDataFrame([], L.RAW_SCHEMA)
    run, load_time = str(tmp_path / "run"), t(2026, 5, 1)
    assert L.land_batch(captured, nothing, run, load_time, "capture").where("inserted").count() > 0
    assert L.land_batch(captured, nothing, run, load_time, "capture").where("inserted").count() == 0


def test_odd_payloads_are_hashed_or_refused_but_never_fail(spark):
    # made up: a lone surrogate, a number that is not JSON, nesting beyond any real payload
    texts = ['{"a": "\\ud800"}', '{"a": NaN}', '{"a":' * 100_000, '{"a": 1}']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, payload string")
    got = [r["h"] for r in rows.select("i", payload_hash("payload").alias("h")).orderBy("i").collect()]
    assert [h is not None for h in got] == [True, False, False, True]


def test_a_line_feed_at_the_end_matches_nothing(spark):
    rows = extracted_df(spark, [(1, "ccxt\n", "ticker", '{"a": 1}', t(2026, 1, 1), None, "x", None)])
    assert [r["field"] for r in L.envelope_check(rows).collect()] == ["source"]
    day = spark.createDataFrame([("2026-01-05\n",), ("2026-01-05",)], "t string")
    assert [r[0] is None for r in day.select(parse_iso_instant("t")).collect()] == [True, False]


def test_landing_rebuilds_the_daily_mart_over_old_and_new_rows(spark, sf0001, tmp_path):
    run = str(tmp_path / "run")
    first = jobs.land_and_refresh(spark, sf0001, run)
    raw = raw_records(spark, sf0001)
    new = L.land(read_table(spark, sf0001, "extracted_records"), raw, jobs.LOAD_TIME, jobs.DEFAULT_BATCH_ID)
    want = M.ohlcv_daily(raw.select(*L.RAW_COLUMNS).unionByName(new)).select(*first.columns)
    assert Counter(first.collect()) == Counter(want.collect())
    assert Counter(jobs.land_and_refresh(spark, sf0001, run).collect()) == Counter(first.collect())


def test_summaries_of_the_stream_add_up_to_those_of_one_run(spark, sf0001, tmp_path):
    got = jobs.stream_landing_summaries(spark, sf0001, str(tmp_path / "run"))
    want = jobs.entity_run_summary(spark, sf0001).select(*got.columns)
    assert Counter(got.collect()) == Counter(want.collect())
