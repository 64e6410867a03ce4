"""Captured responses, CSV files, change stores and the audit log, on small made-up inputs."""

import datetime as dt
import json

from builders import t
from tidemark.sources import audit_log, change_stores

RESPONSE_SCHEMA = ("response_id bigint, source string, entity string, params map<string,string>, page int, "
                   "fetched_at timestamp, status_code int, body string")


def responses(spark, rows):
    full = [(i, src, ent, params, page, t(2026, 1, 5, 12), 200, body)
            for i, (src, ent, params, page, body) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


# made-up delivered files: BOM, CRLF, quoted separators, short and long records, a bad time, a repeated line
OHLCV_HEADER = "timeOpen;timeClose;timeHigh;timeLow;name;open;high;low;close;volume;marketCap;circulatingSupply;timestamp"
OHLCV_ROW = "2026-01-01T00:00:00Z;2026-01-01T23:59:59Z;x;y;\"na;me \"\"q\"\"\";1;2;0.5;1.5;10;20;30;2026-01-01T23:59:59.999Z"
FILES = [
    (1, "ohlcv", "s3://drop/crypto-ohlcv-bit-coin_1-20260301.csv",
     "\ufeff" + OHLCV_HEADER + "\r\n" + OHLCV_ROW + "\r\n\r\n" + OHLCV_ROW + "\r\n" +
     "a;b;c\r\n" + OHLCV_ROW.replace("2026-01-01T23:59:59.999Z", "20260102") + ";extra\r\n" +
     OHLCV_ROW.replace("2026-01-01T23:59:59.999Z", "2026-02-30") + "\r\n"),
    (2, "ohlcv", "s3://drop/Crypto-ohlcv-x-20260301.csv", OHLCV_HEADER + "\n" + OHLCV_ROW + "\n"),
    (3, "ohlcv", "s3://drop/crypto-ohlcv-y-20260301.csv", OHLCV_HEADER.replace(";name", "") + ";extra\n"),
    (4, "fred_series", "s3://drop/m.csv", "observation_date,SER1,SER2\n2026-01-05,1.5,2\n2026-01-12,.,3\n,4,\n"),
    (5, "fred_series", "s3://drop/n.csv", "observation_date\n2026-01-05\n"),
]
FILE_SCHEMA = "file_id bigint, contract string, uri string, content string"


def test_change_records_cursor_slug_and_rejects(spark):
    # made-up change-store rows
    rows = [
        ("r1", "/s/a.sqlite", "green-house", "note", "L1", '{"t": 1}', "2026-01-01T00:00:00Z",
         "2026-01-01T01:00:00Z", None, None, None, None),
        ("r2", "/s/a.sqlite", "green-house", "note", "L2", '{"t": 2}', "2026-01-01T00:00:00Z",
         "2026-01-01 03:00:00", "tablet", None, "", "2026-01-01T03:00:00+00:00"),
        ("r3", "/s/a.sqlite", "green-house", "note", "L3", '{"t": ', "2026-01-01T00:00:00Z",
         "2026-01-01T04:00:00Z", None, None, None, None),
        ("r4", "/s/b.sqlite", "Agent Pipe", "task", "L4", '{"t": 4}', "2026-01-01T00:00:00Z",
         "2026-01-01T05:00:00+00:00", None, None, "[1,2]", None),
        ("r2", "/s/b.sqlite", "Agent Pipe", "note", "L2", '{"t": 2}', "2026-01-01T00:00:00Z",
         "2026-01-01T02:00:00Z", None, None, '{"device": "d"}', None),
    ]
    df = spark.createDataFrame(rows, "id string, db_file string, project_id string, entity string, local_id string, "
                                     "payload_json string, created_at string, updated_at string, source string, "
                                     "captured_at string, metadata_json string, deleted_at string")
    cursor = dt.datetime(2026, 1, 1, 2, tzinfo=dt.timezone.utc)
    got = {(r["db_file"], r["id"]): r for r in change_stores.import_change_records(df, cursor).collect()}
    assert set(got) == {("/s/a.sqlite", "r2")}
    rec = json.loads(got[("/s/a.sqlite", "r2")]["payload"])
    assert got[("/s/a.sqlite", "r2")]["source"] == "green_house"
    assert rec["record"]["metadata"] == {} and rec["payload"] == {"t": 2}
    assert rec["record"]["deleted_at"] == "2026-01-01T03:00:00+00:00"
    rejects = {(r["id"], r["field"]) for r in change_stores.change_record_rejects(df, cursor).collect()}
    assert rejects == {("r3", "payload_json"), ("r4", "metadata_json")}
    everything = change_stores.import_change_records(df, None).collect()
    assert len(everything) == 3


def test_audit_retention(spark):
    now = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
    lines = [
        (0, '{"timestamp": "2026-03-30T00:00:00Z", "success": true}'),
        (1, '{"timestamp": "2026-02-28T00:00:00Z"}'),
        (2, '{"timestamp": "2026-03-01T00:00:00+00:00"}'),       # exactly 30 days: kept
        (3, '{"timestamp": "2026-03-20T00:00:00"}'),              # no zone: dropped
        (4, '{"timestamp": 5}'), (5, ""), (6, "[1]"), (7, '{"timestamp": "2026-03-2'), (8, '{"x": 1}'),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    assert sorted(r["line_no"] for r in audit_log.prune_audit_log(df, now).collect()) == [0, 2]


def test_read_change_stores_from_sqlite_files(spark, tmp_path):
    import sqlite3
    # made-up store file
    db = tmp_path / "store.sqlite"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE records (id TEXT PRIMARY KEY, project_id TEXT, entity TEXT, local_id TEXT, "
                "payload_json TEXT, created_at TEXT, updated_at TEXT, source TEXT, captured_at TEXT, "
                "metadata_json TEXT, deleted_at TEXT)")
    con.execute("INSERT INTO records VALUES ('r1', 'green-house', 'note', 'L1', '{\"a\": 1}', '2026-01-01T00:00:00Z', "
                "'2026-01-01T01:00:00Z', NULL, NULL, NULL, '2026-01-01T02:00:00Z')")
    con.commit()
    con.close()
    rows = change_stores.read_change_stores(spark, str(tmp_path / "*.sqlite")).collect()
    assert len(rows) == 1 and rows[0]["id"] == "r1" and rows[0]["deleted_at"] == "2026-01-01T02:00:00Z"
    records = change_stores.import_change_records(change_stores.read_change_stores(spark, str(tmp_path / "*.sqlite")))
    assert records.collect()[0]["source"] == "green_house"
