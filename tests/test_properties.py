"""Properties: the content hash ignores key order and spacing; results do not depend on partitioning."""

import hashlib
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.plans import marts as M
from tidemark.plans import staging as S
from tidemark.sources.tables import raw_records

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.text(max_size=5), inner, max_size=3)),
                      max_leaves=8)
objects = st.lists(st.dictionaries(st.text(max_size=6), values, max_size=5), min_size=20, max_size=20)


def _shuffled(value, rng):
    if isinstance(value, dict):
        items = list(value.items())
        rng.shuffle(items)
        return {k: _shuffled(v, rng) for k, v in items}
    if isinstance(value, list):
        return [_shuffled(v, rng) for v in value]
    return value


@settings(max_examples=5, deadline=None)
@given(objects)
def test_hash_ignores_key_order_and_spacing(spark, docs):
    rng = random.Random(7)
    rows = [(json.dumps(d), json.dumps(_shuffled(d, rng), indent=1)) for d in docs]
    got = spark.createDataFrame(rows, "a string, b string").select(
        J.payload_hash(F.col("a")).alias("ha"), J.payload_hash(F.col("b")).alias("hb")).collect()
    for (a, _), r in zip(rows, got):
        want = hashlib.sha256(json.dumps(json.loads(a), sort_keys=True, separators=(",", ":"),
                                         ensure_ascii=False).encode()).hexdigest()
        assert r["ha"] == r["hb"] == want


def test_models_do_not_depend_on_partitioning(spark, sf001):
    raw = raw_records(spark, sf001)
    shuffled = raw.repartition(13, "payload")
    for build in (S.stage_tickers, S.stage_coin_ohlc, M.daily_candles, M.ohlcv_daily):
        a, b = build(raw), build(shuffled)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0
