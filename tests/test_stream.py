import datetime as dt

from helpers import FETCH, bars, days
from sigmaflow.operators import prices as px
from sigmaflow.streaming import derived
from sigmaflow.streaming.price_store import PriceStore, start_price_stream


def test_stream_merges_batches_in_any_order_across_restarts(spark, scratch):
    d = days(6)
    late = FETCH + dt.timedelta(days=40)
    first = bars(spark, [("AAA", x, c, 1) for x, c in zip(d, [100, 101, 102, 103, 104, 105])])
    # A restated download arrives before an older one, and a crash day is replaced.
    second = bars(spark, [("AAA", x, c, 2, late) for x, c in zip(d[2:], [51.0, 40.0, 52.0, 52.5])])
    other = bars(spark, [("BBB", x, c, 3) for x, c in zip(d, [10, 11, 12, 13, 14, 15])])
    store = PriceStore(spark, f"{scratch}/store", buckets=4,
                       derived={"alerts": derived.alerts, "realized_vol": derived.realized_vol})

    def run():
        q = start_price_stream(spark, f"{scratch}/landing", store, f"{scratch}/ckpt",
                               max_files_per_trigger=1)
        q.awaitTermination()

    second.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run()
    first.unionByName(other).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run()
    run()  # restarting with nothing new changes nothing

    want = px.prices(first.unionByName(second).unionByName(other))
    got = store.prices().select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    alerts = {(r.ticker, r.date) for r in store.table("alerts").collect()}
    assert alerts == {(r.ticker, r.date) for r in want.where("abs(log_return) > 0.1").collect()}


def test_stream_survives_a_failed_micro_batch(spark, scratch):
    import os
    d = days(5)
    b = bars(spark, [("AAA", x, c, 1) for x, c in zip(d, [100, 120, 90, 95, 99])])
    flag = os.path.join(scratch.replace("file:", ""), "failed-once")
    os.makedirs(os.path.dirname(flag), exist_ok=True)

    def fragile_alerts(prices):
        # Fails the first time it runs, after the prices version was written.
        if not os.path.exists(flag):
            open(flag, "w").close()
            raise RuntimeError("lost the executor")
        return derived.alerts(prices)

    store = PriceStore(spark, f"{scratch}/store", buckets=4, derived={"alerts": fragile_alerts})
    b.coalesce(1).write.parquet(f"{scratch}/landing")

    def run():
        q = start_price_stream(spark, f"{scratch}/landing", store, f"{scratch}/ckpt")
        q.awaitTermination()

    try:
        run()
    except Exception:
        pass
    assert store.prices().isEmpty()  # nothing was committed by the failed batch
    run()
    want = px.prices(b)
    got = store.prices().select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert store.table("alerts").count() == want.where("abs(log_return) > 0.1").count()


def test_a_download_in_parts_gives_the_same_table(spark, scratch):
    d = days(7)
    late = FETCH + dt.timedelta(days=40)
    old = bars(spark, [("AAA", x, c, 1) for x, c in zip(d, [100, 101, 102, 103, 104, 105, 106])])
    # The second part brings a bar without close: its return and the next day's are undefined
    # there, so the older download holds both keys again.
    one = bars(spark, [("AAA", d[k], c, 2, late) for k, c in [(0, 50.0), (2, 51.0), (4, 52.0), (5, 53.0)]])
    two = bars(spark, [("AAA", d[k], c, 2, late) for k, c in [(1, 50.5), (3, None), (6, 53.5)]])
    store = PriceStore(spark, f"{scratch}/store", buckets=4, derived={"alerts": derived.alerts})
    assert store.table("alerts").isEmpty()  # nothing has arrived
    for epoch, part in enumerate([one, old, two, two]):
        store.merge_batch(part, epoch)
    want = px.prices(old.unionByName(one).unionByName(two))
    got = store.prices().select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.date for r in got.where("close >= 100").collect()} == {d[3], d[4]}
    assert store.table("alerts").isEmpty()  # no day moves by more than a tenth


def test_reads_touch_only_current_versions(spark, scratch):
    d = days(4)
    store = PriceStore(spark, f"{scratch}/store", buckets=1)
    for epoch in range(3):
        store.merge_batch(bars(spark, [("AAA", x, 100 + k, epoch) for k, x in enumerate(d)]), epoch)
    files = store.prices().inputFiles()
    assert files and all("epoch=2" in f for f in files)
