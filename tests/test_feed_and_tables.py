"""Feed decoding, status coding, keyed tables, dimensions and old-format records."""

import datetime as dt

from gensight.operators import dimensions, status
from gensight.sources.feed import with_text
from gensight.sources.keyed import KeyedTable, compact, current_version
from tests.rows import feed, feed_row

T = 1743000000000


def test_status_log_codes_and_owner(spark):
    rows = [feed_row("status", 0, i, f"k{i}", {"rpi": "hub-gs-1", "msgid": f"hub-gs-1-{T + i}-status",
                                               "status": s}, T + i)
            for i, s in enumerate(["online", "offline", "Online", " offline", "unknown"])]
    rows.append(feed_row("status", 1, 9, "k9", {"rpi": "hub-gs-1", "msgid": f"hub-gs-1-{T}-status",
                                                "status": "offline"}, T + 100))
    owners = spark.createDataFrame([("hub-gs-1", "u1")], "rpi string, userid string")
    got = {r["msgid"]: (r["time"], r["status"], r["messenger"], r["userid"])
           for r in status.status_rows(with_text(feed(spark, rows)), owners).collect()}
    assert got[f"hub-gs-1-{T}-status"] == (T, 0, "offline", "u1")
    assert [got[f"hub-gs-1-{T + i}-status"][1] for i in range(1, 5)] == [0, None, None, None]


def test_keyed_table_last_write_wins_and_replay_changes_nothing(spark, out):
    kt = KeyedTable(spark, f"{out}/kt", ["k"], ["t"])
    a = spark.createDataFrame([("x", 1, "old"), ("y", 1, "y1")], "k string, t bigint, v string")
    b = spark.createDataFrame([("x", 2, "new"), ("y", 0, "stale")], "k string, t bigint, v string")
    kt.upsert(a)
    kt.upsert(b)
    first = sorted(tuple(r) for r in kt.read().collect())
    assert first == [("x", 2, "new"), ("y", 1, "y1")]
    kt.upsert(a)
    kt.upsert(b)
    assert sorted(tuple(r) for r in kt.read().collect()) == first
    gone = spark.createDataFrame([("x", 3, None, True)], "k string, t bigint, v string, g boolean")
    kt.upsert(gone, deleted="g")
    assert sorted(tuple(r) for r in kt.read().collect()) == [("y", 1, "y1")]


def test_compaction_switches_readers_after_the_write(spark, out):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    assert current_version(spark, f"{out}/c") is None
    first = compact(spark, rows, f"{out}/c")
    assert current_version(spark, f"{out}/c") == first
    second = compact(spark, rows.union(rows), f"{out}/c")
    assert second != first and current_version(spark, f"{out}/c") == second
    assert spark.read.parquet(first).count() == 1


def test_date_list_excludes_the_start(spark):
    days = [r["date"] for r in dimensions.date_list(spark).collect()]
    assert days[0] == dt.date(2020, 4, 2) and days[-1] == dt.date(2020, 7, 10) and len(days) == 100


def test_city_ids_are_dense_and_layout_independent(spark):
    feats = [("Feature", (f"RG-{i:02d}", f"n{i}", f"N{i}", "t", "Province"), "{}") for i in (5, 3, 9, 3)]
    df = spark.createDataFrame(
        feats, "type string, properties struct<id:string,name:string,NAME_ENG:string,TYPE:string,TYPE_ENG:string>,"
               " geometry string")
    one = dimensions.city_dimension(df.repartition(3)).orderBy("id").collect()
    two = dimensions.city_dimension(df.coalesce(1)).orderBy("id").collect()
    assert [(r["id"], r["amcahrtid"]) for r in one] == [(0, "RG-03"), (1, "RG-05"), (2, "RG-09")]
    assert one == two


def test_compaction_in_place_bounds_reads_and_keeps_content(spark, out):
    kt = KeyedTable(spark, f"{out}/kt", ["k"], ["t"])
    for i in range(3):
        kt.upsert(spark.createDataFrame([("a", i, f"v{i}"), (f"k{i}", 0, "x")], "k string, t bigint, v string"))
    gone = spark.createDataFrame([("k0", 9, None, True)], "k string, t bigint, v string, g boolean")
    kt.upsert(gone, deleted="g")
    before = sorted(tuple(r) for r in kt.read().collect())
    base = kt.compact_in_place()
    assert kt.latest_base() == base
    assert sorted(tuple(r) for r in kt.read().collect()) == before
    kt.upsert(spark.createDataFrame([("a", 1, "older")], "k string, t bigint, v string"))
    kt.upsert(spark.createDataFrame([("a", 5, "newer")], "k string, t bigint, v string"))
    after = dict((r["k"], r["v"]) for r in kt.read().collect())
    assert after == {"a": "newer", "k1": "x", "k2": "x"}


def test_increments_with_compaction_equal_plain_upserts(spark, out):
    plain = KeyedTable(spark, f"{out}/p", ["k"], [])
    compacted = KeyedTable(spark, f"{out}/c", ["k"], [])
    for epoch in range(5):
        rows = spark.createDataFrame([("a", f"e{epoch}", epoch == 3), (f"k{epoch}", "x", False)],
                                     "k string, v string, g boolean")
        plain.upsert_increment(rows, epoch, deleted="g", compact_every=None)
        compacted.upsert_increment(rows, epoch, deleted="g", compact_every=1)
        if epoch == 2:
            compacted.upsert_increment(rows, epoch, deleted="g", compact_every=1)  # a replayed epoch
        assert sorted(map(tuple, compacted.read().collect())) == sorted(map(tuple, plain.read().collect()))
    assert compacted.latest_base() == 9
