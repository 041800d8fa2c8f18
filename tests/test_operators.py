"""Operators checked against brute-force forms on small built rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gensight.functions.ids import embedded_number, stable_id, text_before_last_two
from gensight.functions.jsontext import has_string_field, is_json_object
from gensight.functions.values import decimal_value
from gensight.operators.ranking import rank_desc
from gensight.operators.sequences import label_islands, with_neighbour


def test_decimal_value(spark):
    # made-up reading texts, some deliberately unreadable
    cases = [("1", 1.0), ("-2.5", -2.5), (" 47.1 ", 47.1), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0),
             ("+3", 3.0), ("", None), ("nan", None), ("NaN", None), ("Infinity", None), ("inf", None),
             ("1,5", None), ("1.5d", None), ("0x10", None), ("err", None), ("-", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(decimal_value("v")).collect()]
    assert got == [e for _, e in cases]


def test_ids_parse_from_the_right(spark):
    df = spark.createDataFrame([("hcm-gs-0000125-1743000000000-status",), ("g1-12x-status",),
                                ("nodash",), ("a-1-r",)], "m string")
    got = df.select(embedded_number("m"), text_before_last_two("m")).collect()
    assert [tuple(r) for r in got] == [(1743000000000, "hcm-gs-0000125"), (None, "g1"), (None, None), (1, "a")]


def test_stable_id_separates_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "null")], "x string, y string")
    ids = [r[0] for r in df.select(stable_id("x", "y")).collect()]
    assert len(set(ids)) == 3


def test_json_object_checks(spark):
    # made-up payloads, including broken ones on purpose
    cases = [('{"msgid": "m1"}', True, True), ('{"msgid": ""}', True, False), ('{"msgid": 12}', True, False),
             ('{"rpi": "a"', False, False), ("not json", False, False), ("", False, False),
             ('[{"msgid": "m"}]', False, False), ('{"msgid": "m"} tail', False, False),
             (' {"MSGID": "m"} ', True, False)]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "t string")
    got = [tuple(r) for r in df.select(is_json_object("t"), is_json_object("t") & has_string_field("t", "msgid")).collect()]
    assert got == [(o, g) for _, o, g in cases]


def _sequence_rows(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot key holding most rows, spread over many one-hour buckets
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(1, 5)}"
        rows.append((key, rnd.randint(0, 40 * 3_600_000), f"m{i:04d}"))
    return spark.createDataFrame(rows, "k string, t bigint, m string")


def test_with_neighbour_matches_plain_window(spark):
    df = _sequence_rows(spark)
    w = Window.partitionBy("k").orderBy("t", "m")
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        got = with_neighbour(df, ["k"], ["t", "m"], "t", ["m", "t"], direction=direction)
        got = {(r["m"], r["_nb"]["m"] if r["_nb"] else None) for r in got.collect()}
        want = {(r["m"], r["n"]) for r in df.select("m", fn("m").over(w).alias("n")).collect()}
        assert got == want


def test_label_islands_matches_running_sum(spark):
    df = _sequence_rows(spark)
    quiet = 1_800_000
    prev = with_neighbour(df, ["k"], ["t", "m"], "t", ["t"], name="_p", keep_bucket=True)
    starts = F.col("_p").isNull() | ((F.col("t") - F.col("_p.t")) > quiet)
    got = label_islands(prev, ["k"], ["t", "m"], "t", starts, name="_i")
    got_groups = {}
    for r in got.collect():
        got_groups.setdefault((r["k"], r["_i"]["t"], r["_i"]["m"]), set()).add(r["m"])
    w = Window.partitionBy("k").orderBy("t", "m")
    b = df.withColumn("_pt", F.lag("t").over(w))
    b = b.withColumn("_s", F.when(F.col("_pt").isNull() | (F.col("t") - F.col("_pt") > quiet), 1).otherwise(0))
    b = b.withColumn("_g", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = {}
    for r in b.collect():
        want.setdefault((r["k"], r["_g"]), set()).add(r["m"])
    assert sorted(map(sorted, got_groups.values())) == sorted(map(sorted, want.values()))


def test_rank_desc_matches_sql_rank(spark):
    rnd = random.Random(3)
    rows = [(f"u{i}", rnd.choice([0, 0, 0, 5, 7, 7, 100, rnd.randint(0, 1000)])) for i in range(300)]
    rows.append(("none", None))
    df = spark.createDataFrame(rows, "u string, v bigint")
    got = {r["u"]: r["rank"] for r in rank_desc(df, "v", buckets=8).collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last())
    want = {r["u"]: r["r"] for r in df.select("u", F.rank().over(w).alias("r")).collect()}
    assert got == want
