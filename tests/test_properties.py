"""Property tests: equivalences that hold for any input of the given shape."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gensight.functions.jsontext import row_json
from gensight.functions.values import decimal_value, whole_number
from gensight.operators.readings import run_pairs
from gensight.plans import faults as fault_jobs
from gensight.schemas import STATUS_MESSAGE
from gensight.sources.feed import decode
from tests.conftest import data_dir
from tests.rows import telemetry

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.integers(-10**13, 10**13).map(str), st.sampled_from(["0", "0.0", "nan", "", "x", " 5 "]))
sensor_ids = st.sampled_from(["g01opetb", "g01opete", "g01eleia", "g01envtw"])


@st.composite
def messages(draw):
    n = draw(st.integers(1, 12))
    out = []
    for i in range(n):
        ids = draw(st.lists(sensor_ids, unique=True, max_size=4))
        data = [(s, draw(values)) for s in ids]
        out.append((f"m{i}", "s-1-r", "g1", draw(st.integers(0, 10**13)), "operation",
                    [{"id": a, "v": b} for a, b in data], 1))
    return out


@SETTINGS
@given(rows=messages())
def test_row_local_pairing_equals_self_join(spark, rows):
    df = telemetry(spark, rows)
    got = sorted(tuple(r) for r in run_pairs(df).collect())
    ex = df.select("msgid", "sessionid", "rpi", "time", F.explode("data").alias("r"))
    num = whole_number(decimal_value(F.col("r.v")))
    tb = ex.where(F.col("r.id") == "g01opetb").select("msgid", "sessionid", "rpi", "time", num.alias("g01opetb"))
    te = ex.where(F.col("r.id") == "g01opete").select("msgid", num.alias("g01opete"))
    joined = tb.join(te, "msgid").select(F.col("msgid").alias("id"), "sessionid", "rpi", "g01opetb", "g01opete", "time")
    assert got == sorted(tuple(r) for r in joined.collect())


text = st.one_of(st.none(), st.text(max_size=12))


@SETTINGS
@given(rows=st.lists(st.tuples(text, text, text, text), min_size=1, max_size=10))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, STATUS_MESSAGE)
    enc = df.select(row_json(df).alias("value_text"))
    dec = enc.select(decode("value_text", STATUS_MESSAGE).alias("m")).select("m.*")
    assert sorted(map(tuple, dec.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_consecutive_exports_partition_the_rows(spark, out):
    base = data_dir("sf0.01")
    all_faults = fault_jobs.faults(spark, base)
    times = sorted(r["time"] for r in all_faults.select("time").collect())
    first_mark = times[len(times) // 3]
    a = fault_jobs.export_new_faults(spark, base, out, mark_ms=first_mark)
    b = fault_jobs.export_new_faults(spark, base, out, mark_ms=None)
    c = fault_jobs.export_new_faults(spark, base, out, mark_ms=None)
    keys_a = {(r["msgid"], r["pos"]) for r in a.collect()}
    assert keys_a == {(r["msgid"], r["pos"]) for r in all_faults.where(F.col("time") > first_mark).collect()}
    assert b.count() == 0 and c.count() == 0
