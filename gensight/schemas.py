"""Message and table schemas.

Column names follow the device protocol and the keyed tables, misspellings
included (``insatll``, ``adress``, ``amcahrtid``, ``hal_year``): devices and
downstream readers use exactly these names.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

READING = T.StructType([T.StructField("id", S), T.StructField("v", S)])

# Landed device-message table: one row per write, later landed_ms wins.
TELEMETRY = T.StructType([
    T.StructField("msgid", S),
    T.StructField("sessionid", S),
    T.StructField("rpi", S),
    T.StructField("time", L),
    T.StructField("type", S),
    T.StructField("data", T.ArrayType(READING)),
    T.StructField("landed_ms", L),
])

# A telemetry message as devices publish it (readings as text maps).
TELEMETRY_MESSAGE = T.StructType([
    T.StructField("rpi", S),
    T.StructField("time", L),
    T.StructField("type", S),
    T.StructField("msgid", S),
    T.StructField("sessionid", S),
    T.StructField("data", T.ArrayType(T.MapType(S, S))),
])

# A status message; it carries no time field.
STATUS_MESSAGE = T.StructType([
    T.StructField("rpi", S),
    T.StructField("type", S),
    T.StructField("msgid", S),
    T.StructField("status", S),
])

# Raw broker records as landed.
FEED = T.StructType([
    T.StructField("topic", S),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", L),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

GENSET = T.StructType([
    T.StructField("msgid", S),
    T.StructField("userid", S),
    T.StructField("insatll", L),
    T.StructField("city", T.ShortType()),
    T.StructField("size", T.ShortType()),
    T.StructField("type", T.ShortType()),
    T.StructField("time", L),
])

OWNER = T.StructType([
    T.StructField("msgid", S),
    T.StructField("generator_id", S),
    T.StructField("name", S),
    T.StructField("city", T.ShortType()),
    T.StructField("adress", S),
    T.StructField("company", S),
    T.StructField("phone", S),
    T.StructField("mail", S),
    T.StructField("sex", T.BooleanType()),
    T.StructField("type", T.ShortType()),
    T.StructField("time", L),
])

# The six electrical sensors, in table-column order.
ELECTRICAL_SENSORS = ["g01eleia", "g01eleib", "g01eleic", "g01elevab", "g01eles", "g01elef"]

# Order of the prediction feature vector: shaft reading (f) before s.
FEATURE_ORDER = ["g01eleia", "g01eleib", "g01eleic", "g01elevab", "g01elef", "g01eles"]

# Old flat-format sensor fields, as written by old devices.
LEGACY_SENSOR_FIELDS = [
    "C_O2", "C_H2S", "C_CH4", "T_H2O", "T_Machine", "T_Evironment", "P_Oil",
    "P_Tank", "U_AB", "I_A", "I_B", "I_c", "Veclovity", "Momen",
]

RUN_BEGIN = "g01opetb"
RUN_END = "g01opete"
WATER_TEMPERATURE = "g01envtw"
SHAFT = "g01elef"
