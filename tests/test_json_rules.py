"""What counts as one JSON value, an object, and an object with a text id (texts made up for the test)."""

from gensight.functions.jsontext import has_string_field, is_json_object, is_json_value

# text: is it one value, an object, an object with a non-empty text in msgid
TEXTS = {
    '{"msgid":"a"}': (True, True, True),
    ' {"msgid":"a","msgid":"b"} ': (True, True, True),
    '{"msgid":5,"msgid":5}': (True, True, False),
    '{"msgid":5}': (True, True, False),
    '{"msgid":""}': (True, True, False),
    '{"msgid":null,"x":[1,{"msgid":"a"}]}': (True, True, False),
    '{"msgid":"a"},"after the value":0} junk': (False, False, None),
    '{"msgid":"a"} junk': (False, False, None),
    '{"msgid":"a"},{"msgid":"b"}': (False, False, None),
    '{"msgid":"a"': (False, False, None),
    '1] [2': (False, False, None),
    '[1, 2]': (True, False, False),
    '"text"': (True, False, False),
    "": (False, False, None),
    None: (False, False, None),
}


def test_json_rules(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select(
        "t", is_json_value("t"), is_json_object("t"), is_json_object("t") & has_string_field("t", "msgid"))
    got = {r[0]: tuple(r)[1:] for r in rows.collect()}
    assert got == {t: (value, obj, bool(named)) for t, (value, obj, named) in TEXTS.items()}
