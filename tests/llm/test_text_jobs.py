"""Text operators on small tables with nulls, ties, repeats and clashing column names."""

import numpy as np

import corpus_pipeline
from gensight.llm import components, exact_copies, near_copies, near_vectors, packing, url_rules

LONG = " ".join(f"word{k}" for k in range(60))


def _docs(spark, texts):
    # the last columns have the names of results
    return spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, keep_id int, id string")


def test_exact_copies(spark):
    got = exact_copies.exact_copies(_docs(spark, ["a b", "a  b", None, " ", "c", "ab", ""])).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 3), (1, 1, 3), (2, 3, 3), (3, 3, 3), (4, 4, 1), (5, 1, 3), (6, 3, 3)]
    assert exact_copies.exact_copies(_docs(spark, ["a"]).limit(0)).count() == 0


def test_near_copies(spark):
    texts = [LONG, LONG.upper(), LONG + " end", None, "", "one two", "one two", LONG[::-1]]
    got = near_copies.near_copies(_docs(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1), (5, 5, 2), (6, 5, 2),
                                       (7, 7, 1)]


def test_copies_with_null_and_repeated_ids(spark):
    rows = [(None, "alone"), (5, LONG), (5, LONG), (5, LONG), (None, LONG), (7, "other"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(None, None, 1), (5, 5, 4), (5, 5, 4), (5, 5, 4), (None, 5, 4), (7, 7, 1), (None, None, 1)], key=str)
    for copies, drop in ((exact_copies.exact_copies, corpus_pipeline.drop_exact_copies),
                         (near_copies.near_copies, corpus_pipeline.drop_near_copies)):
        assert sorted(map(tuple, copies(docs).collect()), key=str) == want
        kept = drop(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[5], rows[6]], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {50: 50, 51: 50}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 12))
    vectors = [*(base[k % 40] + rng.normal(scale=0.05, size=12) for k in range(200)), base[0], base[0]]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, rows[0][1], None),
             (904, [None] + [1.0] * 11, 0), (905, [], 0)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {r["vec_id"]: r["n_links"] for r in got.collect()}
    unit = np.stack(vectors) / np.linalg.norm(np.stack(vectors), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(202)[:, None] % 2 == np.arange(202) % 2)
    assert links == dict(enumerate((near.sum(axis=1) - 1).tolist())) | {k: 0 for k in range(900, 906)}


def test_packing_places_every_piece_once(spark):
    pieces = spark.createDataFrame([(k, 0, 1 + k * 37 % 90, "x") for k in range(500)],
                                   "doc_id long, piece int, length long, offset string")
    rows = packing.pack(pieces, capacity=100).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert len(rows) == 500 and (rows["offset"] == before).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 100


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://A.com/x/1?q": "a.com/x/", "http://b.a.com/x/": "b.a.com/x/", "http://ba.com/x/": "com/",
            "http://a.com": None, "a.com/x/": None, None: None, "ftp://a.org/x/#y": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    assert got == {k: (rule, "block" if rule == "a.com/x/" else "allow") for k, rule in enumerate(urls.values())}
    assert url_rules.judge(pages, rules.limit(0)).where("rule is not null").count() == 0
