"""Text operators against brute force, exact round trips and held-out rows."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gensight.llm import language, main_text, near_copies, packing, personal_data, quality, sentence_pieces
from gensight.llm.crf import ChainCrf

PICK = random.Random(5)


def _text(letters: str, words: int) -> str:
    return " ".join("".join(PICK.choices(letters, k=PICK.randint(2, 7))) for _ in range(words))


def test_marginals_and_best_labels_match_enumeration():
    rng = np.random.default_rng(1)
    model = ChainCrf(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    x, lengths = rng.normal(size=(7, 3)), np.array([4, 1, 2])
    marginals, labels, start = model.marginals(x, lengths), model.decode(x, lengths), 0
    for n in lengths:
        scores = x[start:start + n] @ model.emit
        ways = [[way >> k & 1 for k in range(n)] for way in range(2 ** n)]
        total = np.array([sum(scores[k, y] for k, y in enumerate(w))
                          + sum(model.move[a, b] for a, b in zip(w, w[1:])) for w in ways])
        share = np.exp(total) / np.exp(total).sum()
        assert np.allclose(marginals[start:start + n, 1], share @ np.array(ways))
        assert labels[start:start + n].tolist() == ways[int(total.argmax())]
        start += n


def test_line_features_take_odd_texts():
    texts = ["", "\n", "a", " \n\n ", "é😀\nThe The the|", "x" * 50_000]
    x, lines, size = quality.line_features(texts)
    assert lines.tolist() == [t.count("\n") + 1 for t in texts]
    assert size.tolist() == [len(line) for t in texts for line in t.split("\n")] and np.isfinite(x).all()


def test_plain_spans_match_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(PICK.choices("a@.-+ 1234567890().b%é\n", k=60))
        want = [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text)
                if personal_data._valid(kind, m[0])]
        assert personal_data.in_order(personal_data.plain_spans(text)) == personal_data.in_order(want)


def test_spelled_out_addresses_without_digits_are_redacted():
    # these addresses are made up for the test
    told = ["jane (at) example [dot] org", "jane.doe (at) example.org", "jane [at] example [dot] com",
            "jane at example dot org", "doe[at]example[dot]net", "jane_doe(at)example.com"]
    texts = [f"Please write to {address} if you want to know more about it." for address in told]
    texts.append("They met at the old mill, where a red dot marks the path (at noon) on every map.")
    model = personal_data.train()
    redacted = [personal_data.redact(t, plain + more)
                for t, (plain, more) in zip(texts, personal_data.find(model, texts))]
    assert redacted == ["Please write to [email] if you want to know more about it."] * len(told) + texts[-1:]


def test_languages_on_held_out_text():
    letters = {"one": "abcdef", "two": "defghi", "three": "ghijka"}
    rows = [(_text(own, 30), name) for name, own in letters.items() for _ in range(60)]
    models = language.fit(*map(list, zip(*rows)))
    found = language.identify(models, [_text(own, 12) for own in letters.values()] + ["", "12 !"])
    assert found["lang"].tolist() == [*letters, "und", "und"] and found["rejected"].tolist()[3:] == [True, True]


def test_main_text_leaves_out_what_is_around_the_article():
    page = ("<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<article><h1>A &amp; B</h1><p>First,  long\n sentence of the article.<br>Goes on, here.<p>Second one, "
            "with more.</article><div class='comments'><p>I like it, very much.</p></div><form>Name</form>"
            "<footer>(c) someone, 2020.</footer>")
    assert main_text.extract(page) == ("A & B\n\nFirst, long sentence of the article. Goes on, here.\n\n"
                                       "Second one, with more.")
    assert main_text.extract("") == "" and main_text.extract("<a 'b") == "<a 'b"


def test_main_text_of_pages_named_for_what_is_beside_the_article():
    article, comments = "<h1>Title</h1><p>One sentence, and more of it.</p>", "<p>I like it, very much.</p>" * 9
    for page in (f"<body class='has-sidebar'><div>{article}</div><div id=comments>{comments}</div>",
                 f"<article class='post comments-open'>{article}<div id=comments>{comments}</div></article>",
                 f"<div class='page has-sidebar'><article>{article}</article></div><div class=share>Send it.</div>",
                 f"<div class='no-sidebar'>{article}</div>",
                 f"<main>{article}<ol class=comments><li><article>{comments}</article></ol></main>"):
        assert main_text.extract(page) == "Title\n\nOne sentence, and more of it."


def test_main_text_keeps_short_parts_among_long_paragraphs():
    long = "A clause of this paragraph, with its mark. " * 20
    parts = (f"<h1>Title</h1><p>{long}</p><ul><li>Short item<li>Other</ul><p>{long}</p><table><tr><td>1<td>two</table>"
             f"<blockquote><p>Said so.</p></blockquote><div><div><p>{long}</p></div></div>")
    want = ["Title", long.strip(), "Short item", "Other", long.strip(), "1", "two", "Said so.", long.strip()]
    for page in (f"<article>{parts}</article>", f"<div><div>{parts}</div><div><ul><li>Beside</ul></div></div>", parts):
        assert main_text.extract(f"<body><div><span>Menu</span></div>{page}" if page != parts else page) == "\n\n".join(want)


def test_main_text_chooses_by_ratios_inside_the_article_too(monkeypatch):
    page = ("<body><article><h1>Title</h1><p>One sentence, and more of it, here.</p><div class=rating>Rate this: 4 of 5"
            "</div><div><ul><li>Short</ul></div><p>A second sentence, also here.</p></article>")
    want = ["Title", "One sentence, and more of it, here.", "Short", "A second sentence, also here."]
    assert main_text.extract(page) == "\n\n".join(want)
    boxes = "<main><div>Text without paragraphs, but with marks.</div><div>Short.</div><div>And a third part, long.</div></main>"
    assert main_text.extract(boxes).count("\n\n") == 2
    # with every path scored alike, the rating box stays
    monkeypatch.setattr(main_text, "path_ratio", lambda chars, marks, n: 1.0)
    assert "Rate this" in main_text.extract(page)


def test_very_long_texts_are_scored_and_searched_in_pieces():
    rng = np.random.default_rng(4)
    model = ChainCrf(rng.normal(size=(quality.line_features([""])[0].shape[1], 2)), rng.normal(size=(2, 2)))
    text = "\n".join(_text("abc .,|", PICK.randint(0, 9)) for _ in range(4500))
    x, lines_of, size = quality.line_features([text])
    whole = np.average(model.marginals(x, lines_of)[:, 1], weights=np.maximum(size, 1e-6))
    scores = quality.score_texts(model, ["a", text, "", "\n" * 1_000_000])
    assert abs(scores[1] - whole) < 1e-6 and np.isfinite(scores).all()

    # the numbers and the address are made up for the test
    found = personal_data.train()
    phone, at = "call (312) 555-0142 now", "jane (at) example [dot] org"
    long = "1 2 3 " * 100_000 + phone + " 4 5 6" * 30_000 + f" write to {at} today"
    [(plain, more)] = personal_data.find(found, [long])
    assert {(long[a:b], kind) for a, b, kind in more} >= {("(312) 555-0142", "phone"), (at, "email")}
    chains = [["jane", " ", "at", " ", "12"], [], ["x"]]
    assert np.allclose(personal_data.label_scores(found, chains), personal_data.token_features(chains) @ found.emit,
                       atol=1e-4)


def test_languages_without_labels_and_with_long_texts_only(spark):
    rows = [(k, "abc abd " * 3000 if k % 2 else _text("xyz", 40), "long" if k % 2 else "short") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train(docs).languages == ["long", "short"]
    nothing = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    got = docs.limit(2).select(language.identifier(nothing)("text").alias("f")).select("f.lang", "f.score").collect()
    assert [tuple(r) for r in got] == [("und", 0.0)] * 2


def test_signatures_estimate_multiset_overlap():
    left, right, want = [], [], []
    for _ in range(150):
        a = _text("abcdefg", PICK.choice((3, 30, 400))).split()
        b = [w if PICK.random() > 0.03 else "new" for w in a] + a[:6] * PICK.choice((0, 5))
        left.append(" ".join(a))
        right.append(" ".join(b))
        bags = [Counter(tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))) for t in (a, b)]
        want.append((bags[0] & bags[1]).total() / (bags[0] | bags[1]).total())
    times = near_copies.signatures(*near_copies.shingles(left + right), 300)
    error = (times[:150] == times[150:]).mean(axis=1) - want
    assert abs(error.mean()) < 0.01 and np.sqrt((error ** 2).mean()) < 0.045


def test_signatures_do_not_depend_on_the_texts_beside():
    short = [_text("abcdefg", n) for n in (1, 7, 20, 40, 80) for _ in range(10)]
    long = [_text("abcdefg", 3000) for _ in range(60)]
    beside = near_copies.signatures(*near_copies.shingles(short + long), 110)[:50]
    alone = np.vstack([near_copies.signatures(*near_copies.shingles([t]), 1) for t in short])
    assert (alone == beside).all()


def test_pieces_lead_back_to_the_text():
    own = sentence_pieces.pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " ", "  a  b ", "é😀 z\n\t", "日本語 <s> ▁", *(_text("ab é日", 9) for _ in range(200))]
    for text, (ids, bounds) in zip(texts, own.encode(texts)):
        raw = text.encode()
        assert ids == own.library.encode(text, add_eos=True) and len(bounds) == len(ids) + 1
        assert b"".join(raw[a:b] for a, b in zip(bounds, bounds[1:])) == raw


def test_pieces_of_a_model_with_a_character_map(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    own = sentence_pieces.Pieces(str(path))
    texts = ["".join(PICK.choices("a b ｶﾞé́ﬁ½　 \t日", k=12)) for _ in range(300)]
    for text, (ids, bounds) in zip(texts, own.encode(texts)):
        assert ids == own.library.encode(text, add_eos=True) and (np.diff(bounds) >= 0).all()
    [(ids, bounds)] = own.encode(["x ½ ﬁn"])
    # the half stands for three characters, which all come from its two bytes
    assert {"x ½ ﬁn".encode()[a:b] for a, b in zip(bounds, bounds[1:])} >= {"½".encode()}


def test_piece_fingerprints_match_the_library(spark):
    import hashlib

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentence_pieces.pieces(path).library
    texts = [None, "", "a  b", "日本\n", _text("abc é", 40), "word " * 90_000, "x"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = docs.select("text", sentence_pieces.fingerprinter(path)("text").alias("f")).select("text", "f.*").collect()
    assert len(got) == len(texts)
    for text, n, ids_digest, text_digest, widths in got:
        ids = library.encode(text or "", add_eos=True)
        want = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        assert (n, [ids_digest, text_digest], sum(widths)) == (len(ids), want, len((text or "").encode()))


def test_compiled_map_normalises_as_the_library_does():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True,
                                                    escape_whitespaces=True, remove_extra_whitespaces=True)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    own = sentence_pieces.Normalizer(model.normalizer_spec)
    for _ in range(500):
        text = "".join(PICK.choices("a b ｶﾞé́ﬁ½　 \t", k=12))
        assert own(text)[0] == library.normalize(text)


def test_open_sequences_never_overflow_and_fill_well():
    bins, used = packing.OpenSequences(100, most=8), Counter()
    lengths = [PICK.randint(1, 100) for _ in range(5000)]
    for length in lengths:
        number, offset = bins.place(length)
        assert used[number] == offset and bins.n_open <= 8
        used[number] += length
    assert max(used.values()) <= 100 and len(used) < 1.12 * sum(lengths) / 100


def test_language_sample_takes_the_lowest_draws(spark):
    rows = spark.range(20_000).selectExpr(
        "CASE WHEN id < 30 THEN 'c' WHEN id % 3 = 0 THEN 'b' ELSE 'a' END AS lang",
        "CAST(id % 7 AS string) AS text", "shiftrightunsigned(xxhash64(id), 1) AS draw")
    lowest = rows.toPandas().sort_values("draw").groupby("lang").head(100)
    assert sorted(r.draw for r in language.sample(rows, 100).collect()) == sorted(lowest["draw"])
    assert language.sample(rows.limit(0), 100).count() == 0


def test_ngram_counts_do_not_depend_on_the_steps(monkeypatch):
    texts = ["abc abd", "", "abc", "bca abc abd"] * 3
    whole = language.count_grams(texts)
    monkeypatch.setattr(language, "STEP_CHARS", 8)
    monkeypatch.setattr(language, "chunks", lambda t, n: ((i, i + 1) for i in range(len(t))))
    steps = language.count_grams(texts)
    assert (whole.ends[-1] == steps.ends[-1]).all()
    assert (whole.count == steps.count).all() and whole.count.sum() == 3 * (7 + 3 + 11)
