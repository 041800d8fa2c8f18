"""Common lines, token links and spelling variants against brute force on small made-up rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from gensight.llm import byte_tokens, common_lines, spelling, token_links

PICK = random.Random(11)


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def _clean(texts, min_docs):
    lines = [(t or "").split("\n") for t in texts]
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(small)

    docs = Counter(k for ls in lines for k in {key(line) for line in ls} if k)
    return [("\n".join(x for x in ls if docs[key(x)] < min_docs), len(ls), sum(docs[key(x)] >= min_docs for x in ls))
            for ls in lines]


@pytest.mark.parametrize("n_batches", [1, 9])
def test_common_lines_match_brute_force(spark, n_batches):
    lines = ["Menu", " menu\t", "É", "é", "", "  ", "\r", *(f"line {k}" for k in range(30))]
    texts = ["\n".join(PICK.choices(lines, k=PICK.randint(1, 6))) for _ in range(90)] + [None, "", "\n", "x\n" * 50]
    rows = [(k % 40 or None, t, "clash", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, row int").repartition(3)
    batches = [docs.where(f"row % {n_batches} = {k}") for k in range(n_batches)]
    got = common_lines.drop_common_lines(docs, batches, min_docs=10).orderBy("row").collect()
    assert [(r["kept_text"], r["n_lines"], r["n_dropped"]) for r in got] == _clean(texts, 10)
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0


def _groups(a, b):
    """Tokens of both sides between the offsets where both end, by walking along the text."""
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right, ends = [a[i]], [b[j]], [len(a[i][1]), len(b[j][1])]
        i, j = i + 1, j + 1
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                left, i, ends[0] = left + [a[i]], i + 1, ends[0] + len(a[i][1])
            else:
                right, j, ends[1] = right + [b[j]], j + 1, ends[1] + len(b[j][1])
        groups.append(([t for t, _ in left], [t for t, _ in right]))
    return groups


def test_token_links_match_brute_force(spark, files):
    own = token_links.Vocabularies(*files)
    parts = [" the", "sh", "é", "😀", "\n", "   ", "Abc", "1234", "zzz", "<|endoftext|>", "</s>", "ing", "\u0000"]
    texts = ["".join(PICK.choices(parts, k=PICK.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "has a ▁ mark", "word", "word"]
    groups = []
    for text in texts:
        a, b = own.a.ids(" " + (text or "")), own.b.encode(text or "")
        a, b = [(t, own.a_bytes[t]) for t in a], [(t, own.b_bytes[t]) for t in b]
        joined = {b"".join(t for _, t in side) for side in (a, b)} | {(" " + (text or "")).encode()}
        groups.append(_groups(a, b) if text and len(joined) == 1 else [])
    links = [[(x, y) for left, right in gs for x in left for y in right] for gs in groups]
    count = Counter(pair for doc in links for pair in set(doc))
    top = {x: max(n for (k, _), n in count.items() if k == x) for x, _ in count}
    want = [(sum(len(g[0]) for g in gs), sum(len(g[1]) for g in gs), len(gs), len(doc),
             sum(count[p] == top[p[0]] for p in doc), sum(count[p] for p in doc),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in gs))
            for gs, doc in zip(groups, links)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, block int")
    got = token_links.token_links(docs.repartition(3), *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == want
    assert token_links.token_links(docs.limit(0), *files).count() == 0


def test_products_in_small_portions(monkeypatch):
    monkeypatch.setattr(token_links, "PRODUCTS", 5)
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 6))

    def sparse(m):
        rows, columns = (np.repeat(k, m.ravel()) for k in np.indices(m.shape).reshape(2, -1))
        return token_links.csr(rows, columns, *m.shape)

    found = np.zeros((7, 6), int)
    rows, columns, values = token_links.product(sparse(a), sparse(b), 6)
    found[rows, columns] = values
    assert (found == a @ b).all() and len(rows) == (a @ b > 0).sum()


def test_byte_tokens_of_long_white_space_match_the_tokenizer(files):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(files[0].replace(".tiktoken", ".json"))
    own = byte_tokens.byte_tokens(files[0])
    for text in ("a" + " " * 1_500_000 + "b", "\n" * 20_000, "a<|endoftext|>" + "\t" * 20_000 + "<|endoftext|> 's"):
        assert own.ids_with_ends(text) == reference.encode(text, add_special_tokens=False).ids


def test_spelling_variants_match_brute_force(spark):
    letters = "abcé"
    words = {"".join(PICK.choices(letters, k=PICK.randint(4, 6))): PICK.choice([1, 4, 5, 6, 30, 31, 200])
             for _ in range(500)}
    words |= {"a" * 3000: 40, "a" * 2999 + "b": 5}
    texts = [" ".join([word] * n) for word, n in words.items()] + [None, "", "12 ×"]
    counts = {w: n for w, n in words.items() if len(w) >= 5 and n >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found, forms = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        found[word] = len(close)
    def root(word):
        return root(forms[word]) if forms[word] else word

    want = {w: (forms[w], root(w), n, found[w], counts.get(forms[w])) for w, n in counts.items()}
    docs = spark.createDataFrame([(t, 3) for t in texts], "text string, word int")
    got = spelling.spelling_variants(docs, min_letters=5).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(forms[f] for f in forms.values() if f)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_spelling_variants_send_no_table_through_the_driver(spark):
    limit = "spark.sql.maxBroadcastTableSize"
    docs = spark.createDataFrame([("letter " * 30 + "leter " * 6 + "lettter " * 5,)], "text string")
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")  # any broadcast fails
    try:
        got = spelling.spelling_variants(docs, min_letters=5).collect()
    finally:
        spark.conf.set(limit, before)
    assert {(r["word"], r["root"]) for r in got} == {(w, "letter") for w in ("letter", "leter", "lettter")}
