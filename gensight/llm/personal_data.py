"""Personal data in text: addresses, card and phone numbers.

Fixed patterns find the plain forms. A linear-chain conditional random field over the
shapes of words finds forms that the patterns miss, such as phone numbers without a
plus sign or spelled-out mail addresses. It is trained from a small labelled table and
decoded by Viterbi over many passages at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gensight.llm.crf import ChainCrf

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address or number is only ever looked for from the start of its run of digits: from a
# later digit of the run the same text follows.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

NUMBER = re.compile(r"[0-9 ()+.\[\]-]+")
SPELLED_OUT = re.compile(r"@|[(\[] ?at ?[)\]]| at .+(?: dot |[(\[] ?dot ?[)\]])", re.I)

# The random field looks at this many characters on either side of a digit, an @ or a
# spelled-out sign; words farther from one are never personal data to it. A bare "at" is no
# clue: an address with it also has a "dot".
REACH = 40
CLUE = re.compile(r"[0-9]+|@|[(\[] ?(?:at|dot) ?[)\]]| dot ", re.I)
# Longer passages are decoded in pieces, which see this much of the text beside them.
PIECE_CHARS = 4000
MARGIN = 200
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s|[^\sA-Za-z0-9]")
SHAPES = ("lower", "capital", "upper", "blank", "other", *"@.-+()[]:/,#",
          "1 digit", "2 digits", "3 digits", "4 digits", "5-8 digits", "9-11 digits", "12-19 digits",
          "more digits")
# Words that often stand near or in personal data.
CUES = ("at", "dot", "mail", "email", "phone", "tel", "call", "fax", "mobile", "card", "visa", "ip",
        "host", "server")
# Last parts of host names; they tell "jane at example dot org" from other words around a dot.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "biz", "io", "co", "eu", "uk", "de", "fr", "es", "ch", "nl")
SIDE = 4
WIDTH = len(SHAPES) + len(CUES) + 1


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ip":
        parts = NOT_DIGIT.sub(" ", found).split()
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                                       for p in parts)
    return True


def _free_standing(kind: str, text: str, a: int, b: int) -> bool:
    """Whether a span found by shape is a whole address or number, not part of a longer word."""
    if kind == "email":
        return SPELLED_OUT.search(text, a, b) is not None
    return (NUMBER.fullmatch(text, a, b) is not None
            and not text[max(0, a - 1):a].isalnum() and not text[b:b + 1].isalnum())


def plain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, each kind leftmost and without overlap, failing ones dropped."""
    found: list[Span] = []
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        host = MAIL_HOST.match(text, sign + 1) if start < sign else None
        if host:
            done = host.end()
            found.append((start, done, "email"))
        sign = text.find("@", max(sign + 1, done))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def in_order(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then by kind in the order of ``KINDS``, comma-joined."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in
                    sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text within reach of a digit, an @ or a spelled-out sign."""
    start = end = 0
    for clue in CLUE.finditer(text):
        if clue.start() - REACH > end:
            if end:
                yield start, end
            start = clue.start() - REACH
        end = clue.end() + REACH
    if end:
        yield start, min(end, len(text))


def _shape(token: str) -> int:
    if token.isdigit() and token.isascii():
        n = len(token)
        return SHAPES.index("1 digit") + (n - 1 if n <= 4 else 4 if n <= 8 else 5 if n <= 11 else 6 if n <= 19 else 7)
    if token in SHAPES:
        return SHAPES.index(token) if len(token) == 1 else 0
    if token.isspace():
        return 3
    if not token[0].isalpha():
        return 4
    return 2 if token.isupper() and len(token) > 1 else 1 if token[0].isupper() else 0


def token_kinds(chains: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Two features of every token, by number: its shape, and the cue or host ending that it is.

    ``WIDTH`` stands for none. Tokens are apart from those of other chains by ``SIDE`` empty places.
    """
    kinds = np.full((SIDE + sum(len(tokens) + SIDE for tokens in chains), 2), WIDTH)
    at, rows = SIDE, []
    for tokens in chains:
        kinds[at:at + len(tokens)] = [_kinds(token) for token in tokens] or np.zeros((0, 2))
        rows.append(np.arange(at, at + len(tokens)))
        at += len(tokens) + SIDE
    return kinds, np.concatenate(rows)


@lru_cache(maxsize=20_000)
def _kinds(token: str) -> tuple[int, int]:
    word = token.lower()
    return _shape(token), (len(SHAPES) + CUES.index(word) if word in CUES else WIDTH - 1 if word in ENDINGS else WIDTH)


def token_features(chains: list[list[str]]) -> np.ndarray:
    """Shapes, cue words and host endings of each token and of those up to ``SIDE`` places away."""
    kinds, rows = token_kinds(chains)
    own = np.eye(WIDTH + 1, dtype=np.float32)[kinds].sum(axis=1)[:, :WIDTH]
    return np.hstack([*(own[rows + d] for d in range(-SIDE, SIDE + 1)), np.ones((len(rows), 1), np.float32)])


def label_scores(model: ChainCrf, chains: list[list[str]]) -> np.ndarray:
    """``token_features(chains) @ model.emit``, from the few weights that count for each token."""
    kinds, rows = token_kinds(chains)
    weights = model.emit[:-1].reshape(2 * SIDE + 1, WIDTH, -1)
    weights = np.concatenate([weights, np.zeros_like(weights[:, :1])], axis=1)
    scores = np.repeat(model.emit[-1:], len(rows), axis=0)
    for place, own in enumerate(weights):
        scores += own[kinds[rows + place - SIDE]].sum(axis=1)
    return scores


def examples(n: int = 900, seed: int = 7) -> pd.DataFrame:
    """A small labelled table ``(text, spans)`` of invented personal data among other numbers."""
    pick = random.Random(seed)
    digits = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    word = lambda: "".join(pick.choice("abcdefghijklmnoprstuvw") for _ in range(pick.randint(2, 8)))

    def card() -> str:
        body = pick.choice("3456") + digits(14)
        number = next(body + str(c) for c in range(10) if luhn(body + str(c)))
        return pick.choice((" ", "-", ".", "")).join(number[k:k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}",
                            f"+1 ({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}", f"00{digits(2)} {a} {b}{c}"))

    def email() -> str:
        name, host = word() + pick.choice((".", "_", "")) + word(), word()
        end = pick.choice(ENDINGS)
        at, dot = pick.choice(((" (at) ", "."), (" (at) ", " [dot] "), (" [at] ", " [dot] "), (" at ", " dot "),
                               ("(at)", "."), ("[at]", "[dot]")))
        host += pick.choice(("", "", digits(1), dot + word()))
        spelled = f"{name}{pick.choice(('', digits(2)))}{at}{host}{dot}{end}"
        return pick.choice((f"{name}@{word()}.{end}", f"{name}{digits(2)}@{word()}.{end}", spelled, spelled))

    def ip() -> str:
        return pick.choice((".", ".", "[.]")).join(str(pick.randint(0, 255)) for _ in range(4))

    def other() -> str:
        return pick.choice((
            f"20{digits(2)}-0{pick.randint(1, 9)}-1{pick.randint(0, 9)}", f"{digits(2)}:{digits(2)}",
            f"${digits(3)}.{digits(2)}", f"{pick.randint(1, 9)}.{digits(1)}.{digits(2)}", digits(14), digits(5),
            f'"{"".join(pick.choice("0123456789abcdef") for _ in range(32))}"', f"#{digits(6)}", digits(20),
            f"{digits(3)} {word()} {digits(2)}", f"{digits(2)}%", f"({digits(4)})", f"@{word()}",
            f"{word()} at {word()} dot {word()}", f"{word()} at {digits(2)}"))

    makers = {"email": email, "ip": ip, "card": card, "phone": phone}
    cues = {"email": ("mail", "email"), "ip": ("ip", "host", "server"), "card": ("card", "visa"),
            "phone": ("phone", "tel", "call", "fax", "mobile")}
    rows = []
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(pick.randint(1, 4))) + " ", []
        for _ in range(pick.randint(1, 2)):
            kind = pick.choice((*KINDS, "email", None, None, None))
            if kind and pick.random() < 0.4:
                text += pick.choice(cues[kind]) + pick.choice((" ", ": "))
            made = makers[kind]() if kind else other()
            if kind:
                spans.append((len(text), len(text) + len(made), kind))
            text += made + pick.choice((" ", ". ", ", ")) + " ".join(word() for _ in range(3)) + " "
        rows.append((text, in_order(spans)))
    return pd.DataFrame(rows, columns=["text", "spans"])


def train(labelled: pd.DataFrame | None = None) -> ChainCrf:
    """Fit the random field on a small table of ``text`` and ``spans`` (as ``in_order`` writes them)."""
    labelled = examples() if labelled is None else labelled
    chains, labels = [], []
    for text, spans in zip(labelled["text"], labelled["spans"]):
        label = np.zeros(len(text) + 1, dtype=np.int64)
        for span in filter(None, spans.split(",")):
            kind, a, b = span.split(":")
            label[int(a):int(b)] = 2 * KINDS.index(kind) + 2
            label[int(a)] = 2 * KINDS.index(kind) + 1
        tokens = list(TOKEN.finditer(text))
        chains.append([t[0] for t in tokens])
        labels += [label[t.start()] for t in tokens]
    return ChainCrf.fit(token_features(chains), np.array(labels), np.array([len(c) for c in chains]),
                        2 * len(KINDS) + 1, l2=1e-5, steps=80)


def find(model: ChainCrf, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the fixed patterns, and those that the model adds.

    An added span overlaps none of the others and passes the same checks of its digits.
    """
    plain = [plain_spans(t) for t in texts]
    added: list[list[Span]] = [[] for _ in texts]
    # characters that are in a span already, for texts in which the model looks for more
    taken: dict[int, bytearray] = {}
    todo: list[tuple[int, int, int, int, list[re.Match]]] = []
    held = 0

    def decode() -> None:
        chains = [[t[0] for t in tokens] for *_, tokens in todo]
        labels = model.decode_scores(label_scores(model, chains), np.array([len(c) for c in chains]))
        first = 0
        for row, shift, own_from, own_to, tokens in todo:
            own, first = labels[first:first + len(tokens)].tolist(), first + len(tokens)
            k = 0
            while k < len(own):
                start = k
                k += 1
                if own[start]:
                    kind = (own[start] - 1) // 2
                    while k < len(own) and own[k] == 2 * kind + 2:
                        k += 1
                    a, b = shift + tokens[start].start(), shift + tokens[k - 1].end()
                    body = texts[row][a:b].strip()
                    a += texts[row][a:b].index(body) if body else 0
                    b = a + len(body)
                    if (body and own_from <= a < own_to and not any(taken[row][a:b]) and _valid(KINDS[kind], body)
                            and _free_standing(KINDS[kind], texts[row], a, b)):
                        added[row].append((a, b, KINDS[kind]))
                        taken[row][a:b] = b"\1" * (b - a)
        todo.clear()

    for row, text in enumerate(texts):
        for a, b in passages(text):
            if row not in taken:
                taken[row] = bytearray(len(text))
                for start, end, _ in plain[row]:
                    taken[row][start:end] = b"\1" * (end - start)
            for start in range(a, b, PIECE_CHARS):
                stop = min(start + PIECE_CHARS, b)
                shift = max(a, start - MARGIN)
                tokens = list(TOKEN.finditer(text[shift:min(b, stop + MARGIN)]))
                todo.append((row, shift, start, stop, tokens))
                held += len(tokens)
                if held > 50_000:
                    decode()
                    held = 0
    if todo:
        decode()
    return list(zip(plain, added))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in square brackets; overlapping ones as one."""
    out, at = [], 0
    for a, b, kind in sorted(spans):
        if a >= at:
            out += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def finder(model: ChainCrf) -> Callable[[Column], Column]:
    """A column function: text -> counts of plain spans by kind, plain spans, all spans, redacted text.

    Spans are in code points, end exclusive, written as ``kind:start:end``. A null text has
    no spans and stays null when redacted.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)

    @F.pandas_udf(f"{counts}, plain string, spans string, redacted string")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = find(model, texts.fillna("").tolist())
            rows = [(*(sum(s[2] == k for s in plain) for k in KINDS), in_order(plain), in_order(plain + more),
                     None if text is None else redact(text, plain + more))
                    for text, (plain, more) in zip(texts, found)]
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "plain", "spans", "redacted"])

    return spans
