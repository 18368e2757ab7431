"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers with a country code.  A linear-chain conditional random field over word
shapes adds phone numbers written otherwise and secrets such as access tokens.
Only words with a digit or an at sign can belong to a span, so the chain falls
apart into short runs of such words; all runs of a batch are decoded together.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.llm.words import BLANKS, slices
from txrisk.session import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ("none", *KINDS)
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile("[0-9@]")
_BLANK = re.compile("[ \\t-\\r]")
# A list mark between two numbers (a comma after fewer digits may belong to one number), or what encloses values in code and addresses.
_BETWEEN = re.compile(r"""(?<=[0-9]{4})[,;|](?=[+(0-9])|["=&?<>{}\[\]]|(?<![0-9])'|'(?![0-9])""")

# Sentences made up for training; marked spans are not real data.
LABELLED = """
call {phone:(212) 555-0147} before noon
or dial {phone:555-0199} from the lobby
our office {phone:212-555-0123} is open
tel {phone:0207 946 0018} or write
phone {phone:(020) 7946 0991}.
reach her on {phone:415.555.0134}, please
fax {phone:030 901820} Berlin
{phone:1-800-555-0166} is free of charge
ring {phone:+49 30 901820} at any time
a number like {phone:+1 (716) 555-0176} here
mobile {phone:0170 5550143} after six
the desk at {phone:(716) 555-0181}!!
token = "{secret:1f3870be274f6c49b3e31a0c6728957f28f04a11}" here
key {secret:a87ff679a2f3e71d9181a67b7542122c04b0c3d9}
secret: {secret:e4da3b7fbbce2345d7772b0674a318d5}
TOKEN = "{secret:8F14E45FCEEA167A5A36DEDD4BEA2543AB0918CC}"!!
api {secret:45c48cce2e2d7fbdea1afc51c7c6ad26e19ab7c4}### is void
password {secret:c9f0f895fb98ab9159f51fd0297e236d}
mail {email:ann.lee@mail.example.org} today
write to {email:sales4@shop.example.com}, thanks
host {ip:192.0.2.14} is down
from {ip:198.51.100.7} port 8080
card {card:4111111111111111} expired
pay with {card:4111 1111 1111 1111} now
card {card:5500-0000-0000-0004} is fine
in 1999 the house was sold for 120000 marks
version 4.0. came out in 2013
chapter 3. begins on page 214
from 1914 to 1918 and 1939 to 1945
it costs 12.50 or 1,299.00 in all
between 10 and 20 people met at 12:30
on 2024-01-05 or 05.01.2024 we meet
order 20240105 has 3 parts of 15 kg
see section 4.2.1 and table 12
about 350000 people live on 45 km2
he ran 100 m in 9.58 seconds
ISBN 9780306406157 is a book
the 19th and 20th centuries
room 101 on floor 7 of block 12b
scores were 3-2 and 10-7 at half time
pages 120-134 and 200-215
with 1000 2000 3000 4000 5000 units each
item 7 8 9 10 11 12 of the list
the year 2001 saw 15000 new homes
a share of 55.5% or 1/3 of 900
bus 42 leaves at 07:45 from stop 3
model X200 and B52 and MP3
commit a87ff67 fixed bug 8812
follow @anna or ask @home
2@ 3@ 4@ each
population 1234567 in 1990
"""


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed patterns, by kind and start."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def telling_words(text: str) -> list[tuple[int, int]]:
    """Places of the words that hold a digit or an at sign; values in lists, code and addresses are words of their own."""
    found, hit = [], _TELLING.search(text)
    while hit:
        start = hit.start()
        while start and text[start - 1] not in BLANKS:
            start -= 1
        blank = _BLANK.search(text, hit.end())
        end = blank.start() if blank else len(text)
        for stop, after in [*(m.span() for m in _BETWEEN.finditer(text, start, end)), (end, end)]:
            if _TELLING.search(text, start, stop):
                found.append((start, stop))
            start = after
        hit = _TELLING.search(text, end)
    return found


def shape(word: str) -> str:
    """Letters as ``a``, runs of digits as their length, long runs as a class; outer marks dropped."""
    core = word.strip(".,;:!?\"'*#$%&|<>")
    size = lambda m: str(len(m[0])) if len(m[0]) < 5 else "M" if len(m[0]) < 13 else "L" if len(m[0]) < 20 else "X"
    return re.sub("[0-9]+", size, re.sub("[^\\W\\d_]+", "a", core))


def features(text: str, words: list[tuple[int, int]], i: int) -> list[str]:
    """Features of the i-th telling word: its shape, its make-up and its neighbours."""
    start, end = words[i]
    word = text[start:end]
    own = re.sub("[^A-Za-z0-9]", "", word)
    n, letters = sum(c.isdigit() for c in own), sum(c.isalpha() for c in own)
    before = text[max(0, start - 24):start].rstrip(BLANKS).rpartition(" ")[2].rpartition("\n")[2]
    after = text[end:end + 24].lstrip(BLANKS).partition(" ")[0].partition("\n")[0]
    long_hex = len(own) >= 32 and n > 4 and letters > 4
    return ["bias", f"shape={shape(word)}", f"digits={min(n, 20)}", f"long_mixed={long_hex}", f"at={'@' in word}",
            f"first={word[0] if word[0] in '+(' else ''}", f"before={shape(before)}", f"after={shape(after)}"]


def runs(text: str, words: list[tuple[int, int]]) -> list[int]:
    """For each telling word, whether it starts a run (1) or follows the one before directly (0)."""
    return [int(i == 0 or bool(text[words[i - 1][1]:words[i][0]].strip(BLANKS))) for i in range(len(words))]


class Chain:
    """A linear-chain conditional random field with sparse word features."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.names, self.weights, self.moves = names, weights, moves

    def emissions(self, words: list[list[str]]) -> np.ndarray:
        out = np.zeros((len(words), len(LABELS)))
        for i, own in enumerate(words):
            out[i] = self.weights[[self.names[f] for f in own if f in self.names]].sum(axis=0)
        return out

    def decode(self, emissions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Best labels (Viterbi) of all runs at once; ``starts`` are their first rows."""
        sizes = np.diff(np.append(starts, len(emissions)))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = starts[order], sizes[order]
        score, back = emissions[first], np.zeros(emissions.shape, np.int8)
        final = score.copy()
        for t in range(1, int(sizes.max(initial=0))):
            alive = int(np.searchsorted(-sizes, -t, side="left"))
            step = score[:alive, :, None] + self.moves
            back[first[:alive] + t] = step.argmax(axis=1)
            score = step.max(axis=1) + emissions[first[:alive] + t]
            final[:alive] = score
        labels, now = np.zeros(len(emissions), np.int8), final.argmax(axis=1)
        for t in range(int(sizes.max(initial=1)) - 1, -1, -1):
            alive = int(np.searchsorted(-sizes, -t, side="left"))
            labels[first[:alive] + t] = now[:alive]
            if t:
                now[:alive] = back[first[:alive] + t, now[:alive]]
        return labels


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train(sentences: list[str], turns: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Chain:
    """Fit the chain to sentences with marked spans by gradient ascent on the penalised likelihood."""
    examples, names = [], {}
    for line in sentences:
        text, marks = "", []
        for part in re.split(r"(\{[a-z]+:[^}]*\})", line):
            if part[:1] == "{":
                kind, _, part = part[1:-1].partition(":")
                marks.append((len(text), len(text) + len(part), LABELS.index(kind)))
            text += part
        words = telling_words(text)
        gold = [next((k for a, b, k in marks if start < b and end > a), 0) for start, end in words]
        for i, new in enumerate(runs(text, words)):
            if new:
                examples.append(([], []))
            own = [names.setdefault(f, len(names)) for f in features(text, words, i)]
            examples[-1][0].append(own)
            examples[-1][1].append(gold[i])
    n = len(LABELS)
    weights, moves = np.zeros((len(names), n)), np.zeros((n, n))
    square_w, square_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(turns):
        up_w, up_m = -decay * weights, -decay * moves
        for own, gold in examples:
            e = np.array([weights[f].sum(axis=0) for f in own])
            forward, backward = [e[0]], [np.zeros(n)]
            for t in range(1, len(own)):
                forward.append(_logsum(forward[-1][:, None] + moves, 0) + e[t])
                backward.append(_logsum(moves + e[-t] + backward[-1], 1))
            backward.reverse()
            total = _logsum(forward[-1], 0)
            for t, f in enumerate(own):
                up_w[f] -= np.exp(forward[t] + backward[t] - total)
                up_w[f, gold[t]] += 1
                if t:
                    up_m -= np.exp(forward[t - 1][:, None] + moves + e[t] + backward[t] - total)
                    up_m[gold[t - 1], gold[t]] += 1
        square_w += up_w**2
        square_m += up_m**2
        weights += rate * up_w / np.sqrt(square_w)
        moves += rate * up_m / np.sqrt(square_m)
    return Chain(names, weights, moves)


@cache
def default_chain() -> Chain:
    """The chain fitted to the table above."""
    return train(LABELLED.strip().split("\n"), turns=60)


_NUMBER = re.compile(r"[+(]?[0-9].*[0-9]", re.S)
_PLAIN = re.compile(r"[A-Za-z0-9].*[A-Za-z0-9]", re.S)
_PART = re.compile(r"[^ \t-\r,;/|]+")
_NEXT_ITEM = re.compile(r"[\n\r,;|]")


def phone_numbers(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Places of the numbers in a row of phone numbers, of 6 to 15 digits each.

    Of all ways to cut the row at blanks and list marks, the best leaves out the
    fewest digits, then keeps list items and long parts in numbers of their own,
    and then has numbers of about ten digits.
    """
    parts = [(*m.span(), n) for m in _PART.finditer(text, start, end) if (n := len(_digits(m[0])))]
    # The least cost up to each part, and where the number that ends there begins (its own end: left out).
    best, begins = [0], [0]
    for i, (_, stop, n) in enumerate(parts):
        cost, begin = best[i] + 1_000_000 * n, i + 1
        digits, long, items = 0, 0, 0
        for k in range(i, -1, -1):
            digits += parts[k][2]
            if digits > 15:
                break
            long += parts[k][2] >= 7
            items += k < i and bool(_NEXT_ITEM.search(text, parts[k][1], parts[k + 1][0]))
            own = best[k] + 1000 * (items + max(long - 1, 0)) + (digits - 10) ** 2
            if digits >= 6 and own < cost:
                cost, begin = own, k
        best.append(cost)
        begins.append(begin)
    found, i = [], len(parts)
    while i:
        if begins[i] < i:
            found.append(_NUMBER.search(text, parts[begins[i]][0], parts[i - 1][1]).span())
        i = min(begins[i], i - 1)
    return found[::-1]


def _clear(taken: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """The parts of a place that lie outside of the ``taken`` ones, which are in order and apart."""
    found, i = [], bisect_right(taken, start, key=lambda x: x[1])
    while i < len(taken) and taken[i][0] < end:
        if start < taken[i][0]:
            found.append((start, taken[i][0]))
        start, i = taken[i][1], i + 1
    return found + [(start, end)] * (start < end)


def chain_spans(texts: list[str], chain: Chain, taken: list[list[tuple[int, int]]]) -> list[list[tuple[str, int, int]]]:
    """Spans that the chain finds outside of the ``taken`` places of each text.

    Neighbouring words of one kind make one span, but each phone number has its own.
    """
    words = [telling_words(t) for t in texts]
    starts = [s for t, w in zip(texts, words) for s in runs(t, w)]
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not starts:
        return out
    found = chain.emissions([features(t, w, i) for t, w in zip(texts, words) for i in range(len(w))])
    labels, at, phone = chain.decode(found, np.flatnonzero(starts)), 0, LABELS.index("phone")
    for text, own, spans, fixed in zip(texts, words, out, taken):
        joined, previous = [], 0
        for i, (start, end) in enumerate(own):
            label = int(labels[at + i])
            if label not in (0, phone) and _clear(fixed, start, end) != [(start, end)]:
                label = 0
            if label and label == previous and not starts[at + i]:
                joined[-1] = (label, joined[-1][1], end)
            elif label:
                joined.append((label, start, end))
            previous = label
        at += len(own)
        for label, start, end in joined:
            if label == phone:
                spans += [("phone", *x) for part in _clear(fixed, start, end) for x in phone_numbers(text, *part)]
            elif core := _PLAIN.search(text, start, end):
                spans.append((LABELS[label], *core.span()))
    return out


def find_spans(texts: list[str], chain: Chain) -> list[list[dict]]:
    """All spans of each text by kind and start; the chain's stay clear of the patterns'."""
    fixed = [pattern_spans(t) if _TELLING.search(t) else [] for t in texts]
    taken: list[list[tuple[int, int]]] = [[] for _ in texts]
    for own, places in zip(fixed, taken):
        for start, end in sorted(x[1:] for x in own):
            if places and start <= places[-1][1]:
                start, end = places[-1][0], max(end, places.pop()[1])
            places.append((start, end))
    out = []
    for own, more in zip(fixed, chain_spans(texts, chain, taken)):
        spans = [(*x, True) for x in own] + [(*x, False) for x in more]
        spans.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
        out.append([dict(zip(("kind", "start", "end", "by_pattern"), x)) for x in spans])
    return out


def mask(text: str, spans: list[dict]) -> str:
    """The text with each span (or group of overlapping spans) replaced by its kind."""
    parts, at = [], 0
    for x in sorted(spans, key=lambda x: (x["start"], -x["end"])):
        if x["start"] >= at:
            parts += [text[at:x["start"]], f"[{x['kind'].upper()}]"]
        at = max(at, x["end"])
    return "".join([*parts, text[at:]])


def with_private_spans(df: DataFrame, text: str = "text", masked: bool = False) -> DataFrame:
    """Add ``private_spans``, in code points with the end exclusive, and drop the text.

    With ``masked``, the text stays with its spans replaced.  A null text has
    no spans and stays null.  A column of the added name is replaced.
    """
    ship_package(df.sparkSession)
    names = [c for c in df.columns if c not in (text, "private_spans")]
    rows = df.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`"))
    chain = default_chain()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, len(names)):
                texts = batch.column(len(names)).to_pylist()
                spans = find_spans([t or "" for t in texts], chain)
                new = [pa.array([t and mask(t, s) for t, s in zip(texts, spans)], pa.string())] if masked else []
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *new, pa.array(spans, kind)],
                                                 names=[*names, *[text] * masked, "private_spans"])

    schema = (rows if masked else rows.drop(text)).withColumn("private_spans", F.lit(None).cast(SPANS)).schema
    return rows.mapInArrow(find, schema)


def mask_documents(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the text if there is one.

    All other columns stay as they are, whatever their names.
    """
    rows = tables.numbered(docs, text="text", n_chars="n_chars")
    made = with_private_spans(rows, masked=True)
    if "n_chars" in docs.columns:
        made = made.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))
    return made.select(*rows.columns).toDF(*docs.columns)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed patterns, and all spans."""
    found = with_private_spans(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("private_spans", lambda x: x["by_pattern"])
    line = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, line), ",")
    number = lambda kind: F.size(F.filter(fixed, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS[:4]),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("private_spans")).alias("spans"))
