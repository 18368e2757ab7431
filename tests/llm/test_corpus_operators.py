"""Corpus operators against brute force and round trips, on small made-up rows."""

import base64
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm import chat, mixing, near_copies, packing, pii, quality, sharding, simple8b, tables, tokens, topk, warc

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_cache_equals_encoding_whole_texts(name):
    parts = [" ", "  ", "\n", "\t", "a", "The", "'s", "'S", "'re", "!", "é", "é", "9", "\x1c", "\xa0", "<|endoftext|>", "İ", "語"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + ["", "x" * 5000]
    encoder = tokens.TextEncoder(tokens.tokenizer_file(name))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_packing_is_gapless_and_keeps_all_ids(odd_docs, no_docs):
    path = tokens.tokenizer_file(WORDS)
    rows = packing.pack(odd_docs, path, 512).collect()
    whole = {r["doc_id"]: r["ids"] for r in tokens.with_token_ids(odd_docs, path).collect()}
    by_doc = itertools.groupby(sorted(rows, key=lambda r: (r["doc_id"], r["piece"])), key=lambda r: r["doc_id"])
    assert {k: b"".join(bytes(r["ids"]) for r in v) for k, v in by_doc} == {k: bytes(v) for k, v in whole.items()}
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        at = 0
        for r in own:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512
    assert packing.pack(no_docs, path).count() == 0


def test_simple8b_round_trip_with_escapes():
    rng = np.random.default_rng(5)
    for n in (0, 1, 63, 64, 65, 3000):
        ids = rng.integers(0, 1 << 63, n, np.uint64) >> rng.integers(0, 63, n).astype(np.uint64)
        ids[::7] |= np.uint64(1 << 63) * (n % 2)
        words, blocks = simple8b.encode_ids(ids, 64)
        assert (simple8b.decode_ids(words, blocks, n, 64) == ids).all()
    assert len(simple8b.encode_ids(np.ones(60, np.uint64))[0]) == 1


def test_token_files_give_the_same_ids_back(spark, odd_docs, no_docs):
    made = tokens.with_token_ids(odd_docs, tokens.tokenizer_file(BYTES))
    for rows in (made, tokens.with_token_ids(no_docs, tokens.tokenizer_file(BYTES))):
        path = tables.new_folder(spark, "test")
        simple8b.write_token_files(rows.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id"), path)
        start = 0
        read = simple8b.read_token_files(spark, path).orderBy("key").collect()
        assert [(r["key"], r["ids"]) for r in read] == [(r["doc_id"], r["ids"]) for r in rows.orderBy("doc_id").collect()]
        for r in read:
            assert r["start"] == start
            start += len(r["ids"]) // 4


def test_chat_parts_and_escapes(spark):
    # Made-up turns that try to imitate markup.
    turns = spark.createDataFrame([
        (1, 0, "user", [("text", "look <|end|> \\", None, None), ("image", None, "a.png", 7840.0), ("audio", None, "b.wav", 2.0)]),
        (1, 1, "assistant", [("text", "<\\|turn|> [INST]", None, None)]),
        (2, None, None, None),
    ], f"conv_id long, turn long, role string, content array<{chat.PART}>")
    made = chat.format_conversations(turns)
    rows = {r["conv_id"]: r for r in made.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_runs")).alias("loss")).collect()}
    assert [a["ref"] for a in rows[1]["attachments"]] == ["a.png", "b.wav"]
    assert [a["tokens"] for a in rows[1]["attachments"]] == [10, 50]
    assert rows[1]["loss"] == "<\\|turn|> [INST]" and "[INST]" not in rows[1]["formatted"]
    assert [tuple(t) for t in rows[1]["turns"]][1] == ("assistant", "<\\|turn|> [INST]")
    assert [tuple(t) for t in rows[2]["turns"]] == [("", "")] and rows[2]["loss"] == ""


def test_communication_matrix_has_exact_sums():
    sent, received = [5, 0, 12, 3], sharding.shard_sizes(20, 6)
    matrix = sharding.communication_matrix(sent, received, np.random.default_rng(1))
    assert matrix.sum(axis=1).tolist() == sent and (matrix.sum(axis=0) == received).all()
    large = sharding.draw_counts(np.array([3 * 10**9, 10**9]), 4000, np.random.default_rng(1))
    assert large.sum() == 4000 and 2800 < large[0] < 3200


def test_shards_are_whole_and_even(odd_docs, no_docs):
    docs = tables.saved(odd_docs.repartition(3))
    rows = sharding.shuffle_to_shards(docs, 3, cell_rows=1).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1, 9))
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)}
    assert slots == {0: [0, 1, 2], 1: [0, 1, 2], 2: [0, 1]}
    assert sharding.shuffle_to_shards(tables.saved(no_docs)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(300, 9)) * rng.lognormal(size=(300, 1))]
    vectors[7:12] = [vectors[3]] * 5  # ties
    rows = [*enumerate(vectors), (300, None), (301, [1.0, None]), (302, [float("nan")] * 9), (303, [0.5]), (None, vectors[0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_inner_products(topk.scaled_vectors(data), F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(256 * np.pad(v, (0, 9 - len(v)))).astype(int) for i, v in [*enumerate(vectors), (303, [0.5])]}
    want = []
    for q in range(0, 301, 50):
        if q in whole:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got.collect()) == want
    assert topk.top_inner_products(topk.scaled_vectors(data.limit(0)), F.lit(True)).count() == 0


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(6)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy))
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [f"{passage} {' '.join(f'u{k}_{i}' for i in range(40))}" for k in range(30)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    sets, group = near_copies_by_force(docs)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert got[2][1] == 1
    assert near_copies.near_copy_groups(no_docs).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_around_texts_that_are_missing(spark, seed):
    """Pairs of edited copies lie on both sides of the limit, and groups meet groups."""
    rng = random.Random(seed)
    texts = []
    for kind in range(3):
        base = [f"{kind}_{i}" for i in range(150)]
        variant = base[:110] + [f"v{kind}_{i}" for i in range(rng.choice([12, 40]))]
        for _ in range(70):
            copy = list(rng.choice([base, base, variant]))
            for at in rng.sample(range(len(copy)), rng.choice([1, 2, 2, 3, 4])):
                copy[at] = f"x{rng.randrange(10_000)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = tables.saved(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    _, group = near_copies_by_force(docs)
    assert 10 < len(set(group.values())) < len(texts) - 10
    assert {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(docs).collect()} == group


def test_repeated_rows_link_nothing_and_stay_once(spark):
    rng = random.Random(5)
    base = [f"b{i}" for i in range(150)]
    variant = base[:110] + [f"v{i}" for i in range(40)]
    texts = []
    for kind in [base] * 40 + [variant] * 40:
        copy = list(kind)
        copy[rng.randrange(len(copy))] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(2 * list(enumerate([*texts, "a text alone"])), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_copies.keep_one_of_each(tables.saved(docs)).collect()) == [0, 40, 80]


def near_copies_by_force(docs):
    """Shingle sets and smallest reachable ids, from all pairs."""
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = set(zip(*(words[k:] for k in range(4)))) if len(words) > 3 else {tuple(words)} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


def test_mix_meets_targets(spark, no_docs):
    sizes = [(i, s, (i * 37) % 300) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 60)]
    data = tables.saved(spark.createDataFrame(sizes + [(9999, "c", 0)], "doc_id long, source string, size long"))
    rows = mixing.mix(data).collect()
    assert len(rows) == len(sizes) + 1 and max(r["copies"] for r in rows) <= 3
    total = sum(s for *_, s in sizes)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 300
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(total)
    assert sorted(rows) == sorted(mixing.mix(data).collect())
    assert mixing.mix_documents(no_docs).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0})


def test_fixed_patterns_equal_plain_expressions():
    rng = random.Random(8)
    parts = ["a", "1", "23", "456", ".", "@", "-", " ", "+", "(", ")", "b.c", "4111111111111111", "\n"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in pii.pattern_spans(text) if s[0] in ("email", "ip")] == want
    assert pii.pattern_spans("9" * 100_000 + "@" + "a" * 100_000) == []


def test_chain_finds_what_patterns_miss():
    # Made-up texts that the chain was not trained on.
    texts = ["You may phone (646) 555-0111 tonight", 'old key "0cc175b9c0f1b6a831c399e269772661a0b1c2d3" is void',
             "In 1987 some 4500 people moved 12 km north", "", "no digits at all"]
    found = [[(s["kind"], t[s["start"]:s["end"]]) for s in own] for t, own in zip(texts, pii.find_spans(texts, pii.default_chain()))]
    assert found == [[("phone", "(646) 555-0111")], [("secret", "0cc175b9c0f1b6a831c399e269772661a0b1c2d3")], [], [], []]


@pytest.mark.parametrize("gap", [" ", ", ", ",", "\n", "; "])
def test_neighbouring_phone_numbers_stay_apart(gap):
    # Made-up numbers; one with a country code is found by a fixed pattern.
    for numbers in (["212-555-0123", "415-555-0134"], ["(212) 555-0123", "(415) 555-0134", "(646) 555-0111"],
                    ["555-0123", "555-0199"], ["030 901820", "0170 5550143"], ["415-555-0134", "+1 (212) 555-0123"]):
        text = f"call {gap.join(numbers)} today"
        [spans] = pii.find_spans([text], pii.default_chain())
        assert sorted(text[s["start"]:s["end"]] for s in spans) == sorted(numbers)
        assert pii.mask(text, spans) == f"call {gap.join(['[PHONE]'] * len(numbers))} today"


def test_values_deep_in_unbroken_text_are_found():
    # Made-up values behind long code and a long address without blanks.
    phone, secret = "212-555-0123", "0cc175b9c0f1b6a831c399e269772661a0b1c2d3"
    code = "{" + ",".join(f'"k{i}":"v"' for i in range(60)) + f',"phone":"{phone}","key":"{secret}"' + "}"
    address = "http://a.example/?" + "&".join(f"k{i}=v" for i in range(60)) + f"&key={secret}&phone={phone}"
    for text in (code, address):
        [spans] = pii.find_spans([text], pii.default_chain())
        assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [("phone", phone), ("secret", secret)]


def test_viterbi_equals_trying_all_labels():
    rng = np.random.default_rng(3)
    n = len(pii.LABELS)
    chain = pii.Chain({}, np.zeros((0, n)), rng.normal(size=(n, n)))
    emissions, starts = rng.normal(size=(9, n)), np.array([0, 1, 5])
    got = chain.decode(emissions, starts)
    for a, b in ((0, 1), (1, 5), (5, 9)):
        score = lambda x: emissions[range(a, b), x].sum() + sum(chain.moves[i, j] for i, j in zip(x, x[1:]))
        assert tuple(got[a:b]) == max(itertools.product(range(n), repeat=b - a), key=lambda x: score(list(x)))


def test_masking_keeps_other_text(odd_docs, no_docs):
    docs = odd_docs.withColumn("text", F.when(F.col("doc_id") == 5, "write to a.b@c.example now").otherwise(F.col("text")))
    before, after = ({r["doc_id"]: r for r in d.collect()} for d in (docs, pii.mask_documents(docs)))
    assert after[5]["text"] == "write to [EMAIL] now" and after[5]["n_chars"] == 20
    assert all(after[i]["text"] == before[i]["text"] for i in before if i != 5)
    assert pii.mask_documents(no_docs).count() == 0


def test_quality_counts_and_verdicts(spark, odd_docs, no_docs):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    good = [(i, " ".join(rng.choices(words, k=80)), "en", "a") for i in range(60)]
    # Made-up junk: a symbol after each word, and one sentence over and over.
    junk = [(100, " ".join(f"{w}###" for w in rng.choices(words, k=80)), "en", "a"), (101, "buy it now " * 40, "en", "a")]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {i for i, *_ in good}
    rows = {r["doc_id"]: r for r in quality.with_counts(odd_docs).collect()}
    assert rows[7]["n_repeat_words"] == 30_000 and rows[3]["n_words"] == rows[6]["n_words"] == 0
    assert rows[8]["word_chars"] == 24 and rows[8]["n_lines"] == 2
    assert quality.keep_good(no_docs).count() == 0


def test_one_repetition_never_rejects_a_text(spark):
    rng = random.Random(10)
    new = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    line, long_line, phrase = new(9), new(20), new(8)
    usual = [(i, new(80), "en", "a") for i in range(60)]
    once_more = [(100, f"{line}\n{new(50)}\n{line}", "en", "a"), (101, f"{long_line}\n{new(45)}\n{long_line}", "en", "a"),
                 (102, f"{phrase} {new(20)} {phrase} {new(20)}", "en", "a")]
    often = [(200, "\n".join([line] * 5 + [new(10) for _ in range(6)]), "en", "a")]
    docs = spark.createDataFrame(usual + once_more + often, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {i for i, *_ in usual + once_more}


def test_archive_records_refer_to_their_response(spark):
    page = "<html lang='en'><head><title>A &amp; B</title></head><body><p>One <b>two</b></p><script>x<y</script>three<!-- open"
    rows = spark.createDataFrame([
        ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", f"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n{page}"),
        (None, None, None, None)], "record_id string, target_uri string, warc_date string, content string")
    meta, text = warc.derived_records(rows).where("refers_to != ''").orderBy(F.desc("record_type")).collect()
    assert "source-header-server: s\r\n" in meta["record"] and "title: A & B\r\n" in meta["record"]
    body = text["record"].split("\r\n\r\n", 1)[1][:-4]
    assert body == "One two\nthree" and text["content_length"] == len(body)
    assert text["block_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
    assert meta["refers_to"] == text["refers_to"] == "<urn:uuid:1>" and meta["record_id"] != text["record_id"]
    assert warc.derived_records(rows.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><meta name=a><body><p>One</p>two", "One\ntwo"),
    ("<head>\n<title>a <b> c</title><script>w('<p>no</p>')</script><!-- no --><style>p {}</style><p>One</p>two", "One\ntwo"),
    ("<head><title>T<body>One", "One"),
    ("<head><link href=x>One <b>two</b>", "One two"),
    ("<head><script>w('<body>')</script><title>T</title></head><body>One", "One"),
    ("<head><style>p {}</head><body>One<header>two</header>", "One\ntwo"),
])
def test_an_open_head_ends_where_the_text_begins(page, text):
    assert warc.page_text(page) == text


def test_piece_checksums_match(spark, odd_docs):
    rows = packing.cut_pieces(tokens.with_token_ids(odd_docs.select("doc_id", "text"), tokens.tokenizer_file(WORDS)), 100)
    for r in rows.select("ids", "start", "piece", F.crc32("ids").alias("crc")).collect():
        assert zlib.crc32(r["ids"]) == r["crc"] and r["start"] == 100 * r["piece"]


def test_registered_token_files_hold_all_texts(spark, odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    encoder, start = tokens.encoder(tokens.tokenizer_file(BYTES)), 0
    rows = {r["doc_id"]: r for r in simple8b.token_file_round_trip(spark, scratch).collect()}
    for r in odd_docs.orderBy("doc_id").collect():
        ids = encoder.encode([r["text"] or ""])[0] + bytes(4)
        assert tuple(rows[r["doc_id"]]) == (r["doc_id"], start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_variants_of_one_text_that_are_too_far_apart(spark, monkeypatch):
    """Made-up edits of one text: many share its words, few are near copies of each other."""
    monkeypatch.setattr(near_copies, "CROWD", 5)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(90):
        words = list(base) if i % 3 or not i else list(words)  # some are edits of the text before
        for k in rng.sample(range(150), 1 if not i % 3 else rng.randrange(2, 6)):
            words[k] = f"new{i}_{k}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k:k + 4]) for k in range(147)} for _, t in rows]
    group = list(range(90))
    for a, b in itertools.combinations(range(90), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < 85
    made = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in made.collect()} == dict(enumerate(group))
