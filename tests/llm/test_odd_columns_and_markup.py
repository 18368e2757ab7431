"""Columns with unlucky names, markup split over content parts, and hostile pages."""

import time

import pytest
from pyspark.sql import functions as F

from txrisk.llm import chat, mixing, pii, quality, sharding, tables, warc

CLASHING = ["n_words", "lang_", "source_", "source_no", "certain_", "band_", "rank_", "private_spans", "kept", "a.b",
            "n_lines", "word_length_", "copies", "words", "id", "column_1"]


@pytest.fixture(scope="module")
def crowded(spark):
    """Documents, made up for the test, with columns named like the operators' own."""
    rows = [(i, f"text {i} " + " ".join(f"w{i * 100 + j}" for j in range(60)), "en", "a" if i % 3 else None) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return tables.saved(docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING]))


@pytest.mark.parametrize("stage", [quality.keep_good, pii.mask_documents, mixing.mix_documents, sharding.shuffle_to_shards])
def test_other_columns_stay_as_they_are(crowded, stage):
    made = stage(crowded)
    assert made.columns[:len(crowded.columns)] == crowded.columns
    rows = made.collect()
    assert rows
    for row in rows:
        values = dict(zip(made.columns, row))
        assert all(values[c] == f"{c} {values['doc_id']}" for c in CLASHING)


def test_mix_keeps_columns_named_like_its_own(crowded):
    sizes = crowded.withColumn("size", F.lit(60)).drop("text", "copies")
    plain = {r["doc_id"]: r["copies"] for r in mixing.mix(sizes.select("doc_id", "source", "size")).collect()}
    rows = mixing.mix(sizes).collect()
    assert {r["doc_id"]: r["copies"] for r in rows} == plain
    assert all(r["band_"] == f"band_ {r['doc_id']}" and r["certain_"] == f"certain_ {r['doc_id']}" for r in rows)


def test_control_strings_split_over_parts_stay_text(spark):
    # Made-up parts: every control string, cut in two at every place.
    marks = [chat.TURN, chat.TEXT, chat.END, "<|image|>", "</s>", "<s>", "[INST]", "[/INST]", "<\\|end|>"]
    cuts = [(m[:i], m[i:]) for m in marks for i in range(len(m) + 1)]
    turns = [(n, 0, "assistant", [("text", f"x{a}", None, None), ("text", f"{b}y", None, None),
                                  ("image", None, "a.png", 784.0), ("text", b, None, None)]) for n, (a, b) in enumerate(cuts)]
    made = chat.format_conversations(spark.createDataFrame(
        turns, f"conv_id long, turn long, role string, content array<{chat.PART}>"))
    rows = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_parts(F.col("formatted")).alias("parts"),
                       chat.read_loss_text(F.col("formatted"), F.col("loss_runs")).alias("loss")).collect()
    assert len(rows) == len(cuts)
    for row in rows:
        a, b = cuts[row["conv_id"]]
        text = f"x{a}{b}y<|image|>{b}"
        assert [tuple(t) for t in row["turns"]] == [("assistant", text)] and row["loss"] == text
        parts = [("text", f"x{a}{b}y"), ("image", None)] + [("text", b)] * bool(b)
        assert [tuple(p) for p in row["parts"][0]] == parts


@pytest.mark.parametrize("tag", [
    "<title>", "<title ", "<html ", "<html>", "<head>", "<head ", "<!--", "<script>", "<head><title>", "<head><script>", "</head ", "<"])
def test_pages_of_open_tags_take_linear_time(tag):
    page = tag * (1_000_000 // len(tag))
    start = time.process_time()
    warc.derive("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", page)
    assert time.process_time() - start < 3


@pytest.mark.parametrize("page, title, language", [
    ("<html><title>A &amp; B</title>", "A & B", ""),
    ("<HTML dir=ltr LANG='de-AT'><TITLE class=x>\nA</TITLE><title>B</title>", "\nA", "de-AT"),
    ("<html><html lang=en><title>never closed", "", "en"),
    ("", "", ""),
])
def test_titles_and_languages(page, title, language):
    assert (warc.page_title(page), warc.page_language(page)) == (title, language)


def test_a_given_payload_digest_is_passed_on(spark):
    rows = spark.createDataFrame(
        [("<urn:uuid:1>", "u", "d", "one", "sha1:GIVEN"), ("<urn:uuid:2>", "u", "d", "two", None)],
        "record_id string, target_uri string, warc_date string, content string, payload_digest string")
    made = warc.derived_records(rows).collect()
    assert [r["source_payload_digest"] for r in made] == ["sha1:GIVEN"] * 2 + [warc.digest(b"two")] * 2
    assert "source-payload-digest: sha1:GIVEN\r\n" in made[0]["record"]
