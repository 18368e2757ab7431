"""Chat conversations as training text, with typed content parts.

A turn's content is a list of parts: text, images, audio and documents.  A
visitor for each kind flattens the list into one string, in which every
attachment leaves a placeholder; the i-th placeholder of a conversation stands
for its i-th recorded attachment, with the number of tokens it expands to.

Texts cannot imitate the markup: a control string inside a text (this
template's own, or one that common vocabularies reserve) gets a backslash after
its first character, which ``unescape`` takes out again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(/?s>|/?INST\]|\|)"

PART = "struct<kind:string,text:string,ref:string,amount:double>"

# Tokens per unit of amount: image pixels, seconds of audio, document pages.
TOKEN_RATES = {"image": 1 / (28 * 28), "audio": 25.0, "document": 1_000.0}


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _visited(body: Column, kind: Column, ref: Column, tokens: Column) -> Column:
    return F.struct(body.alias("body"), F.struct(
        kind.alias("kind"), ref.alias("ref"), tokens.cast("long").alias("tokens")).alias("attachment"))


def visit_text(part: Column) -> Column:
    """The text as it is, no attachment."""
    nothing = F.lit(None).cast("string")
    return _visited(F.coalesce(part["text"], F.lit("")), nothing, nothing, F.lit(0))


def visit_attachment(kind: str, rate: float) -> Callable[[Column], Column]:
    """A placeholder and the attachment it stands for."""
    def visit(part: Column) -> Column:
        tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(part["amount"], F.lit(0.0)) * rate))
        return _visited(F.lit(f"<|{kind}|>"), F.lit(kind), part["ref"], tokens)
    return visit


def visitors(rates: dict[str, float] = TOKEN_RATES) -> dict[str, Callable[[Column], Column]]:
    """The visitor of each kind of attachment; every other part counts as text."""
    return {kind: visit_attachment(kind, rate) for kind, rate in rates.items()}


def _joined(seen: Column) -> Column:
    """Bodies of visited parts in one string.

    Texts between two attachments are joined before they are escaped, for a
    control string may be split over them.
    """
    state = lambda done, text: F.struct(done.alias("done"), text.alias("text"))
    return F.aggregate(
        seen, state(F.lit(""), F.lit("")),
        lambda s, v: F.when(v["attachment"]["kind"].isNull(), state(s["done"], F.concat(s["text"], v["body"]))).otherwise(
            state(F.concat(s["done"], escape(s["text"]), v["body"]), F.lit(""))),
        lambda s: F.concat(s["done"], escape(s["text"])))


def flatten_parts(content: Column, rates: dict[str, float] = TOKEN_RATES) -> Column:
    """``body`` and ``attachments`` of a list of parts; a null list is empty."""
    def visit(part: Column) -> Column:
        found = visit_text(part)
        for kind, visitor in visitors(rates).items():
            found = F.when(part["kind"] == kind, visitor(part)).otherwise(found)
        return found

    seen = F.transform(F.coalesce(content, F.array().cast(f"array<{PART}>")), visit)
    return F.struct(
        _joined(seen).alias("body"),
        F.filter(F.transform(seen, lambda v: v["attachment"]), lambda a: a["kind"].isNotNull()).alias("attachments"))


def text_part(text: Column) -> Column:
    """A list of one text part; null text counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("amount")))


def format_conversations(turns: DataFrame, rates: dict[str, float] = TOKEN_RATES) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and content (a list of parts).

    ``formatted`` is the training text.  ``loss_runs`` has three lengths per
    turn: characters to skip, characters that count in the loss (an
    assistant's content) and characters to skip after them.  ``attachments``
    are in the order of their placeholders.  Turns follow their number; equal
    numbers follow role and content, null first, and repeated rows stay.  A
    null role counts as empty.  A conversation is one value of at most 2 GB.
    """
    role = F.coalesce("role", F.lit(""))
    flat = turns.select("conv_id", "turn", role.alias("role"), flatten_parts(F.col("content"), rates).alias("part"))
    one = flat.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", "part.body", "part.attachments"))).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
    return one.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["body"], F.lit(END))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            F.length(head(t)).alias("skip"),
            F.when(t["role"] == "assistant", F.length(t["body"])).otherwise(0).alias("take"),
            (F.when(t["role"] == "assistant", 0).otherwise(F.length(t["body"])) + len(END)).alias("rest"),
        )).alias("loss_runs"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    raw = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(raw, lambda x: F.struct(
        unescape(F.substring(F.substring_index(x, TEXT, 1), len(TURN) + 1, 2**31 - 1)).alias("role"),
        unescape(F.substring_index(x, TEXT, -1)).alias("text")))


def read_parts(formatted: Column, kinds: Iterable[str] = tuple(TOKEN_RATES)) -> Column:
    """Per turn, its runs of text as they were and the kinds of attachments between them.

    Unlike ``read_turns``, this tells an attachment from a text that quotes its placeholder.
    """
    mark = rf"<\|(?:{'|'.join(kinds)})\|>"
    part = lambda x: F.when(x.rlike(f"^{mark}$"), F.struct(
        F.regexp_extract(x, r"^<\|(.*)\|>$", 1).alias("kind"), F.lit(None).cast("string").alias("text"))).otherwise(
        F.struct(F.lit("text").alias("kind"), unescape(x).alias("text")))
    pieces = lambda body: F.filter(F.split(body, f"(?={mark})|(?<={mark})"), lambda x: x != "")
    raw = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(raw, lambda x: F.transform(pieces(F.substring_index(x, TEXT, -1)), part))


def read_loss_text(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped."""
    raw = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.array_join(F.zip_with(raw, loss_runs, lambda x, run: unescape(
        F.substring(x, run["skip"] + 1, run["take"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and summarise what the output holds.

    Per conversation: its turns and their digest (role, newline, text, newline
    each), the length and digest of the text that counts in the loss, and the
    length of the training text.
    """
    made = format_conversations(conversations.withColumn("content", text_part(F.col("text"))))
    read = made.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                       read_turns(F.col("formatted")).alias("turns"),
                       read_loss_text(F.col("formatted"), F.col("loss_runs")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
