"""Conversations as one training text each, with a loss mask.

A turn's content is a list of typed parts. Text parts go into the output;
image, audio and document parts leave a placeholder there and are listed, in
the same order, with the number of tokens that they will take up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A content part. ``amount`` is what its tokens are reckoned from: image tiles, seconds of audio, pages.
PART = "struct<type:string,text:string,uri:string,amount:double>"


@dataclass(frozen=True)
class Template:
    """Marks around turns, and what of a text must not be taken for a mark."""

    turn: str = "<|turn|>"
    end: str = "<|end|>"
    trained_role: str = "assistant"
    #: Tokens for each unit of an attachment's amount, by part type.
    tokens: dict = field(default_factory=lambda: {"image": 256.0, "audio": 25.0, "document": 1024.0})
    #: What follows the first character of control strings in this and other common templates.
    control: str = r"(?:<(?=\\*(?:\||/?s>|/?SYS>|<))|\[(?=\\*/?INST\]))"

    def escape(self, text: Column) -> Column:
        """A backslash more after the first character of each control string."""
        return F.regexp_replace(text, f"({self.control})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The text that :meth:`escape` was given."""
        return F.regexp_replace(text, f"({self.control})" + r"\\", "$1")


def text_part(text: Column) -> Column:
    """A content with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("double").alias("amount")))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each ``conv_id`` from rows with ``turn``, ``role`` and ``content`` (an array of ``PART``).

    - ``formatted``: the turns in order, each as turn mark, role, line feed,
      content and end mark. Control strings inside texts are escaped.
    - ``loss_spans``: where in ``formatted`` the text of trained turns lies, as
      ``start`` (from 0) and ``length`` in characters.
    - ``attachments``: for each placeholder, in order, ``type``, ``uri`` and ``tokens``.
    - ``n_turns``.

    Null texts, roles and contents count as empty. Turns with one number are
    ordered by role and content, and repeated rows are turns of their own. A
    conversation without a role or text still has its marks. A part of a type
    without a token rate has 0 tokens and the placeholder ``<|attachment|>``.
    """
    rates = F.create_map(*[F.lit(x) for kind, n in template.tokens.items() for x in (kind, float(n))])

    def is_text(part: Column) -> Column:
        return F.coalesce(part["type"] == "text", F.lit(True))

    def visit(read: Column, part: Column) -> Column:
        """Texts wait in ``open`` until a placeholder or the end, so that a control string can't hide in several parts."""
        mark = F.when(part["type"].isin(list(template.tokens)), part["type"]).otherwise(F.lit("attachment"))
        return F.when(is_text(part), F.struct(read["done"].alias("done"), F.concat(
            read["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))).otherwise(F.struct(
                F.concat(read["done"], template.escape(read["open"]), F.lit("<|"), mark, F.lit("|>")).alias("done"),
                F.lit("").alias("open")))

    visited = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "content",
        F.coalesce(F.aggregate("content", F.struct(F.lit("").alias("done"), F.lit("").alias("open")), visit,
                               lambda read: F.concat(read["done"], template.escape(read["open"]))), F.lit("")).alias("body"),
        F.transform(F.filter("content", lambda p: ~is_text(p)), lambda p: F.struct(
            p["type"].alias("type"), p["uri"].alias("uri"),
            F.ceil(F.coalesce(p["amount"] * rates[p["type"]], F.lit(0.0))).alias("tokens"))).alias("attached"))
    head = F.concat(F.lit(template.turn), template.escape(F.col("role")), F.lit("\n"))
    pieces = visited.withColumn("head", head).withColumn("piece", F.concat("head", "body", F.lit(template.end)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    placed = pieces.select(
        "conv_id", "role", "piece", "attached", F.length("body").alias("length"), F.row_number().over(order).alias("at"),
        (F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.length("piece") + F.length("head")).alias("start"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "at", "role", "piece", "attached", "start", "length"))).alias("t"))
    return whole.select(
        "conv_id", F.array_join("t.piece", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["role"] == template.trained_role),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].cast("long").alias("length"))).alias("loss_spans"),
        F.flatten(F.filter("t.attached", lambda a: a.isNotNull())).alias("attachments"),
        F.size("t").cast("long").alias("n_turns"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The roles and texts of a formatted conversation, as ``array<struct<role, text>>``.

    Placeholders of attachments stay in the texts.
    """
    turns = F.slice(F.split(formatted, _literal(template.turn)), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        template.unescape(F.substring_index(t, "\n", 1)).alias("role"),
        template.unescape(F.regexp_replace(
            F.regexp_replace(t, r"\A[^\n]*\n", ""), _literal(template.end) + r"\z", "")).alias("text")))


def loss_text(formatted: Column, spans: Column, template: Template = Template()) -> Column:
    """The unescaped texts under the loss mask, joined with nothing between."""
    return F.array_join(F.transform(spans, lambda s: template.unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def _literal(mark: str) -> str:
    return "".join("\\" + c if c in "|<>[](){}.*+?^$\\" else c for c in mark)


def conversation_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats plain-text conversations and reads them back.

    For each ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, line feed,
    text and line feed for each turn), ``loss_chars`` and ``loss_sha256`` (of
    all text under the loss mask) and ``formatted_chars``. Equal digests before
    and after training-data changes show that no text was lost or altered.
    """
    made = format_conversations(conversations.select(
        "conv_id", "turn", "role", text_part(F.col("text")).alias("content")), template)
    read = made.select("conv_id", read_turns(F.col("formatted"), template).alias("turns"),
                       loss_text(F.col("formatted"), F.col("loss_spans"), template).alias("loss"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
