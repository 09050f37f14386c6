"""Conversations as training text with a loss mask, written with Spark's own functions only.

A turn has a role and a list of typed parts.  One visitor turns each part into text: text parts are kept,
images, audio and documents become a placeholder, in order.  What a placeholder stands for is recorded beside
the text, with the number of tokens that it will be expanded to.  Control strings inside texts and roles are
escaped, so that only the template marks turns, and ``read_turns`` gives back every turn exactly.

Defined results: turns are ordered by ``turn`` (null first), then role and text; repeated turns are all kept.
Null texts are empty, turns without parts are empty, null roles read back as ''.  Null conversation ids form one
conversation.  Parts of an unknown kind count as text.  Adjacent text parts are joined.  A media part without its
measure expands to one token.  An empty table gives an empty table.  A conversation becomes one value, so it must fit one task
(Spark holds up to 2 GB in a value).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Type of the parts of a turn: an image has a width and height in pixels, audio its seconds, a document its pages.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENTS = "array<struct<kind: string, ref: string, tokens: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, and the tokens that attachments expand to.

    A turn is written as ``role_opens``, the role, ``role_closes``, its text and ``turn_closes``.  ``foreign`` control
    strings are escaped as well: tokenizers may know them.
    """

    role_opens: str = "[ROLE]"
    role_closes: str = "[/ROLE]"
    turn_closes: str = "</s>"
    image: str = "[IMG]"
    audio: str = "[AUDIO]"
    document: str = "[DOC]"
    foreign: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"
    image_patch: int = 28
    audio_tokens_per_second: float = 12.5
    document_tokens_per_page: int = 800

    def __post_init__(self) -> None:
        controls = self.controls
        firsts = {c[0] for c in controls}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in controls):
            raise ValueError("control strings need a first character that no control string has further on, and no backslash")

    @property
    def placeholders(self) -> dict[str, str]:
        return {"image": self.image, "audio": self.audio, "document": self.document}

    @property
    def controls(self) -> list[str]:
        return [self.role_opens, self.role_closes, self.turn_closes, *self.placeholders.values(), *self.foreign]

    def _pattern(self, behind_first: str) -> str:
        """The first character of a control string that may have backslashes behind it."""
        return "|".join(f"{re.escape(c[0])}{behind_first}(?=\\\\*{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        """Put one more backslash behind the first character of every control string."""
        return F.regexp_replace(text, self._pattern(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        first = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        return F.regexp_replace(text, rf"(?<=[{first}])\\(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in self.controls)}))", "")


def _visit(template: ChatTemplate, part: Column) -> Column:
    """Text of a part, and for an attachment what it stands for and its tokens."""
    patches = lambda pixels: F.ceil(F.greatest(part[pixels], F.lit(1)) / template.image_patch)
    tokens = (F.when(part["kind"] == "image", patches("width") * patches("height"))
              .when(part["kind"] == "audio", F.ceil(part["seconds"] * template.audio_tokens_per_second))
              .when(part["kind"] == "document", part["pages"].cast("long") * template.document_tokens_per_page))
    text = template.escape(F.coalesce(part["text"], F.lit("")))
    for kind, placeholder in template.placeholders.items():
        text = F.when(part["kind"] == kind, F.lit(placeholder)).otherwise(text)
    attached = F.when(part["kind"].isin(*template.placeholders), F.struct(
        part["kind"].alias("kind"), part["ref"].alias("ref"), F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens")))
    return F.struct(text.alias("text"), attached.alias("attached"))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, and ``parts`` or plain ``text``).

    ``formatted`` is the text.  ``loss`` lists the spans that are learned, those of the ``learned_role``, as ``start`` and
    ``length`` in its UTF-8 bytes.  ``attachments`` belong to the placeholders, in their order; ``media_tokens`` is how many
    tokens these expand to.
    """
    if "parts" in turns.columns:
        rows = turns.select("conv_id", "turn", "role", F.transform("parts", lambda part: _visit(template, part)).alias("_visited"))
        body, attached = F.array_join("_visited.text", ""), F.array_compact("_visited.attached")
    else:
        rows, body, attached = turns, template.escape(F.col("text")), F.lit(None)
    opened = F.concat(F.lit(template.role_opens), template.escape(F.coalesce("role", F.lit(""))), F.lit(template.role_closes))
    rows = rows.select("conv_id", "turn", F.col("role").eqNullSafe(template.learned_role).alias("learned"), opened.alias("opened"),
                       F.coalesce(body, F.lit("")).alias("body"), F.coalesce(attached.cast(ATTACHMENTS), F.array().cast(ATTACHMENTS)).alias("attached"))

    # Running lengths and the final grouping use one shuffle by conversation.
    in_order = Window.partitionBy("conv_id").orderBy("turn", "opened", "body", "attached")
    size = F.octet_length("opened") + F.octet_length("body") + len(template.turn_closes.encode())
    before = F.coalesce(F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.select(
        "conv_id", F.struct(F.row_number().over(in_order).alias("place"), F.concat("opened", "body", F.lit(template.turn_closes)).alias("written"),
                            "learned", (before + F.octet_length("opened")).cast("int").alias("start"), F.octet_length("body").alias("length"), "attached").alias("turn"))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return chats.select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        F.flatten("turns.attached").alias("attachments"),
        F.aggregate(F.flatten("turns.attached"), F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("media_tokens"))


def read_turns(formatted: str, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text again: ``role`` and ``parts``, each with its ``kind`` and, for texts, ``text``."""
    holders = "|".join(re.escape(p) for p in template.placeholders.values())

    def part(piece: Column) -> Column:
        kind = F.lit("text")
        for name, placeholder in template.placeholders.items():
            kind = F.when(piece == placeholder, name).otherwise(kind)
        return F.struct(kind.alias("kind"), F.when(kind == "text", template.unescape(piece)).alias("text"))

    def turn(written: Column) -> Column:
        halves = F.split(written, re.escape(template.role_closes), 2)
        pieces = F.filter(F.split(halves[1], f"(?={holders})|(?<={holders})"), lambda piece: piece != "")
        return F.struct(template.unescape(F.substr(halves[0], F.lit(len(template.role_opens) + 1))).alias("role"), F.transform(pieces, part).alias("parts"))

    return F.transform(F.filter(F.split(formatted, re.escape(template.turn_closes)), lambda written: written != ""), turn)


def learned_texts(formatted_bytes: str, loss: str, template: ChatTemplate = ChatTemplate()) -> Column:
    """The texts under the loss mask, from the formatted text as bytes."""
    span = lambda s: F.substring(formatted_bytes, s["start"] + 1, s["length"])
    return F.transform(loss, lambda s: template.unescape(F.decode(span(s), "UTF-8")))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and read them back: number and digest of turns, length and digest of what is learned."""
    chats = format_chats(turns, template).select("conv_id", "formatted", F.encode("formatted", "UTF-8").alias("bytes"), "loss")
    spoken = lambda t: F.concat(t["role"], F.lit("\n"), F.array_join(t["parts"]["text"], ""), F.lit("\n"))
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), F.octet_length("bytes").cast("long").alias("formatted_bytes"),
                        read_turns("formatted", template).alias("turns"), F.array_join(learned_texts("bytes", "loss", template), "").alias("learned"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(F.transform("turns", spoken), ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "formatted_bytes")
