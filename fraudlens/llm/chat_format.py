"""Chat formatting with typed content parts, a reversible template and a loss mask.

A turn's content is a list of parts. Text parts are written as they are, escaped; image, audio and document parts
become numbered placeholders, and the example records each attachment's reference and how many tokens its
placeholder expands to. Control strings start with ``<``; in texts and roles every backslash and ``<`` is escaped with
a backslash, so no text can imitate a control string and the conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.tables import hex_digest, whole_text

#: type: text, image, audio or document; ref: where the attachment is; units: pixels, seconds or pages.
PART = "struct<type:string,text:string,ref:string,units:double>"

#: Tokens that one unit expands to: an image patch covers 28 x 28 pixels, audio gives 25 frames a second, and a
#: document page counts as 1,024 tokens. Unknown units expand to one token.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 1024.0}

_BODY = r"[^\\<]*+(?:\\.[^\\<]*+)*+"
_PLACEHOLDER = r"<(?:image|audio|document):[0-9]+>"
_TURN = rf"(?s)<turn>({_BODY})<says>({_BODY}(?:{_PLACEHOLDER}{_BODY})*+)</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\<"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """Plain text as a content of one part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(f"array<{PART}>")


def _expanded(part: Column) -> Column:
    rate = F.element_at(F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair)), part["type"])
    return F.greatest(F.ceil(F.coalesce(part["units"] * rate, F.lit(1.0))), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame, train_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training example per conversation from rows of ``conv_id, turn, role, content`` (arrays of :data:`PART`).

    Turns are in order of ``turn``, NULL first; ties and repeated rows all stay, ordered by role and content. NULL
    role, content or text counts as empty; parts of unknown type are written as text. Rows with a NULL conv_id form
    one conversation. Other columns are ignored.

    Returns ``conv_id, n_turns, formatted``, ``loss_spans`` (code-point offsets of what the train roles said),
    ``attachments`` (placeholder, type, ref, tokens) in order, and ``attachment_tokens``.
    """
    content = F.coalesce("content", F.array().cast(f"array<{PART}>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    gathered = turns.select("conv_id", F.struct("turn", role.alias("role"), content.alias("content")).alias("t")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    media = lambda p: F.coalesce(p["type"].isin(*TOKENS_PER_UNIT), F.lit(False))
    attached = F.filter(F.flatten(F.transform("turns", lambda t: t["content"])), media)
    numbered = gathered.select("conv_id", "turns", F.transform(attached, lambda p, i: F.struct(
        F.concat(F.lit("<"), p["type"], F.lit(":"), (i + 1).cast("string"), F.lit(">")).alias("placeholder"),
        p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("tokens"))).alias("attachments"))

    def visit(state: Column, part: Column) -> Column:
        slot = F.element_at(F.col("attachments"), state["seen"] + 1)["placeholder"]
        piece = F.when(media(part), slot).otherwise(escape(whole_text(part["text"])))
        return F.struct(F.concat(state["body"], piece).alias("body"),
                        (state["seen"] + F.when(media(part), 1).otherwise(0)).alias("seen"))

    def add_turn(state: Column, turn: Column) -> Column:
        head = F.concat(F.lit("<turn>"), escape(turn["role"]), F.lit("<says>"))
        inner = F.aggregate(turn["content"], F.struct(F.lit("").alias("body"), state["seen"].alias("seen")), visit)
        start = state["at"] + F.length(head)
        end = start + F.length(inner["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + len("</turn>\n")).alias("at"), inner["seen"].alias("seen"),
            F.concat(state["pieces"], F.array(F.concat(head, inner["body"], F.lit("</turn>\n")))).alias("pieces"),
            F.when(turn["role"].isin(*train_roles), F.concat(state["loss"], F.array(span)))
            .otherwise(state["loss"]).alias("loss"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("seen"), F.array().cast("array<string>").alias("pieces"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return numbered.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "attachments",
                           F.aggregate("turns", start, add_turn).alias("built")).select(
        "conv_id", "n_turns", F.array_join("built.pieces", "").alias("formatted"),
        F.col("built.loss").alias("loss_spans"), "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, placeholders left in the texts."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def formatted_summary(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id, turn, role, text``) and digest what the formatted examples hold.

    Turns and loss text are read back from the formatted string, so the digests prove that nothing was lost.
    """
    examples = format_conversations(turns.withColumn("content", text_part(F.col("text"))))
    told = F.array_join(F.transform(read_turns(F.col("formatted")),
                                    lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))), "")
    return examples.select("conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                           hex_digest(told).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                           hex_digest(loss).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
                           "attachment_tokens")
