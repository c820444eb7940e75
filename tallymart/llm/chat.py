"""Render multimodal conversations as training text using built-in Spark functions.

Each turn is rendered as `[INST]role[/INST]content</s>`, with content parts separated by newlines.
Text is inlined, while images, audio clips and documents become numbered placeholders such as
`<image:1>`. The output also includes loss spans and each attachment's reference and token count.

Control tokens inside a role or text are escaped by inserting a backslash after the first character,
in addition to any already there. This prevents turn injection and is fully reversible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.expressions import let, null_to_empty, running_sums
from tallymart.operators.ordered import OrderedWindow

ROLE_START = "[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"
MEDIA = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_CONTROL_TOKEN_LOOKAHEAD = rf"(?=\\*+(?:/?s>|/?INST\]|(?:{'|'.join(MEDIA)}):))"
_ATTACHMENT_FIELDS = ("number", "type", "ref", "start", "tokens")


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, rf"[<\[]{_CONTROL_TOKEN_LOOKAHEAD}", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type, with unspecified `PART_FIELDS` set to null."""
    cols = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            cols.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def _make_piece(
    text: Column | None = None,
    in_loss: Column | bool = False,
    part: Column | None = None,
    tokens: Column | int = 0,
) -> Column:
    """Build a struct for one output piece: literal text or a not-yet-numbered attachment."""
    attachment_cols = (
        F.lit(None) if part is None else part[name] for name in ("type", "ref")
    )
    return F.struct(F.lit(text), F.lit(in_loss), *attachment_cols, F.lit(tokens)).cast(
        "struct<text:string,in_loss:boolean,type:string,ref:string,tokens:long>"
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts content parts to output pieces. Override methods for model-specific token counts.

    An attachment with a missing or non-positive size, duration or page count expands to one token.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column, in_loss: Column) -> Column:
        """Dispatch on the part's type, treating null or unknown types as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part, in_loss))
        )

    def visit_text(self, part: Column, in_loss: Column) -> Column:
        """Build a text piece with control tokens escaped."""
        return _make_piece(escape(null_to_empty(part["text"])), in_loss)

    def visit_image(self, part: Column) -> Column:
        """Build an image attachment with one token per patch."""
        patch_cols, patch_rows = (
            F.ceil(F.greatest(part[dimension], F.lit(0)) / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self.attachment(part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Build an audio attachment with a fixed number of tokens per second."""
        seconds = part["seconds"].try_cast("decimal(18,6)")
        return self.attachment(part, F.ceil(seconds * self.audio_tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Build a document attachment with a fixed number of tokens per page."""
        return self.attachment(part, part["pages"].cast("long") * self.tokens_per_page)

    @staticmethod
    def attachment(part: Column, tokens: Column) -> Column:
        """Build an attachment placeholder with the given token count (at least one)."""
        return _make_piece(part=part, tokens=F.greatest(tokens, F.lit(1)))


def _flatten_turn(
    turn: Column, visitor: PartVisitor, loss_roles: Sequence[str]
) -> Column:
    role = null_to_empty(turn["role"])
    header = F.concat(F.lit(ROLE_START), escape(role), F.lit(ROLE_END))

    def render_part(part: Column, index: Column) -> Column:
        line_break = _make_piece(F.when(index > 0, "\n").otherwise(""))
        return F.array(line_break, visitor.visit(part, role.isin(list(loss_roles))))

    content = F.coalesce(F.flatten(F.transform(turn["parts"], render_part)), F.array())
    return F.concat(
        F.array(_make_piece(header)), content, F.array(_make_piece(F.lit(TURN_END)))
    )


def _number_placeholders(pieces: Column) -> Column:
    def assign_number(piece: Column, number: Column) -> Column:
        placeholder = F.concat(
            F.lit("<"), piece["type"], F.lit(":"), number, F.lit(">")
        )
        text = F.coalesce(piece["text"], placeholder)
        return piece.withField("text", text).withField("number", number)

    counts = running_sums(
        F.transform(pieces, lambda piece: piece["text"].isNull().cast("int"))
    )
    return F.zip_with(pieces, F.slice(counts, 2, F.size(pieces)), assign_number)


def _add_start_offsets(pieces: Column) -> Column:
    starts = running_sums(F.transform(pieces, lambda piece: F.length(piece["text"])))
    return F.zip_with(
        pieces,
        F.slice(starts, 1, F.size(pieces)),
        lambda piece, pos: piece.withField("start", pos),
    )


def _assemble(pieces: Column) -> Column:
    def to_span(piece: Column) -> Column:
        end = piece["start"] + F.length(piece["text"])
        return F.struct(piece["start"].alias("start"), end.alias("end"))

    def to_attachment(piece: Column) -> Column:
        return F.struct(*(piece[name].alias(name) for name in _ATTACHMENT_FIELDS))

    attachment_pieces = F.filter(pieces, lambda piece: piece["type"].isNotNull())
    tokens = F.aggregate(
        pieces["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return F.struct(
        F.array_join(pieces["text"], "").alias("text"),
        F.transform(F.filter(pieces, lambda piece: piece["in_loss"]), to_span).alias(
            "loss_spans"
        ),
        F.transform(attachment_pieces, to_attachment).alias("attachments"),
        tokens.alias("attachment_tokens"),
    )


def _group_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Group into (conv_id, segment, continuation, turns) rows of up to `max_turns` sorted turns."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    segmented_df = turns.select(
        "conv_id",
        F.call_function("div", turn_number, F.lit(max_turns)).alias("segment"),
        F.struct(turn_number.alias("number"), "role", "parts").alias("turn"),
        # The source partition ID is the only available tiebreaker for duplicate rows.
        F.spark_partition_id().alias("origin"),
    )
    window = OrderedWindow.of_any_size(
        segmented_df, ["conv_id", "segment"], ["turn", "origin"]
    )
    ranked_df = window.with_earlier(earlier=(F.sum, F.lit(1))).result()
    continuation = F.call_function("div", F.zeroifnull("earlier"), F.lit(max_turns))
    return ranked_df.groupBy(
        "conv_id", "segment", continuation.alias("continuation")
    ).agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def format_conversations(
    turns: DataFrame,
    *,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, parts), where `parts` is an array of `content_part`.

    Returns `conv_id`, `segment`, `continuation`, `text`, `loss_spans` as (start, end) code point
    offsets, `attachments` as (number, type, ref, start, tokens) and `attachment_tokens`.

    Each output row has at most `turns_per_segment` turns. A new `segment` starts whenever the turn
    number reaches a multiple of that limit. If null or tied turn numbers overflow a segment, the
    excess goes into additional `continuation` rows. Sort by these two columns to reassemble the
    text. This distributes very large conversations across tasks without truncating them.

    Null roles, texts and part lists are treated as empty. A null conversation ID forms its own
    group. Null turn numbers sort last, ties are broken by role and then content, and duplicate rows
    produce duplicate turns. Texts are never truncated. Other columns are ignored, and empty input
    produces no rows.
    """
    if turns_per_segment < 1:
        raise ValueError("a segment must hold at least one turn")
    grouped_df = _group_turns(turns, turns_per_segment)
    pieces = F.flatten(
        F.transform("turns", lambda turn: _flatten_turn(turn, visitor, loss_roles))
    )
    rendered = let(
        let(let(pieces, _number_placeholders), _add_start_offsets), _assemble
    )
    return grouped_df.select(
        "conv_id", "segment", "continuation", F.inline(F.array(rendered))
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of unescaped (role, content) structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        role = F.substr(header, F.lit(len(ROLE_START) + 1))
        content = F.substring_index(turn, ROLE_END, -1)
        return F.struct(
            unescape(role).alias("role"), unescape(content).alias("content")
        )

    return F.transform(
        F.filter(F.split(text, TURN_END), lambda turn: turn != ""), parse_turn
    )


def loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text covered by `loss_spans`, without separators."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substr(text, span["start"] + 1, span["end"] - span["start"]))

    return F.array_join(F.transform(loss_spans, extract_span), "")
