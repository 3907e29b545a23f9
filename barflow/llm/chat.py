"""Apply a chat template to multimodal training conversations, using only Spark SQL.

A turn is a role and a list of parts: text, images, audio and documents. It is rendered as::

    <|turn|>user<|says|>What is this?
    <|image_1|><|end|>

with a newline between parts and after the end marker. Each attachment produces a numbered
placeholder and a record of its source and the number of tokens it will expand into. Control strings
inside texts and roles are reversibly escaped with a backslash after their first character.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from barflow.functions.series import Series
from barflow.operators.groups import Groups
from barflow.operators.long_series import number_skewed_rows

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>\n"

# Strings that must be escaped: this template's marker prefix and other common templates' markers.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

ATTACHMENT_TYPES = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_CONVERSATION_SERIES = Series(("conversation",), ("is_unnumbered", "turn", "role"))


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct, such as ``content_part("text", text=col("message"))``."""
    if (
        part_type not in ("text", *ATTACHMENT_TYPES)
        or fields.keys() - PART_FIELDS.keys()
    ):
        raise ValueError(
            f"There is no {part_type} part with the fields {sorted(fields)}"
        )
    values = fields | {"type": lit(part_type)}
    return struct(
        *(values.get(n, lit(None)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


def _control_start_pattern(backslashes: str) -> str:
    """Build a regex for a control string's first character when followed by ``backslashes``."""
    return "|".join(
        f"{re.escape(marker[0])}(?={backslashes}{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    """Escape each control string with a backslash, adding another if it is already escaped."""
    return regexp_replace(text, _control_start_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, "(" + _control_start_pattern(r"\\++") + r")\\", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part by type. Set the fields or override a method to match an encoder.

    An attachment with missing or non-positive size metadata counts as ``unmeasured_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unmeasured_tokens: int = 256

    def visit(self, part: Column, attachment_no: Column) -> Column:
        """Return the part's rendered ``body`` and, for an attachment, its ``n_tokens``."""
        return (
            when(part["type"] == "image", self.visit_image(part, attachment_no))
            .when(part["type"] == "audio", self.visit_audio(part, attachment_no))
            .when(part["type"] == "document", self.visit_document(part, attachment_no))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part with its control strings escaped."""
        return _flat_part_struct(escape(coalesce(part["text"], lit(""))), lit(None))

    def visit_image(self, part: Column, attachment_no: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        patches_x, patches_y = (
            ceil(_positive_or_null(part[n]) / self.patch_pixels)
            for n in ("width", "height")
        )
        return self._placeholder("image", attachment_no, patches_x * patches_y)

    def visit_audio(self, part: Column, attachment_no: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        n_tokens = ceil(_positive_or_null(part["seconds"]) * self.tokens_per_second)
        return self._placeholder("audio", attachment_no, n_tokens)

    def visit_document(self, part: Column, attachment_no: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        pages = _positive_or_null(part["pages"]).cast("bigint")
        return self._placeholder(
            "document", attachment_no, pages * self.tokens_per_page
        )

    def _placeholder(
        self, part_type: str, attachment_no: Column, n_tokens: Column
    ) -> Column:
        body = concat(lit(f"<|{part_type}_"), attachment_no.cast("string"), lit("|>"))
        return _flat_part_struct(body, coalesce(n_tokens, lit(self.unmeasured_tokens)))


def _positive_or_null(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value)


def _flat_part_struct(body: Column, n_tokens: Column) -> Column:
    return struct(body.alias("body"), n_tokens.cast("bigint").alias("n_tokens"))


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    segment_turns: int = 4096,
) -> DataFrame:
    """Convert rows of (conv_id, turn, role, parts) into training examples.

    A conversation of up to ``segment_turns`` turns is one example, and its parts are shuffled once.
    A longer one is flagged ``is_split``: its rows are numbered across the cluster and split every
    ``segment_turns`` turns, regardless of ``turn`` values, so no task collects it. An example has:

    - its 0-based ``segment`` index;
    - ``formatted`` and ``n_turns``;
    - ``loss_spans``: the start and length of each text part from ``target_role`` only;
    - ``attachments`` in placeholder order, and their total ``attachment_tokens``.

    Starts are 0-based UTF-8 byte offsets into ``formatted``. Turns are sorted ascending, nulls
    last, with ties broken by role and parts; duplicate rows are kept as separate turns. A null
    role, text, part or list of parts is treated as empty, a part of unknown type as text, and null
    ids as one conversation. Other input columns are ignored.
    """
    if segment_turns < 1:
        raise ValueError("A segment must hold at least one turn")
    example_keys = ("conv_id", "segment", "is_split")
    turn_window = Window.partitionBy(*example_keys).orderBy(
        *_CONVERSATION_SERIES.order, "parts"
    )
    segmented_df = _with_segment(turns_df, segment_turns)
    parts_df = segmented_df.withColumn(
        "turn_no", row_number().over(turn_window) - 1
    ).select(
        *example_keys,
        "turn_no",
        "role",
        (array_size("parts") - 1).alias("last_part"),
        posexplode_outer("parts").alias("part_no", "part"),
    )

    part_window = Window.partitionBy(*example_keys).orderBy("turn_no", "part_no")
    is_attachment = col("part.type").isin(*ATTACHMENT_TYPES)
    part_no = col("part_no")
    header = concat(lit(TURN), escape(col("role")), lit(SAYS))
    prefix = when(part_no > 0, "\n").otherwise(header)
    suffix = when(part_no < col("last_part"), "").otherwise(END)
    body_end = F.sum(octet_length("piece")).over(part_window) - octet_length(suffix)
    rendered_df = (
        parts_df.withColumn("number", count_if(is_attachment).over(part_window))
        .withColumn("flat", visitor.visit(col("part"), col("number")))
        .withColumn("piece", concat(prefix, "flat.body", suffix))
        .withColumn("length", octet_length("flat.body"))
        .withColumn("start", (body_end - col("length")).cast("int"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_text = col("flat.n_tokens").isNull()
    is_loss_span = is_text & (col("role") == target_role) & (col("length") > 0)
    attachment_fields = (
        "length",
        "number",
        "turn_no",
        "part.type",
        "part.uri",
        "flat.n_tokens",
    )
    return rendered_df.groupBy(*example_keys).agg(
        array_join(collect_sorted(lit(True), "piece")["piece"], "").alias("formatted"),
        (F.max("turn_no") + 1).cast("bigint").alias("n_turns"),
        collect_sorted(is_loss_span, "length").alias("loss_spans"),
        collect_sorted(~is_text, *attachment_fields).alias("attachments"),
        coalesce(F.sum("flat.n_tokens"), lit(0)).alias("attachment_tokens"),
    )


def _with_segment(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    turns_df = turns_df.select(
        "conv_id",
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
    )
    groups = Groups.measure(turns_df, _CONVERSATION_SERIES.keys, segment_turns)
    short_df, long_df = groups.split(turns_df)
    unsplit_df = short_df.withColumns(
        {"segment": lit(0).cast("bigint"), "is_split": lit(False)}
    )
    if groups.heavy is None:
        return unsplit_df
    numbered_df = number_skewed_rows(
        long_df, _CONVERSATION_SERIES, groups, ties=["parts"]
    )
    segment = floor((col("row_no") - 1) / segment_turns)
    split_df = numbered_df.withColumns({"segment": segment, "is_split": lit(True)})
    return unsplit_df.unionByName(split_df.drop("row_no"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into (role, text) turns, leaving placeholders in the text."""

    def parse_turn(block: Column) -> Column:
        content = substring_index(substring_index(block, SAYS, -1), END, 1)
        role = substring_index(block, SAYS, 1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    blocks = F.filter(split(formatted, re.escape(TURN)), lambda _, index: index > 0)
    return transform(blocks, parse_turn)


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span."""

    def extract_texts(data: Column) -> Column:
        slices = transform(
            spans, lambda span: substring(data, span["start"] + 1, span["length"])
        )
        return transform(slices, lambda text: unescape(text.cast("string")))

    # Bind the bytes as a lambda argument so the cast is evaluated once rather than per span.
    return transform(array(formatted.cast("binary")), extract_texts)[0]
