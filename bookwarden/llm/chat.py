"""Build chat training examples by prefix-target expansion: one example per reply, with all earlier turns as context.

Uses only column expressions. Each conversation is rendered once, and its examples are prefixes of that text. Very
long conversations are rendered in parts with a bounded number of turns, so no single row or task holds an entire one.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwarden.llm.tables import stored
from bookwarden.operators.joins import lookup_join
from bookwarden.operators.sequences import add_sequence_columns
from bookwarden.operators.skew import get_shuffle_partitions

_EXAMPLES_PER_CHUNK = 512
_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that formats each turn as ``turn_start role_start <role> role_end <text> turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    delimiter, so delimiters appear only where the template emits them.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        delimiters = astuple(self)
        tail_chars = "".join(delimiter[1:] for delimiter in delimiters)
        if any(
            len(delimiter) < 2 or "\\" in delimiter or delimiter[0] in tail_chars
            for delimiter in delimiters
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a first one used nowhere else."
            )

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for delimiter in astuple(self):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]}\\{delimiter[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start + self.role_start),
            self.escape(role),
            F.lit(self.role_end),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` turns."""
        prefix, separator, suffix = map(
            re.escape, (self.turn_start + self.role_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){prefix}(.*?){separator}(.*?){suffix}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    assistant_role: str = "assistant",
    keep_unanswered: bool = False,
    part_turns: int = 512,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one training example per ``assistant_role`` turn.

    The output schema is ``(conv_id, example_no, is_whole, text, loss_start, loss_end, part_no, is_last_part)``. Each
    example ends with its reply, and the loss mask covers only the reply's code points, from ``loss_start`` up to
    ``loss_end``. ``is_whole`` marks examples containing the entire conversation. With ``keep_unanswered``, a
    conversation that doesn't end in a reply gets an extra, whole example with an empty loss mask, so no turn is lost.

    An example of up to ``part_turns`` turns is one row. Longer examples have one row per ``part_turns`` turns, to be
    concatenated in ``part_no`` order. The reply is in the last part, and the loss offsets are relative to that part.

    Null roles and texts are treated as empty strings. Turns are ordered by number (nulls last), then role, then text,
    and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    if part_turns < 1:
        raise ValueError(f"part_turns must be at least 1, got {part_turns}")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("conv_id").alias("key")
    keyed_df = turns_df.select(
        "conv_id", join_key, F.isnull("turn").alias("is_unnumbered"), "turn", role, text
    )
    long_convs_df = stored(
        keyed_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .select(join_key, "count")
    )

    short_turns_df = lookup_join(
        keyed_df, long_convs_df, "key", "left_anti"
    ).withColumn("is_final", F.lit(True))
    zero = F.lit(0).cast("long")
    whole_no = F.when(F.col("closes"), F.size("cuts") - 1)
    transcripts_df = _build_transcripts(
        short_turns_df, ["conv_id"], template, assistant_role, keep_unanswered
    )
    examples_df = _last_parts(
        transcripts_df.withColumns(
            {"part_no": zero, "first": zero, "whole_no": whole_no}
        )
    )
    if long_convs_df.isEmpty():
        return examples_df
    split_df = _split_long_conversations(keyed_df, long_convs_df, part_turns)
    parts_df = _add_example_numbers(
        stored(
            _build_transcripts(
                split_df, ["key", "part_no"], template, assistant_role, keep_unanswered
            )
        )
    )
    return examples_df.unionByName(_last_parts(parts_df)).unionByName(
        _context_parts(parts_df)
    )


def _split_long_conversations(
    turns_df: DataFrame, long_convs_df: DataFrame, part_turns: int
) -> DataFrame:
    """Return the turns of long conversations with a ``part_no`` and an ``is_final`` flag for the last part."""
    # The id only breaks ties between interchangeable duplicate rows, so large runs of them can be range-partitioned.
    long_turns_df = lookup_join(turns_df, long_convs_df, "key", "inner").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered_df = add_sequence_columns(
        long_turns_df, "key", [*_TURN_ORDER, "copy"], keys_from=turns_df
    )
    part_no, final_part_no = (
        F.expr(f"({name} - 1) DIV {part_turns}") for name in ("position", "count")
    )
    return numbered_df.withColumns(
        {"part_no": part_no, "is_final": part_no == final_part_no}
    )


def _build_transcripts(
    turns_df: DataFrame,
    group_cols: list[str],
    template: ChatTemplate,
    assistant_role: str,
    keep_unanswered: bool,
) -> DataFrame:
    """Render each part, with its example boundaries (``cuts``) and whether one ends the conversation (``closes``)."""
    turn_window = Window.partitionBy(*group_cols).orderBy(*_TURN_ORDER)
    body = template.escape(F.col("text"))
    rendered_turn = F.concat(
        template.header(F.col("role")), body, F.lit(template.turn_end)
    )
    offsets_df = turns_df.withColumns(
        {
            "end": F.sum(F.length(rendered_turn))
            .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
            "is_last": F.lead("role").over(turn_window).isNull() & F.col("is_final"),
        }
    )
    is_reply = F.col("role") == assistant_role
    is_boundary = is_reply | (F.col("is_last") & keep_unanswered)
    loss_end = F.col("end") - len(template.turn_end)
    loss_start = loss_end - F.when(is_reply, F.length(body)).otherwise(0)
    boundary = F.struct(
        "end", loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered_turn.alias("piece")))
    )
    return offsets_df.groupBy(*group_cols).agg(
        F.array_join(sorted_turns["piece"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_boundary, boundary))).alias("cuts"),
        F.bool_or(is_boundary & F.col("is_last")).alias("closes"),
    )


def _add_example_numbers(parts_df: DataFrame) -> DataFrame:
    """Add each part's ``first`` example number, plus the conversation's ``examples`` count and ``whole_no``."""
    conv_window = Window.partitionBy("key")
    part_examples = F.col("ending")
    total_examples = F.sum(part_examples).over(conv_window)
    counts_df = parts_df.select(
        "key", "part_no", "closes", F.size("cuts").alias("ending")
    ).select(
        "key",
        "part_no",
        (
            F.sum(part_examples).over(conv_window.orderBy("part_no")) - part_examples
        ).alias("first"),
        total_examples.alias("examples"),
        F.when(F.bool_or("closes").over(conv_window), total_examples - 1).alias(
            "whole_no"
        ),
    )
    # These rows fan out downstream, so set an explicit partition count to stop small partitions being coalesced.
    repartitioned_df = parts_df.repartition(
        get_shuffle_partitions(parts_df), "key", "part_no"
    )
    return repartitioned_df.join(counts_df, ["key", "part_no"], "left").withColumn(
        "conv_id", F.col("key.conv_id")
    )


def _last_parts(parts_df: DataFrame) -> DataFrame:
    """Return the last part of each example, truncated at the example's end offset."""
    boundaries_df = parts_df.select("*", F.posexplode("cuts").alias("index", "cut"))
    example_no = F.col("first") + F.col("index")
    return boundaries_df.select(
        "conv_id",
        example_no.alias("example_no"),
        example_no.eqNullSafe(F.col("whole_no")).alias("is_whole"),
        F.left("transcript", "cut.end").alias("text"),
        "cut.loss_start",
        "cut.loss_end",
        "part_no",
        F.lit(True).alias("is_last_part"),
    )


def _context_parts(parts_df: DataFrame) -> DataFrame:
    """Replicate each part for every example that ends after it, exploding in two stages to spread work across tasks."""
    next_example = F.col("first") + F.size("cuts")
    last_example = F.col("examples") - 1
    chunk_starts = F.sequence(next_example, last_example, F.lit(_EXAMPLES_PER_CHUNK))
    chunks_df = parts_df.filter(next_example <= last_example).withColumn(
        "share", F.explode(chunk_starts)
    )
    example_numbers = F.sequence(
        "share", F.least(F.col("share") + _EXAMPLES_PER_CHUNK - 1, last_example)
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(parts_df), "conv_id", "part_no", "share"
    )
    return repartitioned_df.withColumn("example_no", F.explode(example_numbers)).select(
        "conv_id",
        "example_no",
        F.col("example_no").eqNullSafe(F.col("whole_no")).alias("is_whole"),
        F.col("transcript").alias("text"),
        F.lit(0).alias("loss_start"),
        F.lit(0).alias("loss_end"),
        "part_no",
        F.lit(False).alias("is_last_part"),
    )


def extract_loss_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    loss_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    return template.unescape(loss_text)
