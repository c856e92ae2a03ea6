"""Tests for expanding conversations into training examples. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bookwarden.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    expand_replies,
    extract_loss_text,
)
from bookwarden.sources.book import create_literal_df
from tests.support import get_physical_plan


@pytest.fixture
def turns(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(2)


def parse_examples(examples_df, template=DEFAULT_TEMPLATE):
    parsed_df = examples_df.select(
        "conv_id",
        "example_no",
        template.parse(F.col("text")),
        extract_loss_text(template),
    )
    rows = parsed_df.orderBy("conv_id", "example_no").collect()
    return [
        (conv_id, example_no, list(map(tuple, context)), reply)
        for conv_id, example_no, context, reply in rows
    ]


def test_loss_span_covers_only_the_target_reply(turns):
    turns_df = turns(
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yo"),
        (1, 2, "user", "So?"),
    )
    first_text = "<s>[INST]user[/INST]Hi</s><s>[INST]assistant[/INST]Yo</s>"
    second_text = (
        first_text + "<s>[INST]user[/INST]So?</s><s>[INST]assistant[/INST]Bye</s>"
    )
    examples_df = expand_replies(turns_df)
    assert sorted(map(tuple, examples_df.collect())) == [
        (1, 0, False, first_text, 51, 53, 0, True),
        (1, 1, True, second_text, 109, 112, 0, True),
    ]
    assert "Python" not in get_physical_plan(examples_df)


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("<|turn|>", "<|role|>", "<|text|>", "<|end|>")],
)
def test_text_containing_template_delimiters_round_trips(turns, template):
    rng = random.Random(0)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|end|>",
        "\\",
        "\\\\",
        "<",
        "[",
        "s>",
        "<\\/s>",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(200)]
    rows = [
        row
        for i, text in enumerate(texts)
        for row in [(i, 0, text, text), (i, 1, "assistant", text)]
    ]
    examples_df = expand_replies(turns(*rows), template)
    assert parse_examples(examples_df, template) == [
        (i, 0, [(t, t), ("assistant", t)], t) for i, t in enumerate(texts)
    ]
    assert all(row.text.count(template.turn_end) == 2 for row in examples_df.collect())


def test_handles_nulls_ties_duplicates_and_column_name_collisions(turns):
    duplicate_row = (None, 1, "assistant", "b")
    turns_df = turns(
        (None, None, "assistant", None),
        duplicate_row,
        duplicate_row,
        (None, 1, None, "a"),
    )
    context = [("", "a"), ("assistant", "b"), ("assistant", "b"), ("assistant", "")]
    examples_df = expand_replies(
        turns_df.withColumns({"end": F.lit(0), "cuts": F.lit(0)})
    )
    assert parse_examples(examples_df) == [
        (None, 0, context[:2], "b"),
        (None, 1, context[:3], "b"),
        (None, 2, context, ""),
    ]


def test_unanswered_turns_are_kept_only_on_request(turns):
    turns_df = turns((1, 0, "user", "a"), (2, 0, "assistant", "b"), (2, 1, "user", "c"))
    answered = (2, 0, [("assistant", "b")], "b")
    assert parse_examples(expand_replies(turns_df)) == [answered]
    assert parse_examples(expand_replies(turns_df, keep_unanswered=True)) == [
        (1, 0, [("user", "a")], ""),
        answered,
        (2, 1, [("assistant", "b"), ("user", "c")], ""),
    ]
    assert expand_replies(turns()).isEmpty()


def test_long_conversation_with_long_turn_yields_all_examples(turns):
    messages = [
        (["user", "assistant"][i % 2], "word " * 20_000 if i == 150 else str(i))
        for i in range(200)
    ]
    examples_df = expand_replies(
        turns(*[(1, i, *message) for i, message in enumerate(messages)])
    )
    assert parse_examples(examples_df) == [
        (1, i, messages[: 2 * i + 2], str(2 * i + 1)) for i in range(100)
    ]


def flatten_examples(examples_df):
    """Concatenate the parts of each example and make its loss offsets relative to the full text."""
    parts_by_example = defaultdict(list)
    flattened = {}
    for row in sorted(examples_df.collect(), key=lambda row: row.part_no):
        parts_by_example[row.conv_id, row.example_no, row.is_whole].append(row)
    for example_key, (*context_parts, last_part) in parts_by_example.items():
        assert [
            (row.part_no, row.is_last_part, row.loss_end) for row in context_parts
        ] == [(part_no, False, 0) for part_no in range(last_part.part_no)]
        assert last_part.is_last_part
        prefix = "".join(row.text for row in context_parts)
        flattened[example_key] = (
            prefix + last_part.text,
            len(prefix) + last_part.loss_start,
            len(prefix) + last_part.loss_end,
        )
    return flattened


@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_concatenated_parts_match_unsplit_examples(turns, keep_unanswered):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            rng.choice([None, -5, 2**40, *range(9)]),
            rng.choice(["user", "assistant", None]),
            text,
        )
        for conv_id, num_turns in {None: 20, 1: 3, 2: 4, 3: 6, 4: 31, 5: 1}.items()
        for text in rng.choices(["a", "</s>😀", "", None], k=num_turns)
    ]
    turns_df = turns(
        *rows, *[(6, 0, "user", "anybody?")] * 7, *[(7, 0, "assistant", "again")] * 7
    )
    parts_df = expand_replies(turns_df, keep_unanswered=keep_unanswered, part_turns=3)
    assert flatten_examples(parts_df) == flatten_examples(
        expand_replies(turns_df, keep_unanswered=keep_unanswered)
    )


@pytest.mark.usefixtures("large_table_plans")
def test_skewed_conversation_is_split_across_rows(turns):
    turns_df = turns(*[(1, 0, "assistant", "x")] * 1_200, (2, 0, "assistant", "y"))
    parts_df = expand_replies(turns_df, part_turns=100).withColumn(
        "turns", F.size(DEFAULT_TEMPLATE.parse(F.col("text")))
    )
    stats_df = parts_df.groupBy("conv_id", "example_no").agg(
        F.sum("turns"), F.max("turns"), F.count_if("is_last_part")
    )
    expected = [
        (1, example_no, example_no + 1, min(example_no + 1, 100), 1)
        for example_no in range(1_200)
    ]
    assert sorted(map(tuple, stats_df.collect())) == [*expected, (2, 0, 1, 1, 1)]


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="##")
