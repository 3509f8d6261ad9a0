"""Test that chat formatting is exact and reversible. All chat turns are synthetic."""

import hashlib
import random

import pytest

from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows
from tillage.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tillage.session import create_local_df

TAGGED_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    markers={
        "user": ("<|user|>\n", "<|end|>"),
        "assistant": ("<|assistant|>\n", "<|end|>"),
    },
    other_role=("<|role|>", "<|says|>", "<|end|>"),
    separator="<|more|>",
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def expected_audit_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def format_and_audit(turns_df, template=ChatTemplate(), **options):
    return audit_conversations(
        format_conversations(turns_df, template, **options), template
    ).drop("formatted_chars")


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("user", "[INST]"),
        ("assistant", "😀\\"),
        ("assistant", "Bye"),
    ]
    rows = [
        (1, turn, role, text)
        for turn, (role, text) in enumerate([*turns, ("tool", "42")])
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows[::-1]))
    assert_native_plan(formatted_df)
    ((_, _, text, spans),) = formatted_df.collect()
    assert text == (
        r"<s><<SYS>>Be kind<</SYS>>[INST]Hi[MORE][\INST][/INST][REPLY]😀\\[MORE]Bye</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [text[start : start + length] for start, length in spans] == [r"😀\\", "Bye"]


@pytest.mark.parametrize(
    "template, turns_per_piece", [(ChatTemplate(), 1024), (TAGGED_TEMPLATE, 3)]
)
def test_adversarial_texts_and_roles_round_trip(spark, template, turns_per_piece):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        *"\\\\<>[]/|$\né😀 ",
        "s>",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "",
        template.other_role[1],
        "\\",
    ]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn - 2, *row)
        for conv_id, turns in enumerate(conversations)
        for turn, row in enumerate(turns)
    ]
    rng.shuffle(rows)
    result_df = format_and_audit(
        make_turns_df(spark, rows), template, turns_per_piece=turns_per_piece
    )
    assert_same_rows(
        result_df, [expected_audit_row(*pair) for pair in enumerate(conversations)]
    )


def test_handles_null_empty_duplicate_and_long_inputs(spark):
    long_text = "word </s> " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, "x"),
    ]
    rows += [
        (1, 2, "assistant", None),
        (None, 5, "assistant", long_text),
        (None, 4, "user", ""),
    ]
    ordered_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "x"),
        ("assistant", ""),
        ("user", "last"),
    ]
    expected = [
        expected_audit_row(1, ordered_turns),
        expected_audit_row(None, [("user", ""), ("assistant", long_text)]),
    ]
    assert_same_rows(format_and_audit(make_turns_df(spark, rows)), expected)
    assert format_and_audit(make_turns_df(spark, [])).collect() == []


def test_skewed_conversations_split_into_bounded_chunks_without_losing_turns(spark):
    sequential_rows = [(1, turn, "assistant", str(turn)) for turn in range(1000)]
    tied_rows = [(2, 0, "assistant", str(i)) for i in range(1000)]
    chunks = (
        format_conversations(
            make_turns_df(spark, sequential_rows + tied_rows), turns_per_piece=50
        )
        .orderBy("conv_id", "piece")
        .collect()
    )
    replies = [
        row.formatted[start : start + length]
        for row in chunks
        for start, length in row.loss_spans
    ]
    assert max(len(row.loss_spans) for row in chunks) < 100
    assert (
        replies[:1000] == sorted(replies[1000:], key=int) == list(map(str, range(1000)))
    )


@pytest.mark.parametrize(
    "template, turns_per_piece", [(ChatTemplate(), 1), (TAGGED_TEMPLATE, 4)]
)
def test_chunks_concatenate_to_full_conversation(spark, template, turns_per_piece):
    # Synthetic turns with sparse, negative, tied and null turn numbers.
    rng = random.Random(2)
    turn_numbers = [None, -3, 0, 0, 0, 1, 2, 5, 9000]
    roles = ["user", "assistant", "assistant", "tool", None]
    rows = [
        (
            rng.choice([None, 1, 2]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            f"{i % 9}</s>",
        )
        for i in range(120)
    ]
    chunked_df = format_conversations(
        make_turns_df(spark, rows), template, turns_per_piece
    )
    unchunked_df = format_conversations(make_turns_df(spark, rows), template)
    concatenated = dict.fromkeys([None, 1, 2], "")
    for row in chunked_df.orderBy("piece").collect():
        concatenated[row.conv_id] += row.formatted
    assert_same_rows(
        unchunked_df.select("conv_id", "formatted"), list(concatenated.items())
    )
    assert_same_rows(
        audit_conversations(chunked_df, template),
        audit_conversations(unchunked_df, template).collect(),
    )


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    # Synthetic turns.
    rows = [(1, -1, "user", "a"), (1, 5000, "user", "b"), (1, None, "assistant", "c")]
    formatted_df = format_conversations(make_turns_df(spark, rows)).select("formatted")
    assert_same_rows(formatted_df, [("<s>[INST]a[MORE]b[/INST][REPLY]c</s>",)])


@pytest.mark.parametrize("separator", ["|", "[INST]", "INST", "]]", "a\\b"])
def test_rejects_ambiguous_templates(separator):
    with pytest.raises(ValueError):
        ChatTemplate(separator=separator)
