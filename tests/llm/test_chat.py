"""Tests for chat formatting and windowing. All conversations are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from rooftree.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_windows,
    parse_windows,
)
from rooftree.llm.expressions import count_of
from rooftree.runtime.session import create_small_dataframe
from tests.llm.corpus import generate_text
from tests.support import new_session_with_settings

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


def collect_windows(spark, rows, template=ChatTemplate(), **options):
    turns_df = create_small_dataframe(spark, [(*row, "clash") for row in rows], SCHEMA)
    formatted_df = format_windows(turns_df, template=template, **options)
    return (
        parse_windows(formatted_df, template).orderBy("conv_id", "first_turn").collect()
    )


def test_window_keeps_system_turn_and_masks_repeated_assistant_turn(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, f"t{turn} b c d e") for turn, role in enumerate(roles)]
    first, second = collect_windows(
        spark,
        rows + [(1, 5, "user", "t5")],
        budget=40,
        history=10,
        count_tokens=count_of,
    )
    assert [turn.text[:2] for turn in first.turns] == ["t0", "t1", "t2", "t3"]
    assert (first.n_repeated, first.n_tokens, first.loss_text) == (0, 40, "t2 b c d e")
    assert second.text == (
        "<|im_start|>system\nt0 b c d e<|im_end|>\n<|im_start|>user\nt3 b c d e<|im_end|>\n"
        "<|im_start|>assistant\nt4 b c d e<|im_end|>\n<|im_start|>user\nt5<|im_end|>\n"
    )
    assert (second.n_repeated, second.loss_text) == (2, "t4 b c d e")

    _, overlapping_window, _ = collect_windows(
        spark, rows, budget=30, history=10, count_tokens=count_of
    )
    assert (
        "t2 b c d e" in overlapping_window.text and overlapping_window.loss_spans == []
    )


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_windows_respect_token_budget_and_cover_each_turn_once(spark, section_turns):
    rng, expected = random.Random(1), {}
    for conv_id, n_turns in enumerate([1, 2, 9, 40, 40, 3000]):
        roles = ["system"] * (conv_id % 2) + [
            rng.choice(["user", "assistant", "tool"]) for _ in range(n_turns)
        ]
        lengths = [
            7 if role == "system" else rng.choice([0, 3, 10, 25, 60, 130])
            for role in roles
        ]
        expected[conv_id] = [
            (role, generate_text(rng.random(), length))
            for role, length in zip(roles, lengths)
        ]
    rows = [
        (conv_id, 3 * n - 50, *turn)
        for conv_id, turns in expected.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    turns = defaultdict(list)
    loss_texts = defaultdict(str)
    for window in collect_windows(
        spark,
        rows,
        budget=120,
        history=40,
        count_tokens=count_of,
        section_turns=section_turns,
    ):
        assert window.first_turn == len(turns[window.conv_id])
        assert window.text.startswith("<|im_start|>system\n") == bool(
            window.conv_id % 2
        )
        assert window.over_budget == (window.n_tokens > 120)
        assert not window.over_budget or (len(window.turns), window.n_repeated) == (
            1,
            window.conv_id % 2,
        )
        turns[window.conv_id] += map(tuple, window.turns)
        loss_texts[window.conv_id] += window.loss_text
    assert turns == expected
    assert loss_texts == {
        key: "".join(text for role, text in conv if role == "assistant")
        for key, conv in expected.items()
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "</s>", ("<<SYS>>", "<s>"))]
)
def test_special_token_escaping_round_trips(spark, template):
    rng = random.Random(2)
    special_tokens = [template.turn_start, template.turn_end, *template.reserved]
    parts = [
        *special_tokens,
        "&#60;",
        "&#38;",
        "&#10;",
        "&#",
        "&",
        "#",
        "<",
        "[",
        "\n",
        "\\",
        "$1",
        "😀",
        "|im_end|>",
    ]
    rows = [
        (
            n,
            0,
            "".join(rng.choices(parts, k=2)) if n % 2 else "assistant",
            "".join(rng.choices(parts, k=6)),
        )
        for n in range(300)
    ]
    for (_, _, role, text), window in zip(
        rows, collect_windows(spark, rows, template), strict=True
    ):
        assert list(map(tuple, window.turns)) == [(role, text)]
        assert window.loss_text == (text if role == "assistant" else "")
        assert [window.text.count(token) for token in special_tokens] == [1, 1] + [
            0
        ] * len(template.reserved)


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = generate_text(3, 40_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "system", long_text),
        (2, 1, "assistant", long_text),
    ]
    edge_case_window, system_window, assistant_window = collect_windows(spark, rows)
    assert list(map(tuple, edge_case_window.turns)) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (
        system_window.over_budget
        and assistant_window.over_budget
        and assistant_window.loss_text == long_text
    )


def test_history_and_system_turn_carry_across_section_boundaries(tight_spark):
    rows = [(1, n, "assistant" if n else "system", f"t{n}") for n in range(9)]
    windows = collect_windows(
        tight_spark,
        rows,
        budget=100,
        history=12,
        count_tokens=count_of,
        section_turns=3,
    )
    assert [" ".join(re.findall(r"t\d", window.text)) for window in windows] == [
        "t0 t1 t2",
        "t0 t1 t2 t3 t4 t5",
        "t0 t4 t5 t6 t7 t8",
    ]
    assert [window.loss_text for window in windows] == ["t1t2", "t3t4t5", "t6t7t8"]


def test_large_conversation_is_spread_across_partitions_despite_tied_turns(spark):
    session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    turns_df = session.range(6000).selectExpr(
        "1L AS conv_id", "0 AS turn", "'assistant' AS role", "string(id % 2) AS text"
    )
    windows = (
        parse_windows(format_windows(turns_df, section_turns=50))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert (
        "".join(window.loss_text for window in sorted(windows))
        == "0" * 3000 + "1" * 3000
    )
    assert max(Counter(window.task for window in windows).values()) < len(windows) / 4


def test_empty_input_produces_no_windows(spark):
    assert (
        compute_conversation_digests(
            format_windows(create_small_dataframe(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_template_rejects_special_token_that_overlaps_escape_entity():
    with pytest.raises(ValueError, match="entity"):
        ChatTemplate(reserved=("#60",))


def test_digests_match_reference_for_single_and_multi_section_conversations(spark):
    roles = ["system", *["user", "assistant"] * 6]
    conversations = {
        size: [
            (role, generate_text(size + n, 9)) for n, role in enumerate(roles[:size])
        ]
        for size in (1, 4, 5, 13)
    }
    rows = [
        (conv_id, n, *turn, "clash")
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows_df = format_windows(
        create_small_dataframe(spark, rows, SCHEMA),
        50,
        15,
        count_tokens=count_of,
        section_turns=4,
    )
    digests = {
        row.conv_id: row for row in compute_conversation_digests(windows_df).collect()
    }
    assert digests.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text, row = (
            "".join(text for role, text in turns if role == "assistant"),
            digests[conv_id],
        )
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
