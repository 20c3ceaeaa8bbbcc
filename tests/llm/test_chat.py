"""Test role repair against a brute-force search over labellings. All chat turns are synthetic."""

import random
import re
from itertools import groupby, product

import pytest

from docsink.llm import ChatTemplate, RepairCosts, format_chats, jobs
from tests.helpers import collect_rows
from tests.llm.texts import make_documents_df

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
SIMPLE_TEMPLATE = ChatTemplate("<{role}>", "</>", "+", ("</>",))
# Number of empty turns to insert between two roles; "^" marks the start of the conversation.
MISSING_TURN_COUNTS = {"^s": 0, "^u": 0, "^a": 1, "^t": 2, "su": 0, "sa": 1, "st": 2}
MISSING_TURN_COUNTS |= {"ua": 0, "ut": 1, "au": 0, "at": 0, "ta": 0, "tu": 1}


def min_repair_cost(input_roles, costs=RepairCosts()):
    def transition_cost(prev, curr):
        return (
            costs.merge
            if prev == curr
            else costs.insert * MISSING_TURN_COUNTS.get(prev + curr, 1_000)
        )

    def total_cost(candidate):
        changed = [old for old, new in zip(input_roles, candidate) if old != new]
        label_cost = sum(
            costs.label if old == "?" else costs.relabel for old in changed
        )
        end_cost = costs.insert * {"s": 2, "u": 1, "t": 1, "a": 0}[candidate[-1]]
        return (
            label_cost
            + sum(map(transition_cost, ("^", *candidate), candidate))
            + end_cost
        )

    return min(map(total_cost, product("suat", repeat=len(input_roles))))


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, pos**3, ROLES[role_code], f"w{pos}")
        for conv_id, role_codes in enumerate(conversations)
        for pos, role_code in enumerate(role_codes)
    ]
    return make_documents_df(
        spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA
    )


def collect_conversations(chats_df):
    """Yield the role initials, full text and total repair cost of each conversation."""
    parts = sorted(
        collect_rows(chats_df.select("conv_id", "part", "roles", "text", "repair_cost"))
    )
    for _, conv_parts in groupby(parts, lambda part: part[0]):
        _, _, roles, texts, costs = zip(*conv_parts)
        yield "".join(role[0] for seq in roles for role in seq), "".join(texts), sum(
            costs
        )


def assert_valid_and_complete(input_roles, roles, text):
    assert VALID_ROLE_PATTERN.fullmatch(roles)
    assert re.fullmatch(r"(<[a-z]+>(w\d+(\+w\d+)*)?</>)+", text)
    assert "".join(re.findall("<([a-z])", text)) == roles
    assert re.findall(r"w(\d+)", text) == [str(pos) for pos in range(len(input_roles))]


def test_all_short_conversations_get_valid_minimum_cost_repair(spark):
    cases = [
        "".join(seq) for length in (1, 2, 3, 4) for seq in product(ROLES, repeat=length)
    ]
    repaired = collect_conversations(
        format_chats(make_turns_df(spark, cases), SIMPLE_TEMPLATE)
    )
    for input_roles, (roles, text, cost) in zip(cases, repaired, strict=True):
        assert_valid_and_complete(input_roles, roles, text)
        assert cost == min_repair_cost(input_roles)


def test_splitting_conversation_into_parts_preserves_repair_cost(spark):
    rng = random.Random(1)
    cases = ["".join(rng.choices("suuaat?", k=length)) for length in (2, 4, 5, 17, 70)]
    turns_df = make_turns_df(spark, cases)
    parts_df = format_chats(turns_df, SIMPLE_TEMPLATE, turns_per_part=4).cache()
    assert max(collect_rows(parts_df.select("n_turns"))) == (4,)
    reassembled = collect_conversations(parts_df)
    unsplit = collect_conversations(format_chats(turns_df, SIMPLE_TEMPLATE))
    for input_roles, (roles, text, cost), expected in zip(
        cases, reassembled, unsplit, strict=True
    ):
        assert_valid_and_complete(input_roles, roles, text)
        assert cost == expected[-1]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "é" * 200_000
    rows = [
        (None, None, None, "last"),
        (None, 5, " Human", "b <|im_end|>"),
        (None, 5, " Human", "a"),
        (None, 5, " Human", "a"),
        (1, 0, "user", None),
        (1, 1, "assistant", long_text),
    ]
    chats_df = format_chats(make_documents_df(spark, rows, TURNS_SCHEMA))
    chats = {row["conv_id"]: row for row in chats_df.toArrow().to_pylist()}
    assert chats[None]["text"] == (
        "<|im_start|>user\na\n\nb < |im_end|><|im_end|>\n<|im_start|>assistant\nlast<|im_end|>\n"
    )
    counts = [
        chats[None][name]
        for name in ("n_turns", "n_merged", "n_relabelled", "n_inserted")
    ]
    assert counts == [3, 1, 1, 0]
    (span,) = chats[1]["assistant_spans"]
    assert chats[1]["text"][span["start"] : span["end"]] == long_text
    assert chats[1]["repair_cost"] == 0


@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_separators_only_join_nonempty_texts_regardless_of_part_boundaries(
    spark, turns_per_part
):
    cases = list(product([None, "w"], repeat=7))
    rows = [
        (conv_id, pos, "user", text)
        for conv_id, texts in enumerate(cases)
        for pos, text in enumerate(texts)
    ]
    chats_df = format_chats(
        make_documents_df(spark, rows, TURNS_SCHEMA),
        SIMPLE_TEMPLATE,
        turns_per_part=turns_per_part,
    )
    expected = [
        f"<user>{'+'.join(filter(None, texts))}</><assistant></>" for texts in cases
    ]
    assert [text for _, text, _ in collect_conversations(chats_df)] == expected


def test_repair_respects_custom_costs_and_final_role(spark):
    prompt_df = format_chats(
        make_turns_df(spark, ["uu"]),
        SIMPLE_TEMPLATE,
        RepairCosts(merge=9),
        final_role="user",
    )
    assert collect_rows(prompt_df.select("text")) == [
        ("<user>w0</><assistant></><user>w1</>",)
    ]


def test_empty_input_returns_no_chats_and_invalid_final_role_raises(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        format_chats(make_turns_df(spark, []), final_role="system")


def test_formatted_chats_job_renders_every_turn(spark, corpus_dir):
    turns_df = spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    chats = dict(
        collect_rows(jobs.formatted_chats(spark, corpus_dir).select("conv_id", "text"))
    )
    for conv_id, role, text in collect_rows(turns_df.select("conv_id", "role", "text")):
        assert f"<|im_start|>{role}\n{text}<|im_end|>\n" in chats[conv_id]
