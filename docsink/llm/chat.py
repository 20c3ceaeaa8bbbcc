"""Repair conversation roles at minimum cost and render the conversations for training."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docsink.functions.columns import floor_div
from docsink.llm.roles import (
    START,
    STATES,
    Automaton,
    RepairCosts,
    combine_cost_matrices,
    classify_turn,
)
from docsink.llm.text import or_empty
from docsink.operators.arrow import Chunks, map_chunks
from docsink.operators.ordering import with_running_total
from docsink.operators.skew import broadcast_if_small
from docsink.storage import materialize

TURNS_PER_PART = 512

_ROWS_PER_BATCH = 256
_STEP_SCHEMA = "part BIGINT, matrix ARRAY<ARRAY<DOUBLE>>"
_RENDERED_SCHEMA = (
    "part BIGINT, n_turns INT, roles ARRAY<STRING>, text STRING, "
    "assistant_spans ARRAY<STRUCT<start INT, end INT>>, "
    "n_merged INT, n_relabelled INT, n_inserted INT, repair_cost BIGINT"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each turn and the separator for merged texts. Defaults to ChatML.

    Any ``markers`` inside a turn's text are escaped, so the text cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: str) -> str:
        """Escape each marker in ``text`` by inserting a space after its first character."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    final_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A valid conversation has an optional system turn, then alternating user (or tool) and assistant
    turns, and ends with ``final_role``. Dynamic programming finds the minimum-cost merges,
    relabellings and empty-turn insertions that make it valid; no text is dropped. Ties are broken
    by a fixed role order.

    The result has one row per ``conv_id`` and ``part`` of up to ``turns_per_part`` turns, so most
    conversations fit in one row. The repair is optimal across the whole conversation, and
    concatenating the ``text`` of its parts gives the full rendering. ``roles`` lists the turns
    that start in a part, and ``assistant_spans`` holds the zero-based code point offsets of the
    assistant's content.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Rows are deduplicated. Null
    text is treated as empty and adds nothing to a merged turn, null or unknown roles are inferred,
    and rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input gives empty output.
    """
    if turns_per_part < 2:
        raise ValueError("a part must hold at least two turns")
    automaton = Automaton(costs, final_role)
    turn = struct(
        isnull("turn").alias("last"), "turn", "role", or_empty("text").alias("text")
    )
    # Wrap the id in a struct to make it a null-safe join key.
    keyed_turns = turns.select(struct("conv_id").alias("chat"), turn.alias("turn"))
    turn_counts = (
        keyed_turns.groupBy("chat").count().where(col("count") > turns_per_part)
    )
    long_chats = materialize(turn_counts, "long-chats")
    (max_turns,) = long_chats.agg(F.max("count")).first()

    if max_turns is None:
        parts = _single_part_chats(keyed_turns)
    else:
        long_chats = broadcast_if_small(long_chats)
        short_df, long_df = (
            keyed_turns.join(long_chats, "chat", how) for how in ("anti", "semi")
        )
        long_df = _split_long_chats(long_df, automaton, max_turns, turns_per_part)
        parts = _single_part_chats(short_df).unionByName(long_df)
    rendered = _flat_map_rows(
        parts, partial(_render, automaton, template), _RENDERED_SCHEMA
    )
    return rendered.select("chat.conv_id", *rendered.columns[1:])


def _single_part_chats(keyed_turns: DataFrame) -> DataFrame:
    turns = array_distinct(sort_array(collect_list("turn")))
    chats = keyed_turns.groupBy("chat").agg(turns.alias("turns"))
    return _with_default_boundary_states(
        chats.withColumns({"part": lit(0), "is_final": lit(True)})
    )


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"first": lit(START), "last": lit(None).cast("int")})


def _split_long_chats(
    keyed_turns: DataFrame, automaton: Automaton, max_turns: int, part_size: int
) -> DataFrame:
    """Split long chats into parts, each with the optimal repair's ``first`` and ``last`` state."""
    numbered = with_running_total(
        keyed_turns.distinct(), "number", lit(1), ["chat"], ["turn"], "n"
    )
    parts = numbered.groupBy(
        "chat", floor_div(col("number"), part_size).alias("part")
    ).agg(
        sort_array(collect_list("turn")).alias("turns"),
        bool_or(col("number") == col("n") - 1).alias("is_final"),
    )
    parts = materialize(parts, "chat-parts")

    def build_cost_matrix(part: dict) -> Iterable[dict]:
        matrices = [
            automaton.matrices[kind]
            for kind in map(classify_turn, part["role"], part["has_text"])
        ]
        yield {"part": part["part"], "matrix": combine_cost_matrices(matrices).tolist()}

    has_text = F.transform("turns.text", lambda text: text != "").alias("has_text")
    costs = _flat_map_rows(
        parts.select("chat", "part", "turns.role", has_text),
        build_cost_matrix,
        _STEP_SCHEMA,
    )
    return parts.join(
        _solve_boundary_states(costs, automaton, -(-max_turns // part_size), part_size),
        ["chat", "part"],
    )


def _solve_boundary_states(
    costs: DataFrame, automaton: Automaton, max_parts: int, fan_in: int
) -> DataFrame:
    """Compute the ``first`` and ``last`` state of each part from the parts' cost matrices.

    A conversation has at most ``max_parts`` matrices. They are tree-reduced in groups of
    ``fan_in`` until one group remains. Solving that group fixes the boundary states of its child
    groups, which are then solved top-down.
    """
    groups = costs.groupBy("chat", floor_div(col("part"), fan_in).alias("part")).agg(
        sort_array(collect_list(struct("part", "matrix")))["matrix"].alias("matrices")
    )

    def combine_group(group: dict) -> Iterable[dict]:
        yield {
            "part": group["part"],
            "matrix": combine_cost_matrices(np.array(group["matrices"])).tolist(),
        }

    def solve_group(group: dict) -> Iterable[dict]:
        matrices = np.array(group["matrices"])
        states = automaton.cheapest_states(matrices, group["first"], group["last"])
        for part_index, (first, last) in enumerate(
            pairwise(states), group["part"] * fan_in
        ):
            yield {"part": part_index, "first": first, "last": last}

    if max_parts <= fan_in:
        groups = _with_default_boundary_states(groups)
    else:
        group_states = _solve_boundary_states(
            _flat_map_rows(groups, combine_group, _STEP_SCHEMA),
            automaton,
            -(-max_parts // fan_in),
            fan_in,
        )
        groups = groups.join(group_states, ["chat", "part"])
    return _flat_map_rows(groups, solve_group, "part BIGINT, first INT, last INT")


class _ChatRenderer:
    """Builds chat text incrementally. Opening a turn closes the previous one, even across parts."""

    def __init__(self, template: ChatTemplate, inside_turn: bool):
        self._template = template
        self._inside_turn = inside_turn
        self._length = 0
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.spans: list[dict] = []

    def open(self, *roles: str) -> None:
        for role in roles:
            self.close()
            self._write(self._template.opening.replace("{role}", role))
            self.roles.append(role)
            self._inside_turn = True

    def say(self, role: str, text: str, needs_separator: bool) -> None:
        if not text:
            return
        self._write(self._template.separator if needs_separator else "")
        start = self._length
        self._write(self._template.escaped(text))
        if role == "assistant":
            self.spans.append({"start": start, "end": self._length})

    def close(self) -> None:
        self._write(self._template.closing if self._inside_turn else "")
        self._inside_turn = False

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self._length += len(text)


def _render(automaton: Automaton, template: ChatTemplate, part: dict) -> Iterable[dict]:
    turn_kinds = [
        classify_turn(turn["role"], turn["text"] != "") for turn in part["turns"]
    ]
    matrices = [automaton.matrices[kind] for kind in turn_kinds]
    states = automaton.cheapest_states(matrices, part["first"], part["last"])
    moves = [
        automaton.moves[kind][src][dst]
        for kind, (src, dst) in zip(turn_kinds, pairwise(states))
    ]

    renderer = _ChatRenderer(template, inside_turn=part["first"] != START)
    for move, turn, prev_state in zip(moves, part["turns"], states):
        if not move.merged:
            renderer.open(*move.inserted, move.role)
        renderer.say(
            move.role, turn["text"], move.merged and STATES[prev_state].has_text
        )
    cost = sum(move.cost for move in moves)
    if part["is_final"]:
        renderer.open(*automaton.closings[states[-1]])
        renderer.close()
        cost += automaton.closing_costs[states[-1]]
    n_merged = sum(move.merged for move in moves)
    yield {
        "part": part["part"],
        "n_turns": len(moves),
        "roles": renderer.roles,
        "text": "".join(renderer.pieces),
        "assistant_spans": renderer.spans,
        "n_merged": n_merged,
        "n_relabelled": sum(
            move.role != kind.role for move, kind in zip(moves, turn_kinds)
        ),
        "n_inserted": len(renderer.roles) + n_merged - len(moves),
        "repair_cost": cost,
    }


def _flat_map_rows(
    df: DataFrame, function: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Flat-map ``function`` over the rows, copying each row's ``chat`` key to its output rows."""
    output_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def transform(chunks: Chunks) -> Chunks:
        for chunk in chunks:
            for start in range(0, chunk.num_rows, _ROWS_PER_BATCH):
                batch = chunk.slice(start, _ROWS_PER_BATCH)
                results = [
                    list(function(row))
                    for row in batch.drop_columns("chat").to_pylist()
                ]
                source_indices = np.repeat(
                    np.arange(len(results)), [len(result) for result in results]
                )
                output_batch = pa.RecordBatch.from_pylist(
                    list(chain(*results)), arrow_schema
                )
                yield output_batch.add_column(
                    0, "chat", batch["chat"].take(source_indices)
                )

    return map_chunks(df, transform, StructType([df.schema["chat"], *output_schema]))
