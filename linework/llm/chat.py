"""Chat formatting with minimum-cost repair of each conversation's roles.

A valid conversation is an optional system message, then alternating user and assistant messages.
This is modelled as a state machine whose state is the previous role. Dynamic programming finds the
minimum-cost path for the input turns, where a turn may be merged into the previous message,
relabelled with another role, or preceded by empty messages.

A conversation of more than ``part_turns`` turns is never collected in a single task. It is split
into parts whose costs are combined by :mod:`linework.llm.maxplus`, which gives a repair with the
same minimum cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    sort_array,
    struct,
    trim,
    when,
)

from linework.llm.maxplus import (
    MATRIX_TYPE,
    to_matrix_array,
    best_states,
    boundary_states,
    times,
)
from linework.llm.workspace import Workspace
from linework.operators.joins import skew_safe_left_join, size_in_bytes
from linework.operators.ordering import running_totals

# State 0 is the initial state. As a turn's role, 0 means missing or unknown.
ROLES = ("", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(len(ROLES))
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Role names commonly used in datasets.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

_RENDERED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "reply_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        **dict.fromkeys(
            ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost"), pa.int64()
        ),
    }
)
_RENDERED_TYPE = (
    "text string, roles array<string>, reply_spans array<struct<start: long, end: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a message. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: str) -> str:
        """Escape special tokens by inserting a space, so a turn's text cannot inject a message."""
        for token in self.reserved:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


@dataclass(frozen=True)
class RepairConfig:
    """Cost of each repair operation, and whether a conversation must end with an assistant reply."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5
    name_unknown: int = 1
    ends_with_reply: bool = True

    def fillers(self, state: int, role: int) -> list[int]:
        """Return the roles of the empty messages to insert before a turn; none if it is merged."""
        if role == state or role in ALLOWED_TRANSITIONS[state]:
            return []
        return [
            ALLOWED_TRANSITIONS[state][0],
            *self.fillers(ALLOWED_TRANSITIONS[state][0], role),
        ]

    def ending(self, state: int) -> list[int]:
        """Return the roles of the empty messages needed to complete a conversation."""
        if state == ASSISTANT or not self.ends_with_reply:
            return []
        return [*self.fillers(state, ASSISTANT), ASSISTANT]

    def turn_matrices(self) -> np.ndarray:
        """Return negated transition costs, indexed by input role, state and assigned role."""
        scores = np.full((len(ROLES),) * 3, -np.inf)
        for input_role, state, role in np.ndindex(scores.shape):
            if role in (USER, ASSISTANT) or role == SYSTEM and state in (START, SYSTEM):
                relabel_cost = (
                    self.name_unknown
                    if not input_role and role != SYSTEM
                    else self.relabel
                )
                cost = relabel_cost * (role != input_role) + self.merge * (
                    role == state
                )
                scores[input_role, state, role] = -cost - self.insert * len(
                    self.fillers(state, role)
                )
        return scores

    def ending_matrix(self) -> np.ndarray:
        """Return the negated cost of ending in each state, as a transition to one final state."""
        return np.array(
            [[-self.insert * len(self.ending(state))] for state in ALLOWED_TRANSITIONS],
            float,
        )


class _Formatter:
    """Repairs and renders parts. A part is a list of turns, and may be the last in its conversation."""

    def __init__(self, repairs: RepairConfig, template: ChatTemplate):
        self.repairs, self.template = repairs, template
        self.steps = repairs.turn_matrices()
        self.ending = repairs.ending_matrix()

    def matrices(self, input_roles: Sequence[int], is_last: bool) -> list[np.ndarray]:
        return [self.steps[role] for role in input_roles] + [self.ending] * is_last

    def messages(
        self, turns: list[dict], states: list[int], is_last: bool
    ) -> Iterator[tuple[int, str | None]]:
        """Yield the role and text of each turn. The text is ``None`` for inserted turns."""
        for turn, state, role in zip(turns, states, states[1:]):
            yield from ((filler, None) for filler in self.repairs.fillers(state, role))
            yield role, self.template.escaped(turn["text"])
        if is_last:
            yield from (
                (filler, None) for filler in self.repairs.ending(states[len(turns)])
            )

    def render(
        self, turns: list[dict], is_last: bool, entry_state: int, exit_state: int
    ) -> dict:
        input_roles = [turn["role"] for turn in turns]
        matrices = self.matrices(input_roles, is_last)
        states = best_states(matrices, entry_state, exit_state)
        fragments, roles, spans, length = [], [], [], 0

        def append_text(text: str, is_reply: bool) -> None:
            nonlocal length
            if is_reply and spans and spans[-1]["end"] == length:
                spans[-1]["end"] += len(text)
            elif is_reply:
                spans.append({"start": length, "end": length + len(text)})
            fragments.append(text)
            length += len(text)

        # A message is closed when the next one opens, which may be in a later part.
        current_role, in_reply = entry_state, entry_state == ASSISTANT
        for role, text in self.messages(turns, states, is_last):
            if role == current_role:
                append_text(self.template.between_merged, in_reply)
            else:
                append_text(
                    self.template.closing if current_role != START else "", in_reply
                )
                append_text(self.template.opening.format(role=ROLES[role]), False)
                roles.append(ROLES[role])
            current_role, in_reply = role, role == ASSISTANT and text is not None
            append_text(text or "", in_reply)
        if is_last:
            append_text(self.template.closing, in_reply)

        assigned_roles = states[1 : len(turns) + 1]
        n_merged = sum(state == role for state, role in zip(states, assigned_roles))
        return {
            "text": "".join(fragments),
            "roles": roles,
            "reply_spans": spans,
            "n_turns": len(turns),
            "n_merged": n_merged,
            "n_relabelled": sum(
                old != new for old, new in zip(input_roles, assigned_roles)
            ),
            "n_inserted": len(roles) + n_merged - len(turns),
            "cost": -int(
                sum(
                    matrix[transition]
                    for matrix, transition in zip(matrices, zip(states, states[1:]))
                )
            ),
        }


def _select_turns(conversations: DataFrame) -> DataFrame:
    role_name = lower(trim("role"))
    role = coalesce(
        *(
            when(role_name.isin(*aliases), role)
            for role, aliases in ROLE_ALIASES.items()
        )
    )
    turn = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").alias("number"),
        coalesce(role, lit(0)).alias("role"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    # Wrap the id in a struct to make it a null-safe join key.
    return conversations.select(struct("conv_id").alias("sequence"), turn.alias("turn"))


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set("turn")).alias("turns")


def _split_long_conversations(
    workspace: Workspace, turns: DataFrame, formatter: _Formatter, size: int
) -> DataFrame:
    """Split conversations into parts of ``size`` turns, each with its entry and exit states."""

    def compute_transfer_matrices(input_roles: pa.Array, is_last: pa.Array) -> pa.Array:
        part_matrices = map(
            formatter.matrices, input_roles.to_pylist(), is_last.to_pylist()
        )
        return to_matrix_array([reduce(times, matrices) for matrices in part_matrices])

    numbered_turns = running_totals(
        turns.distinct(), "sequence", ["turn"], {"place": lit(1)}
    )
    part_index = call_function("div", col("place") - 1, lit(size)).alias("part")
    parts = numbered_turns.groupBy("sequence", part_index).agg(_collect_sorted_turns())
    parts = workspace.store(parts, lasting=True, n_parts=F.max("part") + 1)
    last_parts = parts.rows.groupBy("sequence").agg(F.max("part").alias("part"))
    last_parts = last_parts.withColumn("last", lit(True))
    flagged_parts = parts.rows.join(last_parts, ["sequence", "part"], "left").fillna(
        False, "last"
    )
    matrix = arrow_udf(compute_transfer_matrices, MATRIX_TYPE)(
        "turns.role", "last"
    ).alias("matrix")
    states = boundary_states(
        flagged_parts.select("sequence", "part", matrix), parts.seen["n_parts"]
    )
    return flagged_parts.join(
        workspace.store(states, lasting=True).rows, ["sequence", "part"]
    )


def format_conversations(
    conversations: DataFrame,
    repairs: RepairConfig = RepairConfig(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Text is never dropped or truncated. Turns are ordered by number (nulls last), then by role and
    text, and identical rows are deduplicated. Null text is treated as empty, a null or unknown role
    is assigned the lowest-cost role, and turns with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces no rows.

    Returns:
        One row per ``conv_id``, or per zero-based ``part`` of a long conversation, whose texts should
        be concatenated in that order. Each row has ``text``; the ``roles`` of the messages that
        start in it; ``reply_spans``, the code point ranges to train on, excluding inserted replies;
        ``n_turns``; and ``n_merged``, ``n_relabelled``, ``n_inserted`` and their total ``cost``.
    """
    formatter = _Formatter(repairs, template)

    def render_batch(*columns: pa.Array) -> pa.Array:
        parts = ([value.as_py() for value in part] for part in zip(*columns))
        return pa.array(
            [formatter.render(*part) for part in parts], _RENDERED_ARROW_TYPE
        )

    turns = _select_turns(conversations)
    with Workspace() as workspace:
        long_counts = (
            turns.groupBy("sequence").count().filter(col("count") > part_turns)
        )
        long_counts = workspace.store(
            long_counts, lasting=True, n_bytes=size_in_bytes(long_counts)
        )
        turns = skew_safe_left_join(
            turns, long_counts.rows, ["sequence"], ["turn"], long_counts.seen["n_bytes"]
        )
        single_part_columns = {"part": lit(0).cast("long"), "last": lit(True)}
        parts = (
            turns.filter(isnull("count"))
            .groupBy("sequence")
            .agg(_collect_sorted_turns())
        )
        parts = parts.withColumns(
            single_part_columns | {"entry": lit(START), "exit": lit(0)}
        )
        if long_counts.n_rows:
            turns_to_split = turns.filter(isnotnull("count")).drop("count")
            parts = parts.unionByName(
                _split_long_conversations(
                    workspace, turns_to_split, formatter, part_turns
                )
            )

    render_udf = arrow_udf(render_batch, _RENDERED_TYPE).asNondeterministic()
    parts = parts.withColumn("rendered", render_udf("turns", "last", "entry", "exit"))
    return parts.select("sequence.conv_id", "part", "rendered.*")
