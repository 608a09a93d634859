"""Format conversations for training using a declarative chat template.

A finite-state machine validates each conversation's role sequence. It flags out-of-order turns
and emits every turn as text segments with a loss mask.

Turns are partitioned into blocks, so no task needs a whole conversation. For a multi-block
conversation, each block is first summarized as a mapping from every possible start state to its
end state. Composing those mappings in order gives each block its actual start state.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from hashlib import sha256
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmeter.functions.numbers import floor_div
from fieldmeter.llm.documents import sanitize_text
from fieldmeter.llm.joins import stage_lookup
from fieldmeter.llm.tasks import map_partitions
from fieldmeter.operators.joins import join_null_safe

# Each block covers this many consecutive turn numbers of one conversation.
BLOCK_TURNS = 128

_ROWS_AT_ONCE = 256

# Characters that can follow the escape character in an escape sequence.
_CODE_SIGNS = "0123456789abcdef;"


class Segment(NamedTuple):
    text: str
    loss: bool


@dataclass(frozen=True)
class Template:
    """A chat template that renders a turn as ``opener``, role, ``role_end``, text, ``closer``, ``separator``.

    ``transitions`` maps each state to its allowed roles and their next states. The first state
    is the initial state. Loss is computed on the text of ``loss_roles`` turns, and on their ``closer``
    too if ``loss_on_closer`` is set.

    Text is escaped to prevent marker injection. The ``escape`` character and the first character of any
    opener, closer or ``reserved`` string are replaced with ``escape``, a hexadecimal code point and ";".
    """

    opener: str = "<turn>"
    role_end: str = "\n"
    closer: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closer: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        prefixes = [
            self.escape,
            *(
                marker[:1]
                for marker in (self.opener, self.role_end, self.closer, *self.reserved)
            ),
        ]
        if (
            len(self.escape) != 1
            or self.escape in prefixes[1:]
            or any(char in _CODE_SIGNS for char in prefixes)
        ):
            raise ValueError(
                "markers must not be empty or begin with a character of an escape sequence"
            )
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if not self.transitions or not target_states.union(self.final_states) <= set(
            self.transitions
        ):
            raise ValueError("every state needs an entry in the transitions")

    @property
    def initial_state(self) -> str:
        return next(iter(self.transitions))

    def step(self, state: str | None, role: str) -> str | None:
        """Return the state after a turn. An out-of-order turn leads to None, a permanent error state."""
        return self.transitions.get(state, {}).get(role)

    def segments(self, role: str, text: str) -> list[Segment]:
        is_loss_role = role in self.loss_roles
        return [
            Segment(
                self.opener
                + self._escaped(role, self._unsafe_in_role, self.role_end)
                + self.role_end,
                False,
            ),
            Segment(
                self._escaped(text, self._unsafe_in_text, self.closer), is_loss_role
            ),
            Segment(self.closer, is_loss_role and self.loss_on_closer),
            Segment(self.separator, False),
        ]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a formatted string."""
        offset = 0
        while offset < len(formatted):
            match = self._turn.match(formatted, offset)
            if not match:
                raise ValueError(f"no turn begins at character {offset}")
            yield self.unescape(match[1]), self.unescape(match[2])
            offset = match.end()

    def unescape(self, text: str) -> str:
        return re.sub(
            f"{re.escape(self.escape)}([0-9a-f]+);",
            lambda match: chr(int(match[1], 16)),
            text,
        )

    def _escaped(self, text: str, unsafe_pattern: re.Pattern, suffix: str) -> str:
        """Escape ``text``. The search includes ``suffix`` because a marker could span the boundary."""
        escaped = unsafe_pattern.sub(
            lambda match: (
                f"{self.escape}{ord(match[0]):x};"
                if match.start() < len(text)
                else match[0]
            ),
            text + suffix,
        )
        return escaped.removesuffix(suffix)

    def _starts_of(self, *extra_markers: str) -> re.Pattern:
        markers = map(
            re.escape,
            (self.escape, self.opener, self.closer, *self.reserved, *extra_markers),
        )
        return re.compile(f"(?={'|'.join(markers)}).", re.DOTALL)

    @cached_property
    def _unsafe_in_text(self) -> re.Pattern:
        return self._starts_of()

    @cached_property
    def _unsafe_in_role(self) -> re.Pattern:
        return self._starts_of(self.role_end)

    @cached_property
    def _turn(self) -> re.Pattern:
        opener, role_end, end = map(
            re.escape, (self.opener, self.role_end, self.closer + self.separator)
        )
        return re.compile(f"{opener}(.*?){role_end}(.*?){end}", re.DOTALL)


def format_conversations(
    turns: DataFrame, template: Template = Template()
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` into rows of ``conv_id, position, state, segments``.

    ``position`` is the zero-based row index in a conversation, ordered by turn (nulls last), role and text.
    Duplicate rows are kept. A null role or text is treated as empty, and null ids form one conversation.
    ``state`` is the state after the turn. It is null from the first out-of-order turn onward,
    but those turns are still formatted.
    """
    turn = F.col("turn").cast("long")
    block = F.coalesce(floor_div(turn, BLOCK_TURNS), F.lit(2**63 - 1)).alias("block")
    df = turns.select(
        "conv_id",
        block,
        turn,
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    start_states = stage_lookup(
        _compute_block_start_states(df.drop("text"), template).select(
            F.struct("*").alias("entry")
        )
    )
    join_condition = F.col("entry.conv_id").eqNullSafe(F.col("conv_id")) & (
        F.col("entry.block") == F.col("block")
    )
    sorted_turns = _partition_by_block(
        df.join(start_states, join_condition, "left"), "text"
    )
    schema_ddl = (
        "position long, state string, segments array<struct<text string, loss boolean>>"
    )
    return _flat_map_groups(
        sorted_turns, ["conv_id", "block"], partial(_format_block, template), schema_ddl
    )


def audit_round_trip(
    formatted: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse formatted turns and return one summary row per conversation, to verify that formatting is lossless.

    ``turns_sha256`` hashes the role, newline, text and newline of all ``n_turns`` parsed turns.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text included in the loss; ``formatted_chars``
    counts all text. ``in_order`` means no turn is out of order, and ``complete`` that the conversation
    ends in a final state. Hashing is sequential, so each conversation streams through one task.
    """
    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    schema_ddl = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "in_order boolean, complete boolean"
    )
    return _flat_map_groups(
        sorted_turns, ["conv_id"], partial(_digest_conversation, template), schema_ddl
    )


def _partition_by_block(df: DataFrame, *tiebreakers: str) -> DataFrame:
    sort_keys = ("conv_id", "block", F.asc_nulls_last("turn"), "role", *tiebreakers)
    return df.repartition("conv_id", "block").sortWithinPartitions(*sort_keys)


def _compute_block_start_states(roles: DataFrame, template: Template) -> DataFrame:
    """Compute the starting ``state`` and ``position`` of every block except a conversation's first."""
    multi_block_flags = roles.groupBy("conv_id").agg(
        (F.min("block") < F.max("block")).alias("is_long")
    )
    roles = join_null_safe(
        roles,
        stage_lookup(multi_block_flags.where("is_long")),
        ["conv_id"],
        "left_semi",
    )
    schema_ddl = "block long, n_turns long, exits array<string>"
    summaries = _flat_map_groups(
        _partition_by_block(roles),
        ["conv_id", "block"],
        partial(_summarize_block, template),
        schema_ddl,
    )
    sorted_blocks = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    return _flat_map_groups(
        sorted_blocks,
        ["conv_id"],
        partial(_propagate_block_states, template),
        "block long, state string, position long",
    )


def _summarize_block(template: Template, turns: Iterable[dict]) -> Iterator[tuple]:
    end_states, n_turns = list(template.transitions), 0
    for turn in turns:
        end_states, n_turns = [
            template.step(state, turn["role"]) for state in end_states
        ], n_turns + 1
    yield turn["block"], n_turns, end_states


def _propagate_block_states(
    template: Template, blocks: Iterable[dict]
) -> Iterator[tuple]:
    state, position = template.initial_state, 0
    for block in blocks:
        if position:
            yield block["block"], state, position
        state = dict(zip(template.transitions, block["exits"], strict=True)).get(state)
        position += block["n_turns"]


def _format_block(template: Template, turns: Iterable[dict]) -> Iterator[tuple]:
    state, start_position = template.initial_state, 0
    for index, turn in enumerate(turns):
        if index == 0 and turn["entry"]:
            state = turn["entry"]["state"]
            start_position = turn["entry"]["position"]
        state = template.step(state, turn["role"])
        yield start_position + index, state, template.segments(
            turn["role"], turn["text"]
        )


def _digest_conversation(template: Template, turns: Iterable[dict]) -> Iterator[tuple]:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        loss_text = template.unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(formatted)
    status_flags = turn["state"] is not None, turn["state"] in template.final_states
    yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, *status_flags


def _flat_map_groups(
    sorted_df: DataFrame,
    keys: list[str],
    group_fn: Callable[[Iterable[dict]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream consecutive rows with equal ``keys`` through ``group_fn``, prepending ``conv_id`` to each output row."""
    schema = StructType([sorted_df.schema["conv_id"], *StructType.fromDDL(schema_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_AT_ONCE)
            for batch in batches
            for i in range(0, len(batch), _ROWS_AT_ONCE)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            lambda row: [row[key] for key in keys],
        )
        results = (
            (key[0], *result) for key, rows in groups for result in group_fn(rows)
        )
        for output_rows in batched(results, _ROWS_AT_ONCE):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return map_partitions(sorted_df, process_partition, schema)
