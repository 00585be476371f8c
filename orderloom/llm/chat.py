"""Format conversations as training text using a chat template and a finite-state machine over roles.

The state is the previous turn's role. Each turn is one transition, which is validated against the
template and emits three segments: a header, the text and an end marker, each with a loss flag.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.llm.documents import materialise
from orderloom.operators.joins import anti_join, lookup_join
from orderloom.operators.ordered import OrderedGroups

PART_BYTES = 1 << 20

# Fixed overhead added to each turn's text length when sizing parts.
_TURN_OVERHEAD_BYTES = 64

_ROW_BATCH_SIZE = 256

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_misplaced long, is_complete boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, its role, `role_end`, its text and `turn_end`.

    A conversation starts with one of `first_roles`, follows the transitions in `next_roles` and is complete
    if it ends with one of `final_roles`. The loss mask covers the text of `loss_roles`, plus their end
    markers if `loss_on_turn_end` is set.

    To prevent control token injection, any of the `controls` found in a text is escaped with a backslash
    after its first character, and existing backslashes are doubled. Removing the escapes restores the text.
    """

    turn_start: str
    role_end: str
    turn_end: str
    controls: tuple[str, ...]
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    final_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self):
        if not (
            self.turn_start.startswith(self.controls)
            and self.turn_end.startswith(self.controls)
        ):
            raise ValueError("a turn must start and end with a control string")
        if len(self.role_end) != 1 or self.role_end in "".join(self.controls) + "\\":
            raise ValueError(
                "a role must end with one character that neither escapes nor stands in a control string"
            )
        for control in self.controls:
            suffixes = [control[start:] for start in range(1, len(control))]
            overlaps = any(
                other.startswith(suffix)
                for other in self.controls
                for suffix in suffixes
            )
            if overlaps or not suffixes or "\\" in control:
                raise ValueError(
                    f"{control!r} cannot be escaped: it is too short, overlaps one or has a backslash"
                )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one (role, text) pair per turn."""
        start, role_end, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turns = re.findall(
            rf"{start}((?:\\.|[^\\])*?){role_end}(.*?){end}", formatted, re.DOTALL
        )
        return [(unescape(role), unescape(text)) for role, text in turns]


CHAT_MARKUP = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_MARKUP, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per conversation, ignoring other columns.

    Each output row has `conv_id`, `segments` (structs of `text` and `loss`), the concatenated `text`,
    `misplaced_turns` (turn numbers with an invalid role transition) and `is_complete`. Invalid turns are
    reported, not dropped. A null text or role is treated as empty, and rows with a null ID form one
    conversation. Duplicate rows are kept. Turns are sorted by number (nulls first), then role, then text.

    A conversation larger than `part_bytes` is sorted across multiple tasks and split into rows of about
    that size, flagged `is_split` and ordered by `part`. Each part starts from the previous part's final
    state, and `is_complete` is null for all but the last.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    normalised_df = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), role, text
    )
    parts = _assign_parts(normalised_df, part_bytes).groupBy(
        "conv_id", "is_split", "part"
    )
    aggregated_df = parts.agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"),
        min_by("state", "offset").alias("entry_state"),
        bool_or("is_last").alias("is_last"),
    )

    def is_misplaced(turn: Column, index: Column) -> Column:
        state = when(index == 0, col("entry_state")).otherwise(
            get("turns", index - 1)["role"]
        )
        return ~_is_valid_transition(template, state, turn["role"])

    segments_df = aggregated_df.withColumn(
        "segments",
        flatten(transform("turns", lambda turn: _build_turn_segments(template, turn))),
    )
    return segments_df.select(
        "conv_id",
        "is_split",
        "part",
        "segments",
        array_join("segments.text", "").alias("text"),
        F.filter("turns", is_misplaced)["turn"].alias("misplaced_turns"),
        when(
            col("is_last"), element_at("turns", -1)["role"].isin(*template.final_roles)
        ).alias("is_complete"),
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Re-parse and hash each formatted conversation to verify that no content was lost or injected.

    `turns_sha256` covers the role and text of all `n_turns`, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. Partial hashes cannot be merged, so the
    parts of a split conversation are streamed through a single task in small batches.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROW_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        conversations = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            lambda row: row["conv_id"],
        )
        digests = (
            dict(zip(schema.names, (conv_id, *_digest_conversation(template, parts))))
            for conv_id, parts in conversations
        )
        while rows := list(islice(digests, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    split_df = (
        formatted_df.drop("text")
        .where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_df.drop("text")
        .where(~col("is_split"))
        .union(split_df)
        .mapInArrow(digest_batches, schema)
    )


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a `part`. For split conversations, also compute its preceding `state` and byte `offset`."""
    turn_bytes = (octet_length("text") + _TURN_OVERHEAD_BYTES).cast("long")
    oversized_df = materialise(
        turns.groupBy("conv_id")
        .agg(F.sum(turn_bytes).alias("total"))
        .where(col("total") > part_bytes)
    )
    zero = lit(0).cast("long")
    null_state = lit(None).cast("string")
    unsplit_cols = {
        "is_split": lit(False),
        "part": zero,
        "offset": zero,
        "is_last": lit(True),
        "state": null_state,
    }
    if oversized_df.isEmpty():
        return turns.withColumns(unsplit_cols)
    # Row IDs break ties so duplicate turns can be split. Materialising keeps them stable across task retries.
    numbered_df = materialise(
        lookup_join(turns, oversized_df, ["conv_id"]).withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    ordered_groups = OrderedGroups.of(
        numbered_df, ["conv_id"], ["turn", "role", "text", "copy"]
    )
    offsets_df = (
        ordered_groups.running_sums(end=turn_bytes)
        .lag("state", "role")
        .rows()
        .withColumn("offset", col("end") - turn_bytes)
    )
    split_cols = {
        "is_split": lit(True),
        "part": expr(f"offset div {part_bytes}"),
        "is_last": expr("end = total"),
    }
    unsplit_df = anti_join(turns, oversized_df.select("conv_id")).withColumns(
        unsplit_cols
    )
    return unsplit_df.unionByName(
        offsets_df.withColumns(split_cols).select(unsplit_df.columns)
    )


def _is_valid_transition(template: ChatTemplate, state: Column, role: Column) -> Column:
    """Check whether the template allows `role` to follow `state`. The state before the first turn is null."""
    allowed = when(state.isNull(), role.isin(*template.first_roles))
    for prev_role, next_roles in template.next_roles.items():
        allowed = allowed.when(state == prev_role, role.isin(*next_roles))
    return allowed.otherwise(False)


def _build_turn_segments(template: ChatTemplate, turn: Column) -> Column:
    """Build a turn's header, text and end marker segments, each with a loss flag."""
    role = replace(
        _escape(template, turn["role"]),
        lit(template.role_end),
        lit("\\" + template.role_end),
    )
    is_loss_role = turn["role"].isin(*template.loss_roles)
    segments = [
        (concat(lit(template.turn_start), role, lit(template.role_end)), lit(False)),
        (_escape(template, turn["text"]), is_loss_role),
        (lit(template.turn_end), is_loss_role & lit(template.loss_on_turn_end)),
    ]
    return array(
        [struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]
    )


def _escape(template: ChatTemplate, text: Column) -> Column:
    first_char_patterns = [
        rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in template.controls
    ]
    return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def _digest_conversation(template: ChatTemplate, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_misplaced = 0
    for part in parts:
        text = "".join(segment["text"] for segment in part["segments"])
        loss_text = "".join(
            unescape(segment["text"]) for segment in part["segments"] if segment["loss"]
        )
        turns = template.parse(text)
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        n_chars = n_chars + len(text)
        n_misplaced = n_misplaced + len(part["misplaced_turns"])
        is_complete = part["is_complete"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_misplaced,
        is_complete,
    )
