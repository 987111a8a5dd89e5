"""Format conversations as training text with a loss mask.

Rendering avoids string concatenation in Python. Each turn has three segments: header, content and
footer. Segment offsets are computed from their lengths, and each column's bytes are scattered into
one preallocated buffer that backs the Arrow result without a copy.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm.arrays import (
    MIB,
    batch_udf,
    to_byte_buffers,
    from_byte_buffers,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    make_struct_array,
)
from patronage.llm.text import text_or_empty

_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit turns, and the roles that contribute to the training loss.

    ``markers`` maps each role to its header and footer, and ``loss_roles`` lists the roles to train
    on. For a role not in ``markers``, the header is the role name wrapped in the first two
    ``other_markers``, and the footer is the third.

    Texts and role names are escaped by doubling backslashes and inserting a backslash after the
    first character of every marker. This prevents marker injection and is reversible.
    """

    markers: Mapping[str, tuple[str, str]]
    other_markers: tuple[str, str, str]
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.control_strings()
        headers = [
            self.other_markers[0],
            *(header for header, _ in self.markers.values()),
        ]
        tail_chars = "".join(control[1:] for control in controls)
        if any(len(c) < 2 or "\\" in c or c[0] in tail_chars for c in controls):
            raise ValueError(
                "Markers need no backslash and a first character used nowhere later."
            )
        if any(map(str.startswith, controls[1:], controls)) or len(set(headers)) < len(
            headers
        ):
            raise ValueError(
                "No marker may begin another, and each role needs its own header."
            )

    def control_strings(self) -> list[str]:
        return sorted({*self.other_markers, *sum(self.markers.values(), ())})

    def escaped(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.control_strings():
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    def unescaped(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def turns(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text back into ``(role, text)`` pairs."""
        roles_by_header = {header: role for role, (header, _) in self.markers.items()}
        marker_pattern = "|".join(map(re.escape, self.control_strings()))
        segments = batched(re.split(f"({marker_pattern})", formatted_text)[1:], 2)
        for header, content in segments:
            role = roles_by_header.get(header)
            if role is None:
                role, content = self.unescaped(content), next(segments)[1]
            next(segments)
            yield role, self.unescaped(content)


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    ("[ROLE]", "[/ROLE]", "</s>"),
)
NAMED_ROLES_TEMPLATE = ChatTemplate({}, ("<|im_start|>", "<|im_sep|>", "<|im_end|>"))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training ``text``.

    ``loss_spans`` locates the content of the turns to train on, as zero-based, end-exclusive code
    point offsets. To keep a long conversation from overloading a task, each range of
    ``turns_per_part`` turn numbers is output as a separate ``part`` row. Concatenating the parts in
    order gives the full conversation.

    Turns are sorted by number, then role, then text. Null turn numbers come last, in a null part.
    Null roles and texts are treated as empty strings, and duplicate rows are kept as repeated
    turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = F.struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    parts_df = turns_df.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    formatted = batch_udf(
        partial(_render_conversations, template), _FORMATTED_SCHEMA, 2 * MIB
    )("turns")
    return parts_df.select("conv_id", "part", formatted.alias("formatted")).select(
        "conv_id", "part", "formatted.*"
    )


def audit_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the formatted training text.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss spans. Digests must be updated in
    order, so a conversation's parts are streamed sequentially through a single task.
    """

    def audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in template.turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = template.unescaped(
                    part["text"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_AUDIT_SCHEMA.names, values))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            p
            for batch in batches
            for chunk in slice_by_bytes(batch, 2 * MIB)
            for p in chunk.to_pylist()
        )
        audits = (
            audit_conversation(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        for rows in batched(audits, 1000):
            yield pa.RecordBatch.from_pylist(list(rows), _AUDIT_SCHEMA)

    parts_df = formatted_df.select(
        F.col("conv_id").cast("long"), "part", "text", "loss_spans"
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return sorted_df.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))


def _render_conversations(
    template: ChatTemplate, conversations: pa.ListArray
) -> pa.StructArray:
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    _, roles, texts = conversations.flatten().flatten()

    role_prefix, role_suffix, fallback_footer = template.other_markers
    role_indices = pc.index_in(roles, pa.array(list(template.markers), pa.string()))
    headers, footers = (
        pa.array([pair[side] for pair in template.markers.values()], pa.string()).take(
            role_indices
        )
        for side in (0, 1)
    )
    fallback_headers = pc.binary_join_element_wise(
        role_prefix, template.escaped(roles), role_suffix, ""
    )
    columns = (
        pc.coalesce(headers, fallback_headers),
        template.escaped(texts),
        footers.fill_null(fallback_footer),
    )

    buffers = [to_byte_buffers(column) for column in columns]
    byte_lengths = np.column_stack([np.diff(offsets) for _, offsets in buffers])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for segment, (data, _) in enumerate(buffers):
        output[concat_ranges(byte_offsets[segment:-1:3], byte_lengths[:, segment])] = (
            data
        )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(column) for column in columns]).ravel()
    )
    is_loss_turn = np.asarray(
        pc.is_in(roles, pa.array(template.loss_roles, pa.string()))
    )
    row_starts = np.repeat(char_offsets[3 * turn_offsets[:-1]], np.diff(turn_offsets))
    spans = make_struct_array(
        start=char_offsets[1::3] - row_starts, end=char_offsets[2::3] - row_starts
    ).filter(is_loss_turn)
    return make_struct_array(
        text=from_byte_buffers(output, byte_offsets[3 * turn_offsets]),
        loss_spans=make_list_array(
            spans, lengths_to_offsets(is_loss_turn)[turn_offsets]
        ),
    )
