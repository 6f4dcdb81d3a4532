"""Render conversations as training texts with a loss mask, using vectorized byte operations.

Each batch of turns is formatted without looping over its rows: segment lengths give the segment offsets,
the offsets give the output position of every byte, and headers and contents are scattered into a single
buffer that Arrow returns to Spark as is.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from assayhouse.llm import batches
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.ordering import with_position
from assayhouse.session import configure_session, materialize

ESCAPE = "\\"
_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["has_no_turn", "turn", "role", "text"]
_FORMATTED_SCHEMA = (
    "conv_id long, part long, n_parts long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_CHECKSUM_SCHEMA = pa.schema(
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
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    ``opening`` and ``closing``, stripped of surrounding whitespace, are control strings. Inside a role or text
    they are escaped with a backslash after their first character, and backslashes are doubled, so content
    cannot inject another turn. The loss mask covers the texts of ``trained_role``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markup = self.opening + self.separator + self.closing
        if (
            not self.separator
            or not markup.isascii()
            or ESCAPE in markup
            or min(map(len, self.controls)) < 2
        ):
            raise ValueError(
                "a template needs ASCII without backslashes, and control strings of two characters"
            )
        if any(
            self.closing.startswith(self.closing[start:])
            for start in range(1, len(self.closing))
        ):
            raise ValueError(
                "a closing that ends as it starts could begin inside a text"
            )

    @property
    def controls(self) -> tuple[str, str]:
        """The control strings reserved for the template, which must be escaped in content."""
        return self.opening.strip(), self.closing.strip()

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` pairs."""
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        turn_pattern = rf"(?s){opening}((?:\\.|[^\\])*?){separator}(.*?){closing}"
        return [
            (unescape(role), unescape(text))
            for role, text in re.findall(turn_pattern, formatted)
        ]


CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def unescape(escaped: str) -> str:
    """Remove the backslash escaping from a role or text."""
    return re.sub(r"(?s)\\(.)", r"\1", escaped) if ESCAPE in escaped else escaped


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format conversations from the ``conv_id``, ``turn``, ``role`` and ``text`` columns, ignoring any others.

    Each conversation produces one row with ``conv_id``, ``n_turns``, ``text`` and ``loss_spans``, the
    ``[start, end)`` code point ranges of the trained role's texts. A conversation with more than
    ``turns_per_part`` turns is split into ``n_parts`` such rows, with a zero-based ``part`` index, so that no
    single task or row has to hold all of it.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    configure_session(turns.sparkSession)
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("has_no_turn"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    n_parts = F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    long_convs = materialize(rows.groupBy("conv_id").agg(n_parts).where("n_parts > 1"))
    if long_convs.isEmpty():
        return _format_single_part(rows, template)
    numbered = with_position(
        skew_safe_join(rows, long_convs, ["conv_id"], "inner"),
        ["conv_id"],
        _TURN_ORDER,
        "position",
    )
    multi_part = numbered.withColumn(
        "part", F.expr(f"(position - 1) div {turns_per_part}")
    ).drop("position")
    single_part = _format_single_part(
        skew_safe_join(rows, long_convs, ["conv_id"], "left_anti"), template
    )
    # Each branch restates its ``n_parts`` constraint, so a downstream filter on it can prune the other branch.
    return single_part.unionByName(
        _format_parts(multi_part, template).where("n_parts > 1")
    )


def compute_conversation_checksums(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums to verify that formatting was lossless.

    Return, per ``conv_id``: ``n_turns``; ``turns_sha256`` of the roles and texts, each followed by a newline;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; and ``formatted_chars``.
    Hashing is sequential, so all parts of a long conversation stream through one task. Single-part
    conversations are not shuffled.
    """
    multi_part = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
    )
    checksum_fn = partial(_compute_checksum_batches, template)
    schema = from_arrow_schema(_CHECKSUM_SCHEMA)
    single_part = formatted.where("n_parts = 1")
    return single_part.mapInArrow(checksum_fn, schema).unionByName(
        multi_part.mapInArrow(checksum_fn, schema)
    )


def _format_single_part(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    return _format_parts(rows.withColumns(part_cols), template).withColumns(part_cols)


def _format_parts(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    ordered = rows.repartition(*_PART_KEY).sortWithinPartitions(
        *_PART_KEY, *_TURN_ORDER
    )
    return ordered.drop("has_no_turn", "turn").mapInArrow(
        partial(_format, template), _FORMATTED_SCHEMA
    )


@dataclass(frozen=True)
class _Segments:
    """One byte segment per turn, at ``offsets`` in ``data``. ``escaped`` indexes the bytes that need escaping."""

    data: np.ndarray
    offsets: np.ndarray
    escaped: np.ndarray

    @classmethod
    def constant(cls, markup: str, n_turns: int) -> "_Segments":
        data = np.frombuffer(markup.encode() * n_turns, np.uint8)
        return cls(data, np.arange(n_turns + 1) * len(markup), np.empty(0, np.int64))

    @classmethod
    def content(
        cls, column: pa.Array, controls: Sequence[str], reserved_chars: str = ESCAPE
    ) -> "_Segments":
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data, offsets = (
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )
        escape_indices = [
            np.flatnonzero(data == byte) for byte in reserved_chars.encode()
        ]
        for control in map(str.encode, controls):
            starts = np.flatnonzero(data == control[0])
            starts = starts[
                starts + len(control)
                <= offsets[np.searchsorted(offsets, starts, side="right")]
            ]
            for i, byte in enumerate(control):
                starts = starts[data[starts + i] == byte]
            escape_indices.append(starts + 1)
        return cls(data, offsets, np.unique(np.concatenate(escape_indices)))

    def sizes(self) -> np.ndarray:
        """Return the length of each escaped segment in bytes."""
        return np.diff(self.offsets + np.searchsorted(self.escaped, self.offsets))

    def lengths(self) -> np.ndarray:
        """Return the length of each escaped segment in code points."""
        continuation_indices = np.flatnonzero(self.data & 0xC0 == 0x80)
        return self.sizes() - np.diff(
            np.searchsorted(continuation_indices, self.offsets)
        )

    def scatter(self, buffer: np.ndarray, starts: np.ndarray) -> None:
        """Write the escaped segments into ``buffer`` at ``starts``."""
        positions = batches.concat_ranges(starts, self.sizes())
        escape_indices = self.escaped + np.arange(len(self.escaped))
        buffer[positions[escape_indices]] = ord(ESCAPE)
        buffer[np.delete(positions, escape_indices)] = self.data


def _format(
    template: ChatTemplate, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_group(rows, _PART_KEY):
        bounds = np.append(batches.find_group_starts(batch, _PART_KEY), batch.num_rows)
        sizes = np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), bounds[:-1])
        for chunk in batches.slice_by_size(sizes, batches.CHUNK_BYTES):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            yield _build_formatted_batch(
                template,
                batch[chunk_bounds[0] : chunk_bounds[-1]],
                chunk_bounds - chunk_bounds[0],
            )


def _build_formatted_batch(
    template: ChatTemplate, turns: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Build one output row from the turns between each pair of consecutive ``bounds``."""
    opening, separator, closing = (
        _Segments.constant(markup, turns.num_rows)
        for markup in (template.opening, template.separator, template.closing)
    )
    roles = _Segments.content(
        turns["role"], template.controls, ESCAPE + template.separator[0]
    )
    layout = [
        opening,
        roles,
        separator,
        _Segments.content(turns["text"], template.controls),
        closing,
    ]
    stride, text_idx = len(layout), 3
    byte_offsets = batches.sizes_to_offsets(
        np.column_stack([segments.sizes() for segments in layout]).ravel()
    )
    char_offsets = batches.sizes_to_offsets(
        np.column_stack([segments.lengths() for segments in layout]).ravel()
    )

    buffer = pa.allocate_buffer(byte_offsets[-1])
    for i, segments in enumerate(layout):
        segments.scatter(np.frombuffer(buffer, np.uint8), byte_offsets[i:-1:stride])
    row_offsets = pa.py_buffer(byte_offsets[bounds * stride])
    texts = pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, [None, row_offsets, buffer]
    )

    loss_turns = np.flatnonzero(
        pc.equal(turns["role"], template.trained_role).to_numpy(zero_copy_only=False)
    )
    parent_indices = np.searchsorted(bounds, loss_turns, side="right") - 1
    row_starts = char_offsets[bounds[parent_indices] * stride]
    text_segments = loss_turns * stride + text_idx
    spans = pa.StructArray.from_arrays(
        [char_offsets[text_segments + shift] - row_starts for shift in (0, 1)],
        ["start", "end"],
    )
    return pa.record_batch(
        {name: turns[name].take(bounds[:-1]) for name in (*_PART_KEY, "n_parts")}
        | {"n_turns": np.diff(bounds), "text": texts.cast(pa.string())}
        | {"loss_spans": batches.build_list_array(parent_indices, spans, len(texts))}
    )


def _compute_checksum_batches(
    template: ChatTemplate, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (part for batch in rows for part in batch.to_pylist()), itemgetter("conv_id")
    )
    checksums = (
        {"conv_id": conv_id, **_digest_conversation(template, parts)}
        for conv_id, parts in conversations
    )
    while chunk := list(islice(checksums, 4096)):
        yield pa.RecordBatch.from_pylist(chunk, _CHECKSUM_SCHEMA)


def _digest_conversation(
    template: ChatTemplate, parts: Iterable[dict]
) -> dict[str, int | str]:
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns = template.turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
