"""Chat formatting: whole columns of turns assembled byte by byte into one buffer of marked-up conversations.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts every ``<|`` gets a backslash
between its two characters (and ``<\\|`` one more), so texts never contain a control string and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, LINE_IN_ROLE = "<|im_start|>", "<|im_end|>", "<|newline|>"
#: Turns of this role are what a model learns to write.
LEARNED_ROLE = "assistant"

_ESCAPED = re.compile(r"<(\\*)\\\|")


def unescape(text: str) -> str:
    """The original of a text taken from a formatted conversation."""
    return _ESCAPED.sub(r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape(role.replace(LINE_IN_ROLE, "\n")), unescape(text.removesuffix(f"{CLOSE}\n"))))
    return turns


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Return one row per conversation: (conversation, n_turns, formatted, loss_starts, loss_ends).

    `turns` has the columns `conversation`, `order`, role and text; others are ignored. Turns follow `order`
    (nulls first), ties go by role, then text, and repeated rows stay. Null roles and texts are empty; turns
    without a conversation id form one conversation. `loss_starts` and `loss_ends` bound the assistant texts as
    byte positions in the UTF-8 of `formatted`. One conversation is one value, so it must stay below 2 GB.
    """
    row = F.struct(
        F.col(order).alias("order"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(conversation).alias("key")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    kind = turns.schema[conversation].dataType.simpleString()
    schema = f"key {kind}, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"
    return grouped.mapInArrow(_format_batches, schema).withColumnRenamed("key", conversation)


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("turns")
        bounds = turns.offsets.to_numpy()
        rows = turns.flatten()
        formatted, starts, ends = assemble(rows.field("role"), rows.field("text"), bounds - bounds[0])
        columns = [batch.column("key"), pa.array(np.diff(bounds).astype(np.int64)), formatted, starts, ends]
        yield pa.record_batch(columns, names=["key", "n_turns", "formatted", "loss_starts", "loss_ends"])


def assemble(roles: pa.Array, texts: pa.Array, bounds: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Format turns bounds[i] to bounds[i + 1] as conversation i; return texts, loss starts and loss ends."""
    learned = pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    roles = pc.replace_substring(_escape(roles), "\n", LINE_IN_ROLE)
    parts = [OPEN, roles, "\n", _escape(texts), f"{CLOSE}\n"]
    bodies = [_segment(part, len(texts)) for part in parts]
    lengths = np.stack([np.diff(offsets) for _, offsets in bodies], axis=1)
    places = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(places[-1], np.uint8)
    for column, (data, offsets) in enumerate(bodies):
        target = places[:-1].reshape(lengths.shape)[:, column]
        out[np.arange(len(data)) + np.repeat(target - offsets[:-1], lengths[:, column])] = data
    first = places[::5][bounds]
    formatted = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(first), pa.py_buffer(out))

    begins = places[3::5] - np.repeat(first[:-1], np.diff(bounds))
    kept = np.concatenate([[0], np.cumsum(learned)])[bounds].astype(np.int32)
    spans = [pa.ListArray.from_arrays(kept, x[learned]) for x in (begins, begins + lengths[:, 3])]
    return formatted.cast(pa.string()), *spans


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def _segment(part: pa.Array | str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a column, or of one header repeated for every row, and where each row starts in them."""
    if isinstance(part, str):
        header = np.frombuffer(part.encode(), np.uint8)
        return np.tile(header, rows), np.arange(rows + 1) * len(header)
    part = part.cast(pa.large_string())
    offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + rows + 1]
    data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back and digest what was read.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the digests cover role
    and text of every turn, each followed by a line feed, and the assistant texts under the loss bounds.
    """
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return format_conversations(turns).mapInArrow(_digest_batches, schema)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        rows = []
        for key, formatted, starts, ends in zip(
            *(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss_starts", "loss_ends"))
        ):
            turns = read_turns(formatted)
            body = formatted.encode()
            learned = "".join(unescape(body[start:end].decode()) for start, end in zip(starts, ends))
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((key, len(turns), _sha256(whole), len(learned), _sha256(learned), len(formatted)))
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
