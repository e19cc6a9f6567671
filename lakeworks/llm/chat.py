"""Chat formatting: conversations as token ids, with a loss mask on what the
assistant says.

A conversation is rendered as one text, turn by turn, and encoded once. The
control strings of the template are tokens of their own, so no other token
reaches over a border between turns. The tokens' lengths give their places in the
text; a binary search of the borders of the assistant's texts among them gives
the first and last token of each.

Texts may hold control strings. These get a backslash after their first letter,
``</turn>`` becomes ``<\\/turn>``, and ones that have backslashes there get one
more, so that removing one from each restores the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TURN, SAYS, END = "<turn>", "<says>", "</turn>"
_PLAIN = re.compile(r"<(\\*)(/?turn>|says>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn>|says>)")
_RENDERED = re.compile(f"{TURN}(.*?){SAYS}(.*?){END}", re.DOTALL)

#: How byte-level BPE with 50,000 entries cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern can't match longer runs of white space at once; these are encoded in pieces.
_BLANKS = re.compile(r"\s{100000}")

#: A conversation is encoded whole up to so many characters; a longer one goes on in further rows.
PART = 4 << 20


def escape(text: str) -> str:
    return _PLAIN.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


class Encoder:
    """A byte-level BPE vocabulary with the template's control tokens."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        control = {name: max(ranks.values()) + 1 + i for i, name in enumerate((TURN, SAYS, END))}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=control)
        self.bytes = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in control.items()}
        self.length = np.zeros(max(self.bytes) + 1, np.int64)
        self.length[list(self.bytes)] = [len(b) for b in self.bytes.values()]

    def encode(self, text: str) -> np.ndarray:
        cuts = [0, *(m.end() for m in _BLANKS.finditer(text)), len(text)]
        return np.concatenate([np.array(self.encoding.encode(text[a:b], allowed_special="all"), np.int32) for a, b in zip(cuts, cuts[1:])])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


def render(turns: list[tuple[str | None, str | None]], learn: str) -> tuple[str, np.ndarray]:
    """The text of (role, text) turns, and the borders in bytes of the texts of role ``learn``."""
    parts, borders, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{SAYS}", escape(text or "")
        size = len(body.encode())
        at += len(head.encode())
        if role == learn and size:
            borders.append((at, at + size))
        at += size + len(END)
        parts += [head, body, END]
    return "".join(parts), np.array(borders, np.int64).reshape(-1, 2)


def mask(ids: np.ndarray, borders: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each span of bytes, the range of tokens that lie in it."""
    ends = np.cumsum(length[ids])
    return np.stack([np.searchsorted(ends, borders[:, 0], "right"), np.searchsorted(ends, borders[:, 1], "left") + 1], 1)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, list]]:
    """(conv_id, part, turns) from sorted rows."""
    now, part, turns, size = None, 0, [], 0
    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv != now or size > PART):
                yield now, part, turns
                part, turns, size = part + 1 if conv == now else 0, [], 0
            now = conv
            turns.append((role, text))
            size += len(text or "")
    if turns:
        yield now, part, turns


_FORMATTED = "part int, text string, ids array<int>, loss array<struct<start:int,end:int>>"


def format_conversations(rows: DataFrame, vocabulary: str | None = None, learn: str = "assistant") -> DataFrame:
    """Format conversations (conv_id, turn, role, text), turns in order.

    Returns conv_id, part, text (the rendered conversation), ids (its tokens) and
    loss: the ranges of tokens to learn from, which hold the texts of role
    ``learn`` and nothing else. Conversations of over 4 million characters
    continue in further parts, cut between turns, which follow each other in the
    same partition.

    ``vocabulary`` is a file of BPE ranks; by default byte_bpe_50k.tiktoken in the
    folder that TOKENIZER_DIR names. The calling process reads it.

    Null texts and roles are empty; empty texts have no range. Turns with the same
    number go by role and text, a null number first. Rows without conv_id form one
    conversation. An empty table gives no rows. Other columns are ignored."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, size = _encoder(ranks), [], 0
        for conv, part, turns in _conversations(batches):
            text, borders = render(turns, learn)
            ids = encoder.encode(text)
            loss = [{"start": a, "end": b} for a, b in mask(ids, borders, encoder.length).tolist()]
            out.append((conv, part, text, ids, loss))
            size += len(text)
            if size > PART:
                yield batch(out)
                out, size = [], 0
        if out:
            yield batch(out)

    def batch(out: list) -> pa.RecordBatch:
        types = to_arrow_schema(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), types)], schema=types)

    kept = rows.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    schema = T.StructType([kept.schema["conv_id"], *T.StructType.fromDDL(_FORMATTED).fields])
    return kept.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)


def read_back(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Check figures of formatted conversations, taken from their tokens alone.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (all text under the loss mask, without
    anything between) and formatted_chars. ``formatted`` must come straight from
    ``format_conversations``, so that the parts of a conversation follow each other."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    numbers = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = T.StructType([formatted.schema["conv_id"], *T.StructType.fromDDL(numbers).fields])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, loss = batch.column("ids"), batch.column("loss")
            for i, (conv, part) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("part").to_pylist())):
                yield conv, part, ids[i].values.to_numpy(), loss[i].as_py()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, done = _encoder(ranks), [], None

        def close() -> None:
            conv, turns, said, n_turns, loss_chars, formatted_chars = done
            rows.append((conv, n_turns, turns.hexdigest(), loss_chars, said.hexdigest(), formatted_chars))

        def batch() -> pa.RecordBatch:
            types = to_arrow_schema(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), types)], schema=types)

        for conv, part, ids, loss in parts(batches):
            if part == 0:
                if done:
                    close()
                done = [conv, hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
            text = encoder.decode(ids)
            for role, said in _RENDERED.findall(text):
                done[1].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                done[3] += 1
            for span in loss:
                said = unescape(encoder.decode(ids[span["start"]:span["end"]]))
                done[2].update(said.encode())
                done[4] += len(said)
            done[5] += len(text)
            if len(rows) >= 10_000:
                yield batch()
                rows.clear()
        if done:
            close()
            yield batch()

    return formatted.select("conv_id", "part", "ids", "loss").mapInArrow(run, schema)
