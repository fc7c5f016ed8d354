"""Chat conversations as token sequences with a loss mask.

Roles and texts are encoded one by one, and the template's marks are spliced in between as
reserved ids, so no text can produce a mark. The loss mask is a running sum over the places
where learnt texts begin and end.

Sequences are also read as text, by people and by tools with other templates. Control strings
that occur in a role or text therefore get a backslash after their first character, and one
more where some stand there already; taking one away restores the original."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.bpe import read_ranks, shared_encoder
from cohortlens.llm.common import turns_of

#: Words that an executor keeps encoded.
MAX_KNOWN = 250_000


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before a role, between role and text, and after the text; strings with a meaning
    in other templates, which are escaped too; roles whose texts are learnt."""

    marks: tuple[str, str, str] = ("<|turn|>", "<|text|>", "<|end|>")
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learnt: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.marks + self.foreign
        firsts = {control[0] for control in controls}
        if any(firsts & set(control[1:]) or "\\" in control for control in controls):
            raise ValueError("a control string's first character may stand in no other place, and a backslash in none")

    def _pattern(self, between: str) -> re.Pattern:
        """The first character of every control string, with ``between`` behind it."""
        rest = "|".join(f"(?<={re.escape(c[0])}){between}(?=\\\\*{re.escape(c[1:])})" for c in self.marks + self.foreign)
        return re.compile(rest)

    @cached_property
    def _plain(self) -> re.Pattern:
        return self._pattern("")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._pattern(r"\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)


def assemble(encoder, template: ChatTemplate, reserved: int, roles: list[list[str]], texts: list[list[str]]):
    """Token ids (32-bit little-endian) and loss mask (a byte for each token) of every
    conversation. The marks have the ids ``reserved``, ``reserved`` + 1 and + 2."""
    flat_roles = [role for conversation in roles for role in conversation]
    flat_texts = [text for conversation in texts for text in conversation]
    encoded = list(encoder.encode(list(map(template.escape, flat_roles + flat_texts))))
    role_ids, text_ids = encoded[: len(flat_roles)], encoded[len(flat_roles) :]
    start, middle, end = ((reserved + n).to_bytes(4, "little") for n in range(3))
    ids = b"".join(part for role, text in zip(role_ids, text_ids) for part in (start, role, middle, text, end))

    text_sizes = np.array([len(text) // 4 for text in text_ids], dtype=np.int64)
    turn_ends = np.cumsum(text_sizes + [len(role) // 4 + 3 for role in role_ids])
    learnt = np.isin(np.array(flat_roles, dtype=object), template.learnt)
    steps = np.zeros(len(ids) // 4 + 1, dtype=np.int64)
    np.add.at(steps, (turn_ends - 1 - text_sizes)[learnt], 1)
    np.add.at(steps, (turn_ends - 1)[learnt], -1)
    mask = np.cumsum(steps).astype(np.uint8).tobytes()

    turns = np.cumsum([0, *map(len, texts)])
    cuts = np.concatenate(([0], turn_ends))[turns].astype(int).tolist()
    return [(ids[4 * a : 4 * b], mask[a:b]) for a, b in zip(cuts, cuts[1:])]


def read_back(tokens: dict[int, bytes], template: ChatTemplate, reserved: int, ids: bytes, mask: bytes):
    """Roles, texts, the text under the loss mask and the whole formatted text."""
    numbers, learnt = np.frombuffer(ids, dtype="<u4"), np.frombuffer(mask, dtype=np.uint8)
    words = list(map(tokens.__getitem__, numbers.tolist()))
    read = lambda a, b: template.unescape(b"".join(words[a:b]).decode())
    starts, middles, ends = (np.flatnonzero(numbers == reserved + n).tolist() for n in range(3))
    bounds = np.flatnonzero(np.diff(learnt, prepend=0, append=0)).tolist()
    return (
        [read(a + 1, b) for a, b in zip(starts, middles)],
        [read(a + 1, b) for a, b in zip(middles, ends)],
        "".join(read(a, b) for a, b in zip(bounds[::2], bounds[1::2])),
        b"".join(words).decode(),
    )


def format_chats(messages: DataFrame, rank_file: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, ids, loss_mask): one token sequence for every conversation.

    ``messages`` has a row (conv_id, turn, role, text) for each turn. Turns without a number
    come first; those with the same number are ordered by role, then text. A null role or text
    counts as empty, a repeated row as a turn of its own, and rows without a conv_id as one
    conversation. An empty table gives no sequences. A sequence is one row, so a conversation
    has to fit into a task's memory; there is no bound on their number."""
    ranks = messages.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        encoder = shared_encoder(ranks, MAX_KNOWN)
        reserved = max(ranks.value.values()) + 1
        for batch in batches:
            found = assemble(encoder, template, reserved, batch["roles"].tolist(), batch["texts"].tolist())
            yield pd.DataFrame({"conv_id": batch["conv_id"], "ids": [i for i, _ in found], "loss_mask": [m for _, m in found]})

    gathered = turns_of(messages).select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    kind = messages.schema["conv_id"].dataType.simpleString()
    return gathered.mapInPandas(run, f"conv_id {kind}, ids binary, loss_mask binary")


def read_chats(sequences: DataFrame, rank_file: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, roles, texts, loss_text, formatted): what format_chats wrote, read from the
    token ids and the loss mask alone."""
    ranks = sequences.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    columns = ["roles", "texts", "loss_text", "formatted"]

    def run(batches):
        reserved = max(ranks.value.values()) + 1
        tokens = {rank: token for token, rank in ranks.value.items()}
        tokens |= {reserved + n: mark.encode() for n, mark in enumerate(template.marks)}
        for batch in batches:
            found = [read_back(tokens, template, reserved, ids, mask) for ids, mask in zip(batch["ids"], batch["loss_mask"])]
            yield pd.DataFrame(found, columns=columns).assign(conv_id=batch["conv_id"].to_numpy())[["conv_id", *columns]]

    kind = sequences.schema["conv_id"].dataType.simpleString()
    return sequences.select("conv_id", "ids", "loss_mask").mapInPandas(
        run, f"conv_id {kind}, roles array<string>, texts array<string>, loss_text string, formatted string"
    )


def chat_digests(messages: DataFrame, rank_file: str) -> DataFrame:
    """Formats all conversations, reads them back and returns sizes and digests of what the
    sequences hold, to compare with the original turns."""
    found = read_chats(format_chats(messages, rank_file), rank_file)
    lines = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    return found.select(
        "conv_id", F.size("texts").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
