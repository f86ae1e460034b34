"""Exact byte-level BPE by dynamic programming over prefixes.

Every prefix of a text piece has exactly one last token in its BPE encoding. It
is the token ending there that is compatible with the last token of what comes
before it. An automaton over the vocabulary lists the tokens that end at a
position; compatibility asks whether BPE would ever merge across the boundary.
Prefixes are kept in a tree, so pieces that begin alike share their work, and
following the tokens back from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.words import with_id

#: The split of byte-level BPE: contractions, letters, digits, other marks, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Finds a space that another white space or the end follows.
LOOSE = re.compile(r" (?:\s|\Z)").search
#: Words, prefixes and tested pairs kept for reuse in one Python worker: some 100 bytes each.
MOST_WORDS, MOST_PREFIXES, MOST_PAIRS = 100_000, 250_000, 400_000
#: Longer pieces and words aren't kept.
LONG = 256
#: Token ids that one output batch holds, in bytes.
BATCH_BYTES = 4 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Ids of each word with the space before it, found on first use.

    When full, it starts anew but still takes words from what it held before, so
    words in regular use stay known.
    """

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder, self.before = encoder, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(word)
        if ids is None:
            ids = b"".join(map(self.encoder._piece, self.encoder.split(" " + word)))
        if len(word) <= LONG:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of texts, and texts of token ids, for one vocabulary."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, letters = parsed["model"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        # Tokens that a merge makes: its place in the list, and its two parts.
        self.rank = {i: -1 for t, i in self.ids.items() if len(t) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for place, merge in enumerate(model["merges"]):
            left, right = (self.ids[as_bytes(t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            made = self.ids[self.tokens[left] + self.tokens[right]]
            self.merged[left, right] = place
            if made not in self.rank:
                self.rank[made], self.parts[made] = place, (left, right)
        self.split = regex.compile(PIECES).findall
        self.words = regex.compile(r" (?=\S)").split
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self._build_automaton()
        self.compatible: dict[int, bool] = {}
        self.known = Words(self)
        self._forget()

    def _build_automaton(self) -> None:
        """States are prefixes of tokens; ``ends`` lists the tokens that end in a state, longest first.

        All steps share one table, from (state, byte) to the next state.
        """
        step = self.step = {}
        own, depth = [None], [0]
        for token, i in self.ids.items():
            if i not in self.rank:
                continue
            state = 0
            for at, byte in enumerate(token, 1):
                edge = state << 8 | byte
                state = step.get(edge)
                if state is None:
                    state = step[edge] = len(own)
                    own.append(None)
                    depth.append(at)
            own[state] = i
        self.shorter, self.ends = array("i", bytes(4 * len(own))), [()] * len(own)
        for edge, after in sorted(step.items(), key=lambda e: depth[e[1]]):
            state, byte = edge >> 8, edge & 255
            self.shorter[after] = self._next(self.shorter[state], byte) if state else 0
            longer = self.ends[self.shorter[after]]
            self.ends[after] = longer if own[after] is None else ((own[after], depth[after]), *longer)

    def _next(self, state: int, byte: int) -> int:
        while True:
            after = self.step.get(state << 8 | byte)
            if after is not None or not state:
                return after or 0
            state = self.shorter[state]

    def _forget(self) -> None:
        """Start the tree of prefixes anew."""
        self.children: dict[int, int] = {}
        self.states, self.token, self.size = array("i", [0]), array("i", [-1]), array("i", [0])

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        Merges are undone in reverse order, the later one first and the right one
        if both came at once. The two tokens at the boundary mustn't have a merge
        of their own that comes before those that made the tokens around them.
        """
        key = left << 32 | right
        rank, parts, merged = self.rank, self.parts, self.merged
        until_left = until_right = len(merged) + 1
        fine = True
        while True:
            place = merged.get((left, right))
            if place is not None and place < until_left and place <= until_right:
                fine = False
                break
            if rank[left] < 0 and rank[right] < 0:
                break
            if rank[right] >= rank[left]:
                until_right, right = rank[right], parts[right][0]
            else:
                until_left, left = rank[left], parts[left][1]
        self.compatible[key] = fine
        return fine

    def _last_token(self, state: int, depth: int, token_before) -> tuple[int, int]:
        """The last token, and its size, of a prefix of ``depth`` bytes that leads to ``state``.

        ``token_before(n)`` tells the last token of the prefix that is ``n`` bytes shorter.
        """
        for token, size in self.ends[state]:
            if size == depth:
                break
            left = token_before(size)
            fine = self.compatible.get(left << 32 | token)
            if fine or fine is None and self._compatible(left, token):
                break
        return token, size

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian 32-bit integers."""
        raw = piece.encode()
        if len(raw) > LONG:
            return self._long_piece(raw)
        children, states, tokens, sizes = self.children, self.states, self.token, self.size
        node, path = 0, [0]
        for byte in raw:
            edge = node << 8 | byte
            after = children.get(edge)
            if after is None:
                state = self._next(states[node], byte)
                token, size = self._last_token(state, len(path), lambda n: tokens[path[-n]])
                after = children[edge] = len(states)
                states.append(state)
                tokens.append(token)
                sizes.append(size)
            node = after
            path.append(node)
        ids, at = [], len(path) - 1
        while at:
            node = path[at]
            ids.append(tokens[node])
            at -= sizes[node]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def _long_piece(self, raw: bytes) -> bytes:
        """As ``_piece``, with 8 bytes for each prefix and nothing kept."""
        tokens, sizes, state = array("i", [-1]), array("i", [0]), 0
        for depth, byte in enumerate(raw, 1):
            state = self._next(state, byte)
            token, size = self._last_token(state, depth, lambda n: tokens[-n])
            tokens.append(token)
            sizes.append(size)
            if len(self.compatible) > MOST_PAIRS:
                self.compatible.clear()
        ids, at = array("I"), len(raw)
        while at:
            ids.append(tokens[at])
            at -= sizes[at]
        ids.reverse()
        return np.array(ids, "<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A space before another character always starts a piece, so the text is
        taken apart there first, and whole words are looked up with what clings to them.
        """
        if len(self.states) > MOST_PREFIXES:
            self._forget()
        if len(self.compatible) > MOST_PAIRS:
            self.compatible.clear()
        words = self.words(text) if LOOSE(text) else text.split(" ")
        first = b"".join(map(self._piece, self.split(words[0])))
        return first + b"".join(map(self.known.__getitem__, words[1:]))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers; special tokens in the text get their own id."""
        if not self.apart or not any(t in text for t in self.special):
            return self._plain(text)
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self._plain(part)
                        for part in self.apart(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _encoded(shared, with_ids: bool):
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids

    def run(batches):
        coder = encoder(shared.value)
        for batch in batches:
            first, held, rows = 0, 0, []
            for text in batch.column(1):
                found = coder.encode(text.as_py() or "")
                decoded = hashlib.sha256(coder.decode(found).encode()).hexdigest()
                rows.append((len(found) // 4, hashlib.sha256(found).hexdigest(), decoded, found if with_ids else None))
                held += len(found)
                if held > BATCH_BYTES:
                    yield listed(batch.column(0).slice(first, len(rows)), rows)
                    first, held, rows = first + len(rows), 0, []
            yield listed(batch.column(0).slice(first), rows)

    def listed(ids, rows):
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int64(), pa.string(), pa.string(), pa.binary()][:len(names) - 1]
        return pa.RecordBatch.from_arrays([ids, *[pa.array(c, t) for c, t in zip(columns, types)]], names=names)
    return run


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """BPE-encode every whole text, and decode it again.

    ``vocabulary`` is the path of a byte-level BPE definition in JSON; the driver
    reads it and sends it to the executors. Returns one row per input row: the id,
    ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` (digests of the ids as
    little-endian 32-bit integers and of the decoded text) and, if asked for, ``ids``,
    those integers. A NULL text counts as empty and has no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_encoded(shared, with_ids), with_id(rows, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                           + ", ids binary" * with_ids)).withColumnRenamed("id", id_col)
