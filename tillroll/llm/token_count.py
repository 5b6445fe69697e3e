"""Count the tokens that a byte-level BPE tokenizer makes, without building them.

Two deterministic transducers do the work. The first splits a text into words.
It has eight states; a chunk of text maps each of them to another, and the maps
of all chunks are composed by a prefix scan, which tells where each chunk
begins. The second reads the bytes of words. Each of its transitions says how
many tokens more (or fewer) the bytes read so far make, so the sum over a text
is its token count. It is compiled from the tokenizer's merges as text demands,
and many chunks run through it side by side.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_text import text_blocks

#: Characters of a chunk in the first transducer, bytes of a lane in the second.
CHUNK, LANE = 64, 256
#: Bytes of text that run side by side.
BLOCK = 6 << 20
#: States of the second transducer kept at once, each with 0.5 or 1 KB of transitions.
MAX_STATES = 300_000

#: Symbols of the first transducer: letter, number, other mark, apostrophe of a two- or three-character ending
#: ('s, 're), space that joins the next word, other white space before a word, and white space before white space.
LETTER, NUMBER, MARK, SHORT, LONG, JOIN, ALONE, BLANK = range(8)
#: Its states: nothing open, in letters, in numbers, in marks, in white space, after a joining space, and one or two characters before the end of an ending.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_MARKS, IN_BLANKS, JOINED, ONE_MORE, TWO_MORE = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word starts, by symbol (plus 8 at a text's start) and state."""
    step, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    own = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, MARK: IN_MARKS, SHORT: ONE_MORE, LONG: TWO_MORE, JOIN: JOINED, ALONE: CLOSED, BLANK: IN_BLANKS}
    for symbol, state in own.items():
        step[symbol] = step[symbol + 8] = state
    for symbol, kind in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (MARK, IN_MARKS), (SHORT, IN_MARKS), (LONG, IN_MARKS)):
        step[symbol, [kind, JOINED]] = kind
        begins[symbol, [kind, JOINED]] = False
    begins[BLANK, IN_BLANKS] = False
    step[:8, ONE_MORE], step[:8, TWO_MORE] = CLOSED, ONE_MORE
    begins[:8, [ONE_MORE, TWO_MORE]] = False
    return step, begins


_STEP, _BEGINS = _splitter()


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Letter, number, mark or white space (as BLANK) for each code point."""
    kinds = np.full(0x110000, MARK, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    everything = "".join(map(chr, points))
    where = np.array(points)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        for found in regex.finditer(pattern, everything):
            kinds[where[found.start() : found.end()]] = kind
    return kinds


def word_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True for each code point that begins a word; texts begin at ``offsets``."""
    n = len(points)
    symbols = _kinds()[points]
    at = np.concatenate([points, np.zeros(2, points.dtype)])
    last = np.zeros(n + 2, bool)
    last[offsets[1:] - 1] = True
    blank = symbols == BLANK
    before_word = np.zeros(n, bool)
    before_word[:-1] = ~blank[1:]
    before_word &= ~last[:n]
    symbols[blank & before_word] = ALONE
    symbols[blank & before_word & (points == 32)] = JOIN
    quote = np.flatnonzero((points == 39) & ~last[:n])
    one, two = at[quote + 1], at[quote + 2]
    symbols[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((two == ord("l")) & (one == ord("l")))
    symbols[quote[pair & ~last[quote + 1]]] = LONG
    symbols[offsets[:-1][np.diff(offsets) > 0]] += 8

    chunks = -(-n // CHUNK)
    columns = np.zeros(chunks * CHUNK, np.int16)
    columns[:n] = symbols
    columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T) * 8
    step = _STEP.ravel()
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, 1)
    for column in columns:
        maps = step[column + maps]
    reach = 1
    while reach < chunks:  # each map becomes the composition of all maps up to its chunk
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].copy(), 0)
        reach *= 2
    state = np.zeros(chunks, np.uint8)
    state[1:] = maps[CLOSED, :-1]
    starts = np.empty((CHUNK, chunks), bool)
    begins = _BEGINS.ravel()
    for i, column in enumerate(columns):
        place = column + state
        starts[i], state = begins[place], step[place]
    return starts.T.ravel()[:n]


class TokenCounter:
    """The second transducer, compiled from a tokenizer file while it reads.

    After some bytes of a word, a state keeps each suffix that could still grow
    into a token, the token that ends before this suffix, and how many tokens
    that leaves out. A next token is right exactly if it stays apart from the
    one before it when both are tokenized together.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splits = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splits.get("type") != "ByteLevel" or not splits.get("use_regex") or splits.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # Printable characters stand for themselves, all other bytes for the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        to_bytes = lambda token: bytes(byte[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in reversed(list(enumerate(pairs)))}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.open = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.special = [re.escape(t["content"].encode()) for t in spec["added_tokens"]]
        self.special = re.compile(b"|".join(sorted(self.special, key=len, reverse=True))) if self.special else None
        self.apart: dict[tuple[bytes | None, bytes], bool] = {}
        self.histories: dict[bytes, list] = {}
        self.columns, self.bytes, self.bits = np.full(256, -1, np.int32), [], 7
        self.clear()

    def clear(self) -> None:
        self.ids, self.states = {}, []
        self.table = np.full(1024 << self.bits, -1, np.int32)
        self.state(((b"", None, 0),))

    def widen(self, data: np.ndarray) -> None:
        """Give each byte value in ``data`` a column of the transition table; few texts use all of them."""
        new = np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.columns < 0))
        if len(new):
            self.columns[new] = np.arange(len(self.bytes), len(self.bytes) + len(new))
            self.bytes += [bytes([b]) for b in new]
            if len(self.bytes) > 1 << self.bits:
                self.bits = 8
                self.clear()

    def state(self, suffixes: tuple) -> int:
        number = self.ids.setdefault(suffixes, len(self.states))
        if number == len(self.states):
            self.states.append(suffixes)
            if number << self.bits == len(self.table):
                self.table = np.concatenate([self.table, np.full(len(self.table), -1, np.int32)])
        return number

    def history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """The merges that build a token: the rank of the next merge, and the first and last part before it."""
        known = self.histories.get(token)
        if known is None:
            parts, known = [token[i : i + 1] for i in range(len(token))], []
            while True:
                ranks = [self.ranks.get(pair, np.inf) for pair in zip(parts, parts[1:], strict=False)]
                rank = min(ranks, default=np.inf)
                known.append((rank, parts[0], parts[-1]))
                if rank == np.inf:
                    break
                i = ranks.index(rank)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.histories[token] = known
        return known

    def stays_apart(self, left: bytes | None, token: bytes) -> bool:
        """False if a merge across their border comes before the merges that complete both tokens."""
        known = self.apart.get((left, token))
        if known is None:
            if len(self.apart) > 1_000_000:
                self.apart.clear()
            known = self.apart[left, token] = self._stays_apart(left, token)
        return known

    def _stays_apart(self, left: bytes | None, token: bytes) -> bool:
        right = self.history(token)
        if right[-1][1] != token:
            return False
        if left is None:
            return True
        before, i, j = self.history(left), 0, 0
        while True:
            (left_rank, _, a), (right_rank, b, _) = before[i], right[j]
            across = self.ranks.get((a, b), np.inf)
            if across < left_rank and across <= right_rank:  # of equal ranks the first in the text merges first
                return False
            if left_rank <= right_rank:
                if left_rank == np.inf:
                    return True
                i += 1
            else:
                j += 1

    def compile(self, place: int) -> None:
        """Fill one place of the table, a state and a byte, with the next state and the change of the count plus 128."""
        byte = self.bytes[place & ((1 << self.bits) - 1)]
        token, kept = None, []
        for suffix, left, less in self.states[place >> self.bits]:
            grown = suffix + byte
            if token is None and grown in self.tokens and self.stays_apart(left, grown):
                token, more = grown, less + 1
            if grown in self.open:
                kept.append((grown, left, less))
        following = self.state((*[(grown, left, less - more) for grown, left, less in kept], (b"", token, 0)))
        self.table[place] = following * 256 + more + 128

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Change of the token count at each byte; ``starts`` marks the first bytes of words."""
        begins = np.flatnonzero(starts)
        lanes = begins[np.unique(np.searchsorted(begins, np.arange(0, len(data), LANE)).clip(max=len(begins) - 1))]
        lengths = np.diff(np.append(lanes, len(data)))
        order = np.argsort(-lengths, kind="stable")
        lanes, lengths = lanes[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # lanes longer than each step
        keep = np.where(starts, 0, -256).astype(np.int32)
        self.widen(data)
        column = self.columns[data]
        entries = np.zeros(len(lanes), np.int32)
        out = np.empty(len(data), np.uint8)
        for i, active in enumerate(running.tolist()):
            place = lanes[:active] + i
            rows = ((entries[:active] & keep[place]) >> (8 - self.bits)) | column[place]
            entries = self.table[rows]
            if entries.min() < 0:
                if len(self.states) > MAX_STATES:
                    used, back = np.unique(rows >> self.bits, return_inverse=True)
                    held = [self.states[s] for s in used]
                    self.clear()
                    rows = (np.array([self.state(s) for s in held], np.int32)[back] << self.bits) | column[place]
                for row in np.unique(rows[self.table[rows] < 0]).tolist():
                    self.compile(row)
                entries = self.table[rows]
            out[place] = entries & 255
        return out.astype(np.int16) - 128

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text in a block of UTF-8 texts. A special token's string counts as one token."""
        texts = len(offsets) - 1
        extra = np.zeros(texts, np.int64)
        owner = np.arange(texts)
        found = [m.span() for m in self.special.finditer(data)] if self.special else []
        found = [(a, b) for a, b in found if offsets[np.searchsorted(offsets, a, "right")] >= b]
        if found:
            cuts = np.array(found)
            np.add.at(extra, np.searchsorted(offsets, cuts[:, 0], "right") - 1, 1)
            real = np.ones(len(data) + 1, np.int64)
            for a, b in found:
                real[a:b] = 0
            marks = np.unique(np.concatenate([offsets, cuts[:, 0]]))
            place = np.concatenate([[0], np.cumsum(real)])
            owner = np.searchsorted(offsets, marks[:-1], "right") - 1
            data, offsets = data[real[:-1] > 0], place[marks]
        if not len(data):
            return extra
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        first = np.flatnonzero((data & 0xC0) != 0x80)
        starts = np.zeros(len(data), bool)
        starts[first[word_starts(points, np.searchsorted(first, offsets))]] = True
        total = np.concatenate([[0], np.cumsum(self.changes(data, starts), dtype=np.int64)])
        np.add.at(extra, owner, total[offsets[1:]] - total[offsets[:-1]])
        return extra


@lru_cache(2)
def token_counter(path: str) -> TokenCounter:
    """One transducer for each Python worker and tokenizer; it keeps what it compiled for later tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of ``text`` under a byte-level BPE ``tokenizer`` file.

    No tokens are added, cut off or padded. NULL and empty texts have none. The
    other columns of ``docs`` stay; an existing ``n_tokens`` is replaced.
    Executors read the tokenizer from the same path.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            text = batch["text"]
            parts = [counter.count(data, offsets) for _, data, offsets in text_blocks(text, BLOCK)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(np.concatenate([[], *parts]).astype(np.int64))], [*kept, "n_tokens"])

    docs = docs.drop("n_tokens")
    kept = docs.columns
    return docs.mapInArrow(count, docs.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each of the ``documents``, and whether they exceed a context of ``limit`` tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, tokenizer).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
