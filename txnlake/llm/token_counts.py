"""Count a byte-level BPE tokenizer's tokens with a finite-state transducer.

The tokenizer cuts a text into pretokens and merges bytes within each. Its merges
have a local property: a sequence of tokens is what the tokenizer gives for their
bytes if every two neighbours are what it gives for theirs. So the tokens can
be followed from left to right. A state of the transducer holds, for each place
from which a longer token may still grow, how far it has grown, which token ends
there, and how many tokens fewer there are up to there. Each transition, on one
byte, carries the change in the number of tokens; their sum is the count.

States are compiled from the vocabulary when a text first reaches them. Every
pretoken starts in the same state, so the counts of parts of a text that end
between pretokens simply add up, and those of frequent parts are remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space.
SPACE = "\t-\r \x85\xa0  -     　"
#: How byte-level tokenizers cut a text into pretokens.
PRETOKEN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: White space and what follows it up to the next: a pretoken always starts where such a part does.
PART = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Characters of a text that are counted at a time.
SLICE = 1 << 20
#: Neighbouring slices that are joined in one step.
TOGETHER = 64
#: Entries that a Python process remembers, before it starts anew: parts of texts, and transitions.
MOST_PARTS, MOST_TRANSITIONS = 600_000, 600_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Transducer(dict):
    """Maps state << 8 | byte to (next state, change in the number of tokens); missing transitions are compiled."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        super().__init__()
        to_byte = byte_characters()
        spelled = {number: bytes(to_byte[c] for c in token) for token, number in vocabulary.items()
                   if all(c in to_byte for c in token)}
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.of_byte = {text[0]: number for number, text in spelled.items() if len(text) == 1}
        #: For each token the rank of the merge that makes it and that merge's two sides; rank -1 for single bytes.
        self.made = {number: (-1, number, number) for number in spelled}
        self.made |= {made: (rank, *pair) for pair, (rank, made) in reversed(self.merges.items())}
        #: Prefix tree of the tokens: for each node its children by byte, and the token that ends there.
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        for number, text in spelled.items():
            if self.merged(text) != [number]:
                continue
            node = 0
            for byte in text:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = number
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.states = [((0, None, 0),)]
        self.numbers = {self.states[0]: 0}

    def merged(self, text: bytes) -> list[int]:
        """Tokens of a short text by the merge rules themselves: always the earliest rule that applies, leftmost first."""
        tokens = [self.of_byte[b] for b in text]
        while len(tokens) > 1:
            rank, at = min((self.merges.get(pair, (1 << 60,))[0], i) for i, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == 1 << 60:
                break
            tokens[at: at + 2] = [self.merges[tokens[at], tokens[at + 1]][1]]
        return tokens

    def fit(self, left: int | None, right: int) -> bool:
        """Whether ``right`` can follow ``left`` (None: the pretoken's start).

        Takes back the merges that made the two tokens, latest first. They fit
        unless at some point a merge across their border would have come earlier.
        """
        earliest = len(self.merges)
        while left is not None:
            across = self.merges.get((left, right))
            if across is not None and across[0] < earliest:
                return False
            (made_left, _, ending), (made_right, beginning, _) = self.made[left], self.made[right]
            if made_left < 0 and made_right < 0:
                return True
            # Of two equal merges the left one comes first, so one across the border comes before the right token's.
            if made_left > made_right:
                earliest, left = made_left, ending
            else:
                earliest, right = made_right + 1, beginning
        return True

    def __missing__(self, key: int) -> tuple[int, int]:
        grown, last = [], None
        for node, before, count in self.states[key >> 8]:
            child = self.children[node].get(key & 255)
            if child is not None:
                token = self.token[child]
                if last is None and token is not None and self.fit(before, token):
                    last, change = token, count + 1
                if self.children[child]:
                    grown.append((child, before, count))
        state = (*((node, before, count - change) for node, before, count in grown), (0, last, 0))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self[key] = number, change
        return number, change

    def count(self, text: bytes) -> int:
        """Tokens of one pretoken."""
        if len(self) > MOST_TRANSITIONS:
            self.restart()
        state = total = 0
        for byte in text:
            state, change = self[state << 8 | byte]
            total += change
        return total


class SliceMap(NamedTuple):
    """What a slice of a text adds to the count, whatever stands around it.

    Only the tokens between its first and last cut are certain; ``head`` and
    ``tail`` are the characters before and after. A slice without a cut is all
    head, with ``tail`` None.
    """

    head: str
    count: int
    tail: str | None


class TokenCounter(dict):
    """Maps parts of texts to their number of tokens."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in rules["model"]["merges"]]
        self.transducer = Transducer(rules["model"]["vocab"], merges)
        special = [re.escape(t["content"]) for t in rules["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

    def __missing__(self, part: str) -> int:
        if part[-1] in ".," and part[-2:-1].isalpha():  # one token of its own, so the word is counted once for all its endings
            return self[part[:-1]] + 1
        total = len(self.special.findall(part))
        for piece in self.special.split(part):
            total += sum(self.transducer.count(p.encode()) for p in PRETOKEN.findall(piece))
        if len(self) > MOST_PARTS:
            self.clear()
        self[part] = total
        return total

    def whole(self, text: str) -> int:
        return sum(map(self.__getitem__, PART.findall(text)))

    def slice_map(self, text: str) -> SliceMap:
        parts = PART.findall(text)
        if len(parts) < 3:
            return SliceMap(text, 0, None)
        return SliceMap(parts[0], sum(map(self.__getitem__, parts[1:-1])), parts[-1])

    def compose(self, a: SliceMap, b: SliceMap) -> SliceMap:
        """The map of two slices in a row. It is associative, so slices may be counted apart and joined in any grouping."""
        if a.tail is None:
            return SliceMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return SliceMap(a.head, a.count, a.tail + b.head)
        return SliceMap(a.head, a.count + self.whole(a.tail + b.head) + b.count, b.tail)

    def tokens(self, text: str) -> int:
        return self.whole(text)


@cache
def counter(path: str) -> TokenCounter:
    """One counter for each Python process and tokenizer."""
    return TokenCounter(path)


def sliced_maps(texts: DataFrame, path: Callable[[], str]) -> DataFrame:
    """The map of each slice of ``texts`` (row, doc_id, n_bytes, text), dealt out so that a text's slices are counted side by side."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py()
                for number, at in enumerate(range(0, len(text), SLICE)):
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(i, 1) for c in ("row", "doc_id", "n_bytes")), pa.array([number], pa.int64()),
                         pa.array([text[at: at + SLICE]], pa.string())], ["row", "doc_id", "n_bytes", "number", "text"])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(path())
        for batch in batches:
            maps = [tokens.slice_map(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "n_bytes", "number")), pa.array([m.head for m in maps], pa.string()),
                 pa.array([m.count for m in maps], pa.int64()), pa.array([m.tail for m in maps], pa.string())],
                ["row", "doc_id", "n_bytes", "number", "head", "count", "tail"])

    key = "row long, doc_id long, n_bytes long, number long"
    return (texts.mapInArrow(cut, f"{key}, text string")
            .repartition(texts.sparkSession.sparkContext.defaultParallelism, "row", "number")
            .mapInArrow(mapped, f"{key}, head string, count long, tail string"))


def joined_maps(maps: DataFrame, path: Callable[[], str], together: int) -> DataFrame:
    """``maps`` with up to ``together`` neighbouring slices of a text as one."""
    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        whole = reduce(counter(path()).compose, map(SliceMap, *(rows[c].to_pylist() for c in ("head", "count", "tail"))))
        first = rows.slice(0, 1)
        return pa.table([*(first[c] for c in ("row", "doc_id", "n_bytes")), pa.array([first["number"][0].as_py() // together], pa.int64()),
                         pa.array([whole.head], pa.string()), pa.array([whole.count], pa.int64()), pa.array([whole.tail], pa.string())],
                        names=rows.column_names)

    return maps.groupBy("row", F.expr(f"number div {together}")).applyInArrow(joined, maps.schema)


def count_tokens(documents: DataFrame, limit: int = 512, tokenizer: str = "byte_bpe_50k.json",
                 folder: str | None = None) -> DataFrame:
    """The size of every document in bytes and tokens.

    ``documents`` has doc_id and text; other columns are ignored. ``tokenizer`` is
    a byte-level BPE file in ``folder``, by default the one that the environment
    variable TOKENIZER_DIR names where a task runs. Strings of special tokens
    within a text count as those tokens; none are added. Returns doc_id, n_bytes
    (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for each row.
    A null text counts as empty. Long texts are counted in slices, by several tasks.
    """
    def path() -> str:
        return os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(path()).tokens
        for batch in batches:
            counts = pa.array((tokens(t.as_py()) for t in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts],
                                             ["doc_id", "n_bytes", "n_tokens"])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = counter(path()).whole
        for batch in batches:
            counts = [whole(head) + count + whole(tail or "") for head, count, tail in
                      zip(*(batch.column(c).to_pylist() for c in ("head", "count", "tail")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                            text.alias("text"))
    counts = "doc_id long, n_bytes long, n_tokens long"
    maps = sliced_maps(rows.where(F.col("n_bytes") > SLICE).select(F.monotonically_increasing_id().alias("row"), "*"), path)
    # A text has at most 2 GB, thus some 2,000 slices: two steps join them all.
    long = joined_maps(joined_maps(maps, path, TOGETHER), path, TOGETHER).mapInArrow(finished, counts)
    return (rows.where(F.col("n_bytes") <= SLICE).mapInArrow(counted, counts).unionByName(long)
            .withColumn("over_limit", F.col("n_tokens") > limit))
