"""Remove passages that an earlier document already has, word for word.

Every run of a fixed number of words gets a Rabin-Karp hash, rolled over the text.
Documents are dealt into blocks; a block sends each distinct hash once, with the
smallest doc_id that it has there, so that a passage in a million documents costs
its receiver one entry a block. The receivers find each hash's smallest doc_id in
the corpus and tell the blocks where it lies elsewhere. A document then loses the
runs that a smaller doc_id has; runs that overlap or touch merge into one span.

Hashes have 64 bits: among ten trillion words, about one run in two million is
taken for another. Copies of whole documents need no step of their own.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import packed, unpacked

#: The hash of words w0, w1, ... is w0 + w1 * BASE + w2 * BASE**2 ..., modulo 2**64. An odd base has an inverse there.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text in a block, about, and for each part of the hashes.
BLOCK, PART = 6_000_000, 12_000_000
LAST = np.iinfo(np.int64).max

FOUND = "block long, hashes binary, first binary"
CUT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"


class WordHashes(dict):
    """The hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, given by their hashes; each is the one before, rolled on by a word."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    powers = np.full(len(words), BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers))])
    back = np.full(len(words) - size + 1, INVERSE, np.uint64)
    back[0] = 1
    return (sums[size:] - sums[:-size]) * np.cumprod(back)


def least(hashes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the smallest doc_id of each."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, np.int64)
    return hashes[starts], np.minimum.reduceat(doc_ids[order], starts) if len(starts) else np.empty(0, np.int64)


class Block:
    """The texts of a block and the runs in them: start (a word's number in the block), hash and doc_id of each."""

    def __init__(self, rows: pa.Table, size: int):
        self.ids = rows["doc_id"]
        known = WordHashes()
        self.texts = [(text.as_py() or b"").split() for text in rows["text"]]
        self.sizes = np.array([len(words) for words in self.texts], np.int64)
        hashes = np.concatenate([np.fromiter(map(known.__getitem__, words), np.uint64, len(words)) for words in self.texts])
        ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        self.starts = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
        self.hashes = run_hashes(hashes, size)[self.starts]
        self.owners = np.repeat(self.ids.fill_null(LAST).to_numpy(), self.sizes)[self.starts]


def earliest(blocks: DataFrame, parts: int, size: int) -> DataFrame:
    """For each block the hashes of runs that a document of another block has whose doc_id is smaller than all here, and that doc_id."""
    def sent(rows: pa.Table) -> pa.Table:
        block = Block(rows, size)
        hashes, first = least(block.hashes, block.owners)
        part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # grows with the hash
        edges = np.flatnonzero(np.diff(part)) + 1
        number = rows["block"][0].as_py()
        found = [(int(p[0]), number, packed(np.diff(h, prepend=np.uint64(0))), packed(d))
                 for p, h, d in zip(*(np.split(x, edges) for x in (part, hashes, first))) if len(p)]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 4, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        ["part", "block", "hashes", "first"])

    def merged(rows: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpacked(h, np.uint64)) for h in rows["hashes"].to_pylist()]
        first = [unpacked(d, np.int64) for d in rows["first"].to_pylist()]
        known, smallest = least(np.concatenate(hashes), np.concatenate(first))
        found = []
        for number, own, ids in zip(rows["block"].to_pylist(), hashes, first):
            overall = smallest[np.searchsorted(known, own)]
            earlier = overall < ids
            if earlier.any():
                found.append((number, own[earlier].tobytes(), overall[earlier].tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))],
                        ["block", "hashes", "first"])

    return (blocks.groupBy("block").applyInArrow(sent, "part long, block long, hashes binary, first binary")
            .groupBy("part").applyInArrow(merged, FOUND))


def remove_repeats(documents: DataFrame, size: int = 13) -> DataFrame:
    """Every document without the words that lie in a run of ``size`` words which a document of smaller doc_id has too.

    ``documents`` has doc_id and text; other columns are ignored. Words are parted
    by ASCII white space and compared as they are written. Runs are judged on the
    texts as given, not on what is left of them, and a run that only repeats within
    its document stays. Returns one row for each row: doc_id, text (the words that
    are left, joined by one space), n_words, n_removed and removed, the spans of
    removed words in order, as long as they can be. A null or empty text has no
    words. Rows with the same doc_id count as one document, so none loses what
    another has; a null doc_id counts as larger than all others.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(total // BLOCK + 1)))

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table([[]] * 5, schema=schema)
        block = Block(rows, size)
        known, first = least(np.concatenate([block.hashes, *(np.frombuffer(h, np.uint64) for h in answers["hashes"].to_pylist())]),
                             np.concatenate([block.owners, *(np.frombuffer(d, np.int64) for d in answers["first"].to_pylist())]))
        repeated = block.starts[first[np.searchsorted(known, block.hashes)] < block.owners]
        change = np.zeros(int(block.sizes.sum()) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + size, -1)
        gone = np.cumsum(change[:-1]) > 0
        texts, removed = [], []
        for words, lost in zip(block.texts, np.split(gone, np.cumsum(block.sizes)[:-1])):
            edges = np.flatnonzero(np.diff(lost, prepend=False, append=False)).reshape(-1, 2).tolist()
            removed.append([{"start": a, "length": b - a} for a, b in edges])
            texts.append(b" ".join(compress(words, (~lost).tolist()) if edges else words))
        lost = [sum(span["length"] for span in spans) for spans in removed]
        return pa.table([block.ids, pa.array(texts, pa.binary()).cast(pa.string()), block.sizes, lost, removed], schema=schema)

    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(span))])
    return (blocks.groupBy("block").cogroup(earliest(blocks, total // PART + 1, size).groupBy("block"))
            .applyInArrow(cut, CUT))
