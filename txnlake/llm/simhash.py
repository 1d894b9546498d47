"""Near-duplicate documents by SimHash, with candidates from Golay-code keys.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles, so that texts with few changes differ in few bits. To find
all fingerprints within four bits without comparing all pairs, each is cut into
three segments. Four differing bits always leave one of two cases:

* one segment is equal and another differs in at most two bits: both
  fingerprints have the key (equal segment, Golay number of the other segment);
* no segment is equal, and at least two differ in exactly one bit. Then one of
  the two fingerprints has an odd number of ones in the first of these two. It
  also gets a key for each single-bit change of that segment, one of which is a
  key that the other fingerprint has.

Fingerprints with a common key are compared exactly. Documents of equal
fingerprint count as one, and a key's group is linked by a spanning forest, so
neither copies nor large groups are written as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm import golay
from txnlake.llm.common import checkpointed
from txnlake.llm.components import connected_components

#: (shift, bits) of the segments, none longer than a Golay code word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The keys find all pairs up to this distance.
MOST_BITS = 4
#: Shingles hashed at once, to bound memory on very long texts.
BLOCK = 1 << 18


def fingerprint(text: bytes | None, size: int = 4) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer
    than ``size`` words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(first), BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first[at: at + BLOCK], last[at: at + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, size: int = 4) -> DataFrame:
    """(doc_id, bits) of every document; bits: the fingerprint as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), size) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, bits long")


def search_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that any two of the given fingerprints within ``MOST_BITS`` share one; flat arrays of index and key."""
    segments = [(bits >> np.uint64(shift) & np.uint64((1 << n) - 1)).astype(np.int64) for shift, n in SEGMENTS]
    numbers = [golay.fuzzy_numbers(s, n) for s, (_, n) in zip(segments, SEGMENTS)]
    rows, keys = [], []

    def add(i: int, j: int, row: np.ndarray, exact: np.ndarray, number: np.ndarray) -> None:
        rows.append(row)
        keys.append(((np.int64(3 * i + j) << 22 | exact) << 12) | number)

    for i in range(3):
        for j in {0, 1, 2} - {i}:
            row, number = numbers[j]
            add(i, j, row, segments[i][row], number)
        j, length = (i + 1) % 3, SEGMENTS[i][1]
        odd = np.flatnonzero(np.bitwise_count(segments[i]) & 1)
        changed = segments[i][odd, None] ^ (np.int64(1) << np.arange(length, dtype=np.int64))
        add(i, j, np.repeat(odd, length), changed.ravel(), np.repeat(golay.decode(segments[j][odd]), length))
    return np.concatenate(rows), np.concatenate(keys)


def forest(bits: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Index pairs within ``most`` bits that connect whatever such pairs connect, at most one fewer than ``bits``."""
    rest = np.arange(len(bits))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= most
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            for other in found:
                yield at, other


def links_by_key(rows: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between documents, from rows (key, bits, doc_id) in the order of their keys."""
    names, kept = ["key", "bits", "doc_id"], None
    seen: set[tuple[int, int]] = set()

    def linked(key: np.ndarray, bits: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(key)) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(key)]])
        size = ends - starts
        pairs = starts[size == 2]
        pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= most]
        found = set(zip(ids[pairs].tolist(), ids[pairs + 1].tolist()))
        for a, b in zip(starts[size > 2].tolist(), ends[size > 2].tolist()):
            found.update((int(ids[a + i]), int(ids[a + j])) for i, j in forest(bits[a:b], most))
        new = found - seen
        if len(seen) < 1_000_000:  # most links are found by many keys; sending one twice does no harm
            seen.update(new)
        if new:
            a, b = zip(*new)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in rows:
        own = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        if kept is not None:
            own = [np.concatenate(x) for x in zip(kept, own)]
        if not len(own[0]):
            continue
        # The last key may go on in the next batch.
        cut = int(np.searchsorted(own[0], own[0][-1]))
        if cut:
            yield from linked(own[0][:cut], own[1][:cut].view(np.uint64), own[2][:cut])
        kept = [x[cut:] for x in own]
    if kept is not None and len(kept[0]):
        yield from linked(kept[0], kept[1].view(np.uint64), kept[2])


def near_duplicates(documents: DataFrame, size: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """The group of every document: those linked, directly or through others, by fingerprints within ``most_bits`` bits.

    ``documents`` has doc_id (unique whole numbers) and text; other columns are
    ignored. ``size``: words in a shingle. Returns doc_id, fingerprint (16
    hexadecimal digits) and component_id (the group's smallest doc_id) for each
    document. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. A row without doc_id links nothing; it gets the component of the documents
    with its fingerprint, or null.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the search keys find pairs of up to {MOST_BITS} differing bits")
    prints = checkpointed(fingerprints(documents, size))
    distinct = checkpointed(prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("doc_id")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, ids = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("bits", "doc_id"))
            row, key = search_keys(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(bits[row]), pa.array(ids[row])],
                                             ["key", "bits", "doc_id"])

    keys = distinct.mapInArrow(keyed, "key long, bits long, doc_id long")
    links = (keys.repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda rows: links_by_key(rows, most_bits), "a long, b long"))
    groups = connected_components(links)
    named = checkpointed(distinct.join(groups, distinct["doc_id"] == groups["node"], "left")
                         .select("bits", F.coalesce("component", "doc_id").alias("component_id")))
    return prints.join(named, "bits", "left").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                                             "component_id")


def keep_first(documents: DataFrame, size: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``documents``, with all its columns, reduced to the document of smallest doc_id in each group of near duplicates."""
    groups = near_duplicates(documents, size, most_bits)
    copies = checkpointed(groups.where("doc_id != component_id").select("doc_id"))
    return documents.join(copies, "doc_id", "left_anti")
