"""Pack documents into training sequences, related documents together.

Documents are dealt by content into the shards of a BM25 index over token ids, and
each shard is packed by one task: the document that starts a sequence looks up the
unused ones most like it, and these fill the rest of the sequence, best first. Where
none of the best fits whole, the first of them is cut and starts the next sequence,
so sequences are full.

To deal by content, every document gets a sketch, the weighted sum of its tokens'
random directions, and is named by its nearest few of some landmarks, in order.
Sorted by that name, documents of a kind lie together however many there are, and
cuts between shards may fall anywhere, even within a large group of copies. Only the
landmarks come from a sample.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed

#: Documents, and tokens, in a shard of the index, about; one task's memory holds it.
SHARD, SHARD_TOKENS = 8192, 1 << 23
#: BM25's usual settings: how soon repeats of a term stop counting, and how much long documents are held back.
K1, B = 1.2, 0.75
#: The most frequent terms of a shard, whose scores are kept for every document; it changes the speed, not the scores.
DENSE = 1024
#: How many of the best neighbours may fill a gap whole before one is cut, and how many are sorted at first.
FITTING, SORTED = 32, 256
#: Documents from which the landmarks are learnt, about; landmarks, how many of them name a document, and numbers in a sketch.
SAMPLE, LANDMARKS, NEAREST, SKETCH = 8192, 256, 3, 128
#: Documents that are sketched at a time.
TOGETHER = 64
#: Words whose ids a Python process remembers; the frequent ones come early, later ones are looked up again.
MOST_WORDS = 700_000
#: Bytes of text that are tokenized at a time.
BLOCK = 1 << 22
#: A word of lower-case Latin letters and the ASCII marks after them, but for the apostrophe, which may go with letters.
LETTERS_AND_MARKS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Maps a word (no ASCII white space) to its token ids, packed as unsigned 32-bit integers.

    For byte-level tokenizers that drop white space, lower-case, and part letters
    from other characters, so that a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: The model's spelling of letters beyond ASCII: a character for each byte.
        self.spelling = {ord(c): spelled(c)[0][0] for c in map(chr, range(0xDF, 0x100))}

    def __missing__(self, word: str) -> bytes:
        parts = LETTERS_AND_MARKS.fullmatch(word)
        if parts and parts[2]:
            found = self[parts[1]] + self[parts[2]]
        elif parts:
            # Nothing to normalise or part: the model alone gives the same ids in a fraction of the time.
            found = array("I", [token.id for token in self.model.tokenize(word.translate(self.spelling))]).tobytes()
        else:
            found = array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()
        self[word] = found
        return found

    def texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end_id``, and where each text ends."""
        # The strings of special tokens count only as they are written.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(lowered)  # an empty text has one empty word
        words = split.flatten().dictionary_encode()
        known = [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        while len(self) > MOST_WORDS:
            self.popitem()
        sizes = np.array([len(ids) // 4 for ids in known])
        flat = np.frombuffer(b"".join(known) + bytes(4), "<u4")
        codes = words.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        starts = (np.cumsum(sizes) - sizes)[codes]
        ids = flat[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]
        text_ends = ends[np.cumsum(pc.list_value_length(split).to_numpy()) - 1]
        return np.insert(ids, text_ends, end_id), text_ends + np.arange(1, len(texts) + 1)


@cache
def word_ids(path: str) -> WordIds:
    """One for each Python process and tokenizer."""
    return WordIds(path)


class Landmarks:
    """Names documents by the landmarks that their sketches lie nearest to."""

    def __init__(self, weights: np.ndarray):
        signs = np.random.default_rng(1).integers(0, 2, (len(weights), SKETCH), np.int8)
        # In steps of 2**-20 sums are exact in any order, so copies have equal sketches.
        self.directions = (2 * signs - 1) * (np.round(weights * 2.0**20) / 2**20).astype(np.float32)[:, None]
        self.center = np.zeros(SKETCH, np.float32)
        self.places = np.zeros((1, SKETCH), np.float32)

    def sketches(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A direction for each document, given all documents' tokens in a row and where each starts."""
        ids = np.minimum(ids, len(self.directions) - 1)  # tokens that the sample lacks count as one
        bounds = np.append(starts, len(ids))
        found = np.zeros((len(starts), SKETCH), np.float32)
        for first in range(0, len(starts), TOGETHER):
            own = bounds[first: first + TOGETHER + 1]
            part = ids[own[0]: own[-1]]
            occurs = np.zeros(len(self.directions), bool)
            occurs[part] = True
            terms = np.flatnonzero(occurs)
            rows = np.repeat(np.arange(len(own) - 1), np.diff(own))
            cells = rows * len(terms) + (np.cumsum(occurs) - 1)[part]
            often = np.bincount(cells, minlength=(len(own) - 1) * len(terms)).reshape(-1, len(terms))
            found[first: first + TOGETHER] = often.astype(float) @ self.directions[terms].astype(float)
        found /= np.maximum(np.linalg.norm(found, axis=1), 1e-9)[:, None]
        return found - self.center

    def learn(self, sketches: np.ndarray) -> None:
        """Place the landmarks by k-means, and number them so that those of a kind follow each other."""
        if not len(sketches):
            return
        self.center = sketches.mean(axis=0)
        sketches = sketches - self.center
        places = sketches[np.random.default_rng(2).permutation(len(sketches))[:LANDMARKS]]
        for _ in range(12):
            nearest = np.argmax(sketches @ places.T - (places * places).sum(axis=1) / 2, axis=1)
            often = np.bincount(nearest, minlength=len(places))
            sums = np.zeros_like(places)
            np.add.at(sums, nearest, sketches)
            places = np.where(often[:, None] > 0, sums / np.maximum(often, 1)[:, None], places)
        groups, centers = [[i] for i in range(len(places))], places
        while len(groups) > 1:  # join the nearest two
            apart = ((centers[:, None] - centers) ** 2).sum(axis=2)
            np.fill_diagonal(apart, np.inf)
            i, j = np.unravel_index(np.argmin(apart), apart.shape)
            groups[i] += groups[j]
            del groups[j]
            centers = np.delete(centers, j, axis=0)
            centers[i - (j < i)] = places[groups[i - (j < i)]].mean(axis=0)
        order = groups[0]
        self.places = places[order].astype(np.float32)

    def names(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        nearness = self.sketches(ids, starts) @ self.places.T - (self.places * self.places).sum(axis=1) / 2
        name = np.zeros(len(starts), np.int64)
        for _ in range(NEAREST):
            best = np.argmax(nearness, axis=1)
            nearness[np.arange(len(best)), best] = -np.inf
            name = name * LANDMARKS + best
        return name


def tokenized(documents: DataFrame, end_id: int, tokenizer: str, folder: str | None, landmarks: Broadcast | None = None) -> DataFrame:
    """(doc_id, name, tokens, ids) of each document; name: by the landmarks, else 0; ids: packed as unsigned 32-bit integers, or 16-bit if all fit."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        kind = np.dtype("<u2" if words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            first = 0
            while first < batch.num_rows:
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + BLOCK, "right")))
                ids, ends = words.texts(texts.slice(first, last - first), end_id)
                starts = np.concatenate([[0], ends])
                packed_ids = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer((starts * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind))])
                names = landmarks.value.names(ids, starts[:-1]) if landmarks else np.zeros(len(ends), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(names), pa.array(np.diff(starts)), packed_ids],
                    ["doc_id", "name", "tokens", "ids"])
                first = last

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, name long, tokens long, ids binary")


def unpacked(ids: bytes, tokens: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * tokens else "<u4")


def document_counts(stored: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs. As long as the vocabulary, however many documents there are."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids, tokens in zip(batch.column("ids").to_pylist(), batch.column("tokens").to_pylist()):
                x = unpacked(ids, tokens)
                if (most := int(x.max())) >= len(counts):
                    counts = np.pad(counts, (0, most + 1 - len(counts)))
                counts[x] += 1  # once for each distinct id
        terms = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts[terms])], ["term", "documents"])

    found = (stored.select("ids", "tokens").mapInArrow(counted, "term long, documents long")
             .groupBy("term").agg(F.sum("documents").alias("documents")).toPandas())
    counts = np.zeros(int(found["term"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["term"]] = found["documents"]
    return counts


def term_weights(counts: np.ndarray, documents: int) -> np.ndarray:
    """BM25's weight of each term by the number of documents that have it."""
    return np.where(counts > 0, np.log1p((documents - counts + 0.5) / (counts + 0.5)), 0).astype(np.float32)


def learn_landmarks(documents: DataFrame, n: int, end_id: int, tokenizer: str, folder: str | None) -> Landmarks:
    """Landmarks learnt from a random sample of about ``SAMPLE`` of the ``n`` documents."""
    rows = documents if n <= SAMPLE else documents.sample(SAMPLE / n, seed=1)
    sample = checkpointed(tokenized(rows, end_id, tokenizer, folder))
    landmarks = Landmarks(term_weights(document_counts(sample), min(n, SAMPLE)))
    sent = documents.sparkSession.sparkContext.broadcast(landmarks)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unpacked(ids, tokens) for ids, tokens in zip(batch.column("ids").to_pylist(), batch.column("tokens").to_pylist())]
            if texts:
                starts = np.cumsum([0, *map(len, texts)])[:-1]
                found = sent.value.sketches(np.concatenate(texts), starts)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary())], ["sketch"])

    sketches = sample.select("ids", "tokens").mapInArrow(sketched, "sketch binary").toArrow()["sketch"].to_pylist()
    landmarks.learn(np.frombuffer(b"".join(sorted(sketches)), np.float32).reshape(-1, SKETCH))
    sent.destroy()
    return landmarks


class Index:
    """BM25 over the documents of one shard, given by their token ids."""

    def __init__(self, texts: list[np.ndarray], weights: np.ndarray, mean_tokens: float):
        found = [np.unique(x, return_counts=True) for x in texts]
        self.terms = [terms for terms, _ in found]
        sizes = [len(terms) for terms in self.terms]
        terms = np.concatenate(self.terms).astype(np.int64)
        often = np.concatenate([n for _, n in found]).astype(np.float32)
        length = np.repeat(np.array([len(x) for x in texts], np.float32), sizes)
        scores = (weights[terms] * often * (K1 + 1) / (often + K1 * (1 - B + B * length / mean_tokens))).astype(np.float32)
        owners = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        counts = np.bincount(terms, minlength=len(weights))
        self.row = np.full(len(weights), -1)
        frequent = np.argsort(-counts, kind="stable")[:DENSE]
        self.row[frequent] = np.arange(len(frequent))
        dense = self.row[terms] >= 0
        self.dense = np.zeros((len(frequent), len(texts)), np.float32)
        self.dense[self.row[terms[dense]], owners[dense]] = scores[dense]
        order = np.argsort(terms[~dense], kind="stable")
        self.owners, self.scores = owners[~dense][order], scores[~dense][order]
        self.starts = np.searchsorted(terms[~dense][order], np.arange(len(weights) + 1))

    def likeness(self, document: int) -> np.ndarray:
        """The score of every document for the terms of this one."""
        terms = self.terms[document]
        rows = self.row[terms]
        found = np.zeros(self.dense.shape[1], np.float32)
        for row in rows[rows >= 0]:  # added one by one, they needn't be copied first
            found += self.dense[row]
        terms = terms[rows < 0].astype(np.int64)
        first = self.starts[terms]
        sizes = self.starts[terms + 1] - first
        ends = np.cumsum(sizes)
        if len(ends) and ends[-1]:
            at = np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)
            found += np.bincount(self.owners[at], self.scores[at], len(found)).astype(np.float32)
        return found


def ranked(scores: np.ndarray, n: int) -> np.ndarray:
    """Documents with a score, best first: at least the ``n`` best, or all if they are fewer."""
    least = np.partition(scores, -n)[-n] if n < len(scores) else 0
    found = np.flatnonzero((scores >= least) & (scores > 0))
    return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(index: Index, tokens: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length), each token in exactly one.

    All are full but for the last ones, which have powers of two of tokens.
    """
    unused = np.ones(len(tokens), bool)
    sequence: list[tuple[int, int, int]] = []
    space, document, start = window, -1, 0
    while True:
        if document < 0:  # no neighbour is left: the next document of the shard follows
            if not unused.any():
                break
            document, start = int(np.argmax(unused)), 0
            unused[document] = False
        seed, scores, near, wanted = document, None, np.zeros(0, int), SORTED
        while document >= 0:
            length = min(space, int(tokens[document]) - start)
            if length:
                sequence.append((document, start, length))
                space, start = space - length, start + length
            if not space:
                yield sequence
                sequence, space = [], window
                if start == tokens[document]:
                    document = -1
                break  # the rest of a cut document starts the next sequence, with neighbours of its own
            if scores is None:
                scores = index.likeness(seed)
            if len(near) < FITTING and wanted:
                near = ranked(scores * unused, wanted)
                wanted = 8 * wanted if len(near) >= wanted else 0  # fewer than wanted: no others are left
            if not len(near):
                document = -1
                break
            fits = tokens[near[:FITTING]] <= space
            at = int(np.argmax(fits))  # 0 if none fits
            document, start = int(near[at]), 0
            near = np.delete(near, at)
            unused[document] = False
    left = window - space
    while left:
        size = 1 << left.bit_length() - 1
        left -= size
        part = []
        while size:
            document, start, length = sequence.pop(0)
            taken = min(size, length)
            part.append((document, start, taken))
            size -= taken
            if taken < length:
                sequence.insert(0, (document, start + taken, length - taken))
        yield part


def dealt(documents: DataFrame, end_id: int, tokenizer: str, folder: str | None) -> tuple[DataFrame, DataFrame]:
    """All documents as ``tokenized`` gives them, and the same with each partition a shard of documents of a kind."""
    n = documents.count()
    landmarks = documents.sparkSession.sparkContext.broadcast(learn_landmarks(documents, n, end_id, tokenizer, folder))
    stored = checkpointed(tokenized(documents, end_id, tokenizer, folder, landmarks))
    tokens = stored.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    shards = max(n // SHARD, tokens // SHARD_TOKENS) + 1
    # Copies have one name; their ids spread them over shards where they are too many for one.
    return stored, stored.repartitionByRange(shards, "name", "tokens", F.xxhash64("doc_id")).sortWithinPartitions("name", "tokens", "doc_id")


def pack(documents: DataFrame, window: int = 4096, end_id: int = 2, tokenizer: str = "word_bpe_49k.json",
         folder: str | None = None) -> DataFrame:
    """Where each piece of each document goes in sequences of at most ``window`` tokens (a power of two).

    ``documents`` has doc_id and text; other columns are ignored. A document's
    tokens are its text's ids and ``end_id``; a null or empty text has only the
    latter. Rows with equal or null ids are documents of their own. ``tokenizer`` is a
    file in ``folder``, by default the one that the environment variable TOKENIZER_DIR
    names where a task runs; it must be byte-level, drop white space, lower-case, and
    part letters from other characters. Returns for each piece its doc_id, start (tokens of the
    document before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), the document's doc_tokens, sequence_id, and offset in the
    sequence. Sequences are full or have a power of two of tokens.
    """
    stored, shards = dealt(documents, end_id, tokenizer, folder)
    total = stored.agg(F.count("*").alias("n"), F.coalesce(F.avg("tokens"), F.lit(1.0)).alias("mean")).first()
    weights = term_weights(document_counts(stored), total["n"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # the process may have tokenized before; a shard needs the memory
        ids: list[int | None] = []
        texts: list[np.ndarray] = []
        for batch in batches:
            for doc_id, tokens, packed_ids in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "tokens", "ids"))):
                ids.append(doc_id)
                texts.append(unpacked(packed_ids, tokens))
        if not ids:
            return
        rows, number = [], TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(pack_shard(Index(texts, weights, total["mean"]), np.array([len(x) for x in texts]), window), number):
            offset = 0
            for document, start, length in sequence:
                crc = zlib.crc32(texts[document][start: start + length].astype("<u4").tobytes())
                rows.append((ids[document], start, length, crc, len(texts[document]), number, offset))
                offset += length
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                         ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return shards.select("doc_id", "tokens", "ids").mapInArrow(packed, PIECES)
