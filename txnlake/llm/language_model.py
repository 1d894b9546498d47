"""Score documents by how much better a model of wanted text predicts them than a model of all text.

Two bigram models are counted over whole texts: one over the target documents, one
over the corpus. They are matched: both use one vocabulary and smoothing, and the
corpus counts are scaled to the target's size, so that only the kind of text
differs. The difference of their losses, a token, tells how much a document is
like the target; what makes every text hard or easy to predict cancels out.

Every word counts for itself, so the models grow with the corpus. Documents are dealt
into blocks. A block sends each of its n-grams once, sorted, to the part of the models
that holds it, and gets back what other blocks add to its counts. A document's own
counts are taken off before it is scored, else both models would know its rare words
from the document itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed, packed, small_side, unpacked

#: How many observations the prior of a word weighs beside those after a certain word.
PRIOR = 20.0
#: Bytes of text in a block of documents, and for each part of the models, about.
BLOCK, PART = 4_000_000, 8_000_000
#: What an n-gram's last two bits say: a pair of words, a word, or a word that another follows.
PAIR, WORD, BEFORE = range(3)
#: Stands for the word before a text's first one.
START = 0x9E3779B97F4A7C15


class Codes(dict):
    """Numbers the words of a block in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """The n-grams of some documents (text, target): all pairs, then each word, then each word as the one before, a text's start last."""

    def __init__(self, rows: pa.Table):
        codes = Codes()
        texts = [np.fromiter(map(codes.__getitem__, words), np.int64, len(words)) for words in (text.as_py().split() for text in rows["text"])]
        self.targets, self.sizes = rows["target"].to_numpy(), np.array([len(x) for x in texts], np.int64)
        self.words = np.concatenate(texts)
        hashes = np.array([*map(xxhash.xxh64_intdigest, codes), START], np.uint64)
        self.start = len(hashes) - 1
        self.before = np.roll(self.words, 1)
        self.before[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = self.start
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        pairs, self.pairs = np.unique(self.before * len(hashes) + self.words, return_inverse=True)
        first, second = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
        mixed = (first * np.uint64(0xD6E8FEB86659FD93) + second) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
        self.n_pairs = len(pairs)
        kinds = np.repeat(np.array([PAIR, WORD, BEFORE], np.uint64), [len(pairs), self.start, self.start + 1])
        self.keys = np.concatenate([mixed, hashes[:-1], hashes]) & ~np.uint64(3) | kinds

    def dealt(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams in the order of their keys, the parts of the models that hold some of them, and where each begins."""
        order = np.argsort(self.keys)
        part = (self.keys[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # grows with the key
        found, starts = np.unique(part, return_index=True)
        return order, found.astype(np.int64), starts

    def counts(self, only: np.ndarray | None = None) -> np.ndarray:
        """How often each n-gram occurs, in all documents or those that ``only`` tells of."""
        at = slice(None) if only is None else only[self.owner]
        return np.concatenate([np.bincount(x[at], minlength=n) for x, n in (
            (self.pairs, self.n_pairs), (self.words, self.start), (self.before, self.start + 1))])

    def own(self, numbers: np.ndarray) -> np.ndarray:
        """For each word of the block, how often its document has the n-gram of that number."""
        _, at, n = np.unique(self.owner * (int(numbers.max(initial=0)) + 1) + numbers, return_inverse=True, return_counts=True)
        return n[at]

    def losses(self, target: np.ndarray, corpus: np.ndarray, in_target: int, in_all: int, vocabulary: int) -> Iterator[np.ndarray]:
        """Each document's mean loss, in nats, by the target's model and by the corpus's, without its own counts."""
        wanted = self.targets[self.owner]
        places = (self.pairs, self.n_pairs + self.words, self.n_pairs + self.start + self.before)
        own = [self.own(x) for x in (self.pairs, self.words, self.before)]
        target_size = in_target - self.sizes * self.targets
        scale = np.maximum(1, target_size) / np.maximum(1, in_all - self.sizes)
        for counts, size, less, by in ((target, target_size, wanted, np.ones(len(scale))), (corpus, in_all - self.sizes, 1, scale)):
            pair, word, before = ((counts[at] - n * less) * by[self.owner] for at, n in zip(places, own))
            prior = (word + 0.5) / (size * by + 0.5 * vocabulary)[self.owner]
            loss = -np.log((pair + PRIOR * prior) / (before + PRIOR))
            yield np.bincount(self.owner, loss, len(self.sizes)) / np.maximum(1, self.sizes)


def added_elsewhere(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, part, target, n): what other blocks add to the counts of a block's n-grams in a part of the models, if anything."""
    def asked(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        order, held_by, starts = block.dealt(parts)
        columns = [block.keys[order], block.counts(block.targets)[order], block.counts()[order]]
        pieces = [[packed(np.diff(x, prepend=np.uint64(0)) if i == 0 else x) for x in np.split(column, starts[1:])] if len(order) else []
                  for i, column in enumerate(columns)]
        return pa.table([pa.array([rows["block"][0].as_py()] * len(held_by), pa.int64()), pa.array(held_by),
                         *(pa.array(x, pa.binary()) for x in pieces)], ["block", "part", "keys", "target", "n"])

    def answered(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x, np.uint64)) for x in rows["keys"].to_pylist()]
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(x) for x in keys])[:-1]
        found = []
        for name in ("target", "n"):
            own = np.concatenate([unpacked(x, np.int64) for x in rows[name].to_pylist()])
            more = np.bincount(at, own, len(known)).astype(np.int64)[at] - own
            found.append([packed(x) if x.any() else None for x in np.split(more, ends)])
        answers = pa.table([rows["block"], rows["part"], *(pa.array(x, pa.binary()) for x in found)], ["block", "part", "target", "n"])
        return answers.filter(answers["n"].is_valid())

    return (blocks.groupBy("block").applyInArrow(asked, "block long, part long, keys binary, target binary, n binary")
            .groupBy("part").applyInArrow(answered, "block long, part long, target binary, n binary"))


def loss_difference(documents: DataFrame, target: DataFrame) -> DataFrame:
    """How well every document fits the target.

    ``documents`` has doc_id and text, ``target`` the doc_id of the documents that
    show what is wanted; other columns, unknown and repeated ids are ignored.
    Returns doc_id, n_words, target_loss and corpus_loss (means over its words)
    and difference, the first less the second: below zero for documents more
    like the target than like the corpus. Documents without words, null ones
    included, have null losses; without target documents the target's model is
    its prior.
    """
    wanted = small_side(checkpointed(target.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("target", F.lit(True))))
    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
             .join(wanted, "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False))))
    words = texts.select("target", F.explode(F.split("text", r"[ \t-\r]+")).alias("word")).where("word != ''")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    total = words.agg(F.count("*").alias("n"), F.count_if("target").alias("target"), F.approx_count_distinct("word", 0.01).alias("vocabulary")).first()
    parts = size // PART + 1
    blocks = texts.select("doc_id", F.col("text").cast("binary").alias("text"), "target",
                          F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(size // BLOCK + 1)).alias("block"))

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows)
        order, held_by, starts = block.dealt(parts)
        places = dict(zip(held_by.tolist(), np.split(order, starts[1:])))
        counts = [block.counts(block.targets), block.counts()]
        for answer in answers.to_pylist():
            for line, more in zip(counts, (answer["target"], answer["n"])):
                if more is not None:
                    line[places[answer["part"]]] += unpacked(more, np.int64)
        empty = block.sizes == 0
        losses = [pa.array(x, pa.float64(), mask=empty) for x in block.losses(*counts, total["target"], total["n"], total["vocabulary"])]
        return pa.table([rows["doc_id"], pa.array(block.sizes), *losses], ["doc_id", "n_words", "target_loss", "corpus_loss"])

    return (blocks.groupBy("block").cogroup(added_elsewhere(blocks, parts).groupBy("block"))
            .applyInArrow(scored, "doc_id long, n_words long, target_loss double, corpus_loss double")
            .withColumn("difference", F.col("target_loss") - F.col("corpus_loss")))
