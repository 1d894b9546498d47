"""The text operators on small made-up rows, checked by brute force, by the tokenizers themselves or by hand."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from txnlake.llm import (decontaminate, extraction, golay, language_model, line_dedup, packing, quality, simhash, token_counts,
                         url_reputation, vector_search)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=""):
    """Documents of the given texts on alternating sources, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 7 == 6 else f"s{i % 6}", None, 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{DOCUMENTS}, removed int, component_id int, word int")


def sentences(n, seed=1, words=40):
    r = random.Random(seed)
    return [" ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 6))) for _ in range(words)) for _ in range(n)]


ODD = [None, "", " \n\t ", "one", "One two\tthree", "é ü 中文 😀", "x" * 50_000, "same text here " * 3, "same text here " * 3]


def test_golay_code_words_lie_within_three_bits_of_everything():
    some = np.random.default_rng(1).integers(0, 1 << 23, 10_000).astype(np.uint32)
    assert len(np.unique(golay.decode(np.arange(1 << 23, dtype=np.uint32)[::997]))) > 3000
    flipped = some ^ np.uint32(1 << 3) ^ np.uint32(1 << 17)
    keys = [set(zip(*map(np.ndarray.tolist, golay.fuzzy_numbers(x, 23)))) for x in (some, flipped)]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(len(some)))


def test_near_duplicates_equal_brute_force(spark):
    base = sentences(30, words=120)
    near = [t + f" tail{i}" for i, t in enumerate(base)] + [t.replace(" ", "  ", 3).upper() for t in base[:10]]
    texts = ODD + base + near
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    bits = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (bits[a] ^ bits[b]).bit_count() <= 4:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]
    assert [got[i].component_id for i in range(len(texts))] == group
    kept = simhash.keep_first(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and "removed" in kept.columns


def test_shared_lines_go_but_for_their_first_copy(spark):
    own = sentences(12)
    texts = [f"{t}\n  All rights reserved. \n\nline {i % 3}" for i, t in enumerate(own)] + ODD
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(documents(spark, texts), min_sites=4).collect()}
    assert len(got) == len(texts) and got[0].text == texts[0]
    for i in range(1, 12):
        assert got[i].text == f"{own[i]}\n\nline {i % 3}" and got[i].lines_removed == 1
    assert [got[12 + i].text for i in range(len(ODD))] == ODD


@pytest.mark.parametrize("min_sites", [3, 40])
def test_line_removal_equals_exact_counts(spark, min_sites):
    r = random.Random(31)
    lines = [f"Line {i}" for i in range(60)] + ["", "  "]
    # Line i is on about i + 1 sites, so that many lie near either threshold.
    rows = [(i, "\n".join(x for n, x in enumerate(lines) if r.random() < (n + 1) / 60), f"s{i % 57}") for i in range(57)]
    rows += [(1, "own a\nLine 59", "s1"), (1, "own b\nLine 59", "s2"), (None, "Line 59\nown c", "s3"), (None, None, None)]
    sites, first, found = {}, {}, []
    order = sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0))
    for n, (_, text, site) in enumerate(order):
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip().lower(), set()).add(site)
            first.setdefault(line.strip().lower(), n)
    for n, (doc_id, text, _) in enumerate(order):
        kept = [x for x in (text or "").split("\n") if not x.strip() or len(sites[x.strip().lower()]) < min_sites or first[x.strip().lower()] == n]
        found.append((doc_id, text and "\n".join(kept)))
    df = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, source string, version int")
    got = [(x.doc_id, x.text) for x in line_dedup.remove_shared_lines(df, min_sites=min_sites).collect()]
    # Of the texts with id 1, which one counts as first is open; its own lines are never lost.
    plain = lambda pairs: sorted(((i, t) for i, t in pairs if i != 1), key=str)
    assert plain(got) == plain(found) and all(any(f"own {x}" in (t or "") for _, t in got) for x in "abc")


def test_rows_without_ids_do_no_harm(spark):
    texts = [(None, "some text here"), (3, "some text here"), (None, "another text"), (None, None)]
    groups = simhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((str(x.doc_id), str(x.component_id)) for x in groups) == [("3", "3"), ("None", "3"), ("None", "None"), ("None", "None")]
    assert simhash.keep_first(spark.createDataFrame(texts, "doc_id long, text string")).count() == 4
    vectors = spark.createDataFrame([(None, [1.0]), (0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(x) for x in vector_search.largest_products(vectors, 10).collect()] == [(0, 1, 1, 256 * 512)]


def test_leaks_equal_exact_containment(spark):
    items = sentences(6, seed=5, words=30)
    filler = sentences(8, seed=6, words=300)
    texts = [f"{filler[0]} {items[0].upper()}! {filler[1]}", f"{filler[2]} {' '.join(items[1].split()[:28])} {filler[3]}",
             f"{filler[4]} {' '.join(items[2].split()[:15])}", filler[5], *ODD]
    rows = [(i, t, 1) for i, t in enumerate([*items, None, "", "too short here"])]
    found = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(rows, "item_id long, text string, shingle int"))
    assert {(r.doc_id, r.item_id, r.shared) for r in found.collect()} == {(0, 0, 26), (1, 1, 24)}
    assert decontaminate.remove_leaks(documents(spark, texts), spark.createDataFrame(rows[:6], "item_id long, text string, x int")).count() == len(texts) - 2


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(2)
    parts = ["the", "ing", "'s", "'LL", " ", "  ", "\n", "\t", " ", "12", "½", "é", "日本", "😀", "?!", "<|endoftext|>", "<|", "a", "\r\n", "\x1c"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(2000)]
    want = [len(e.ids) for e in whole.encode_batch(texts, add_special_tokens=False)]
    counter = token_counts.counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [counter.tokens(t) for t in texts] == want
    halves = [(counter.slice_map(t[:17]), counter.slice_map(t[17:25]), counter.slice_map(t[25:])) for t in texts]
    for (a, b, c), n in zip(halves, want):
        for joined in (counter.compose(counter.compose(a, b), c), counter.compose(a, counter.compose(b, c))):
            assert counter.whole(joined.head) + joined.count + counter.whole(joined.tail or "") == n
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, ODD)).collect()}
    assert got[0].n_tokens == got[0].n_bytes == 0 and got[5].n_bytes == len(ODD[5].encode()) and got[6].over_limit


def test_slices_of_a_long_text_are_counted_by_several_tasks(spark, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_counts, "SLICE", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" ".join(sentences(n, seed=n)) for n in (1, 30, 700)] + ["é 日本 " * 900, "x" * 3000]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    rows = spark.createDataFrame([(0, 0, len(texts[2]), texts[2])], "row long, doc_id long, n_bytes long, text string")
    assert token_counts.sliced_maps(rows, lambda: path).selectExpr("spark_partition_id()").distinct().count() > 1


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*ODD, *sentences(60), "A <|endoftext|> B. <|ENDOFTEXT|>", "I'll, it's... 1234"]
    rows = packing.pack(documents(spark, texts), window=512).collect()
    for i, text in enumerate(texts):
        ids, at = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at: at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512 and at & at - 1 == 0


def test_sketches_are_weighted_sums_and_need_no_row_for_each_token():
    r = np.random.default_rng(5)
    landmarks = packing.Landmarks(r.uniform(0, 8, 3000))
    ids = r.integers(0, 3200, 200_000).astype("<u4")  # the last 200 tokens have no weight of their own
    starts = np.array([0, 1, 2, *range(10, 2000, 10), 2000])  # short texts, then a very long one
    tracemalloc.start()
    found = landmarks.sketches(ids, starts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 * len(ids)
    for sketch, text in zip(found, np.split(ids, starts[1:])):
        whole = landmarks.directions[np.minimum(text, 2999)].astype(float).sum(axis=0)
        assert np.allclose(sketch, whole / np.linalg.norm(whole), atol=1e-6)


def test_word_ids_equal_the_tokenizer():
    r = random.Random(6)
    words = ["".join(r.choices("abcdeßàáâãäåæçèéêëìíîïðñòóôõö÷øùúûüýþÿÉ1'.,", k=r.randint(1, 9))) for _ in range(3000)]
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for word, whole in zip(words, ids.tokenizer.encode_batch(words, add_special_tokens=False)):
        assert np.frombuffer(ids[word], "<u4").tolist() == whole.ids


def test_packing_finds_neighbours_in_other_partitions(spark):
    topics = [f"{a} {b} {a} {b} {a}" for a, b in zip(*(iter(" ".join(sentences(2, seed=14)).split()),) * 2)]
    texts = topics * 8  # the copies of a text lie far apart, in different partitions
    rows = packing.pack(documents(spark, texts).repartition(8, "doc_id"), window=64).collect()
    other = packing.pack(documents(spark, texts).repartition(3), window=64).collect()
    for found in (rows, other):
        members = {}
        for r in found:
            members.setdefault(r.sequence_id, []).append(r.doc_id % len(topics))
        together = sum(len(m) - len(set(m)) for m in members.values())
        assert together > 0.6 * len(texts)


def full_search(texts, k):
    """The ``k`` other texts most like each one by BM25, written out over all texts and tokens."""
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    vocabulary = {w: i for i, w in enumerate(sorted({w for ws in words for w in ws}))}
    often = np.zeros((len(texts), len(vocabulary)))
    for row, ws in zip(often, words):
        np.add.at(row, [vocabulary[w] for w in ws], 1)
    found, length = often > 0, often.sum(axis=1, keepdims=True)
    weight = np.log1p((len(texts) - found.sum(axis=0) + 0.5) / (found.sum(axis=0) + 0.5))
    scores = found @ (weight * often * 2.2 / (often + 1.2 * (0.25 + 0.75 * length / length.mean()))).T
    np.fill_diagonal(scores, -1)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def test_shards_hold_nine_in_ten_of_the_neighbours_that_a_full_search_finds(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 500)
    r = random.Random(21)
    common, topics = sentences(1, seed=22, words=200)[0].split(), [s.split() for s in sentences(40, seed=23, words=60)]
    texts = [" ".join(r.choices(common, k=60) + r.choices(topics[r.randrange(40)], k=40)) for _ in range(2000)]
    shards = packing.dealt(documents(spark, texts), 2, "word_bpe_49k.json", None)[1].selectExpr("doc_id", "spark_partition_id() AS shard").collect()
    shard = {x.doc_id: x.shard for x in shards}
    near = full_search(texts, 5)
    assert len(set(shard.values())) > 3
    assert np.mean([shard[i] == shard[j] for i, others in enumerate(near.tolist()) for j in others]) >= 0.9


def test_packing_fills_windows_with_short_related_documents(spark):
    # Every text has the common word; more than the neighbours of one lookup are needed to fill a window.
    texts = [f"common {'left' if i % 2 else 'right'}" for i in range(1200)]
    rows = packing.pack(documents(spark, texts), window=1024).collect()
    sides = {}
    for r in rows:
        sides.setdefault(r.sequence_id, []).append(r.doc_id % 2)
    first = sides[min(sides)]
    assert len(first) > 200 and len(set(first)) == 1


def test_vector_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 40)
    r = np.random.default_rng(3)
    vectors = [(r.normal(size=8) * r.choice([0.1, 1, 5])).tolist() for _ in range(300)] + [[1.0] * 8] * 60
    rows = [*enumerate(vectors), (1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1010, []), (1020, [1.0, 2.0])]
    got = vector_search.largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10).collect()
    whole = np.floor(np.array(vectors) * 256).astype(int)
    want = []
    for q in range(0, len(vectors), 10):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(x) for x in got) == want


def test_urls_follow_the_longest_rule_then_the_host(spark):
    urls = ["https://Example.com/en/1", "http://www.example.com/en/", "http://a.net/es/x?y=/fr/", "http://a.net", None, "no url", "x://bad.org/?a"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + ["http://bad.org/1"] * 60 + ["http://good.org/1"] * 60)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(i, 7 <= i < 67) for i in range(7, 127)] + [(None, True), (3, None)], "page_id long, bad boolean")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(7)] == [
        ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.net", "/es/x", "net/es/", "block"), ("a.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.org", "/", None, "block")]
    assert got[100].verdict == "allow"


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><div class="menu"><a href=/>Home</a></div>
<{tag}><h1>Title {n}</h1><p>First &amp; <b>bold</b>&nbsp;text {n}<br>goes   on<p>Second {n} &lt;tag&gt;<script>var x = "</p>";</script>
<ul><li>Item {n}<li>Other {n}</ul><section class="comments"><p>Nice {n}!</p></section></{tag}>
<p>Follow us everywhere</p><footer>(c) {n}</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_is_what_differs_or_is_marked(spark, tag):
    pages = [(i, "http://a.org/", PAGE.format(tag=tag, n=i)) for i in range(8)] + [(8, None, None), (9, "http://b.org", "")]
    got = {r.page_id: r for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i].text == f"Title {i}\nFirst & bold text {i} goes on\nSecond {i} <tag>\nItem {i}\nOther {i}"
        assert got[i].n_chars == len(got[i].text)
    assert got[8].text == got[9].text == ""


@pytest.mark.parametrize("url", ["http://a.org/", None])
def test_pages_without_an_article_keep_their_text_beside_pages_with_one(spark, url):
    pages = [(i, url, PAGE.format(tag="div" if i % 2 else "article", n=i).replace("</h1>", "</h1><h2>Printed on paper</h2>")) for i in range(12)]
    got = {r.page_id: r for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert got[i].text == f"Title {i}\nPrinted on paper\nFirst & bold text {i} goes on\nSecond {i} <tag>\nItem {i}\nOther {i}"


@pytest.mark.parametrize("around", ['<div class="page-widget-text">{}</div>', "<form action=/ method=post>{}</form>", "<div>" * 5000 + "{}"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_text_is_kept_in_whatever_stands_around_it(spark, around, tag):
    long = "word " * 60
    pages = [(i, "http://a.org/", "<body><nav>Home</nav>" + around.format(f"<{tag}><h1>Title {i}</h1><p>{long}{i}</p><p class=ad-hoc>Ad hoc {i}</p><h2>References</h2>"
              f"<p>Book {i}</p><div class=ad>Buy this</div><section class=comments><article>Nice {i}</article></section></{tag}>")) for i in range(6)]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n{long}{i}\nAd hoc {i}\nReferences\nBook {i}" for i in range(6)}


def test_quality_is_learnt_from_labels(spark):
    good, poor = sentences(700, seed=8), [t.upper().replace(" ", "!! ") for t in sentences(300, seed=9)]
    rude = [t.replace(" ", " numbskull ", 1) for t in sentences(300, seed=10)]  # a made-up insult among ordinary words
    texts = [t for trio in zip(good, poor, rude) for t in trio] + good[300:] + ODD
    right = [i % 3 == 0 for i in range(900)] + [True] * 400
    labels = spark.createDataFrame([(i, r) for i, r in enumerate(right) if i % 4], "doc_id long, good boolean")
    got = {r.doc_id: r.accepted for r in quality.score_quality(documents(spark, texts), labels).collect()}
    held = [i for i in range(len(right)) if i % 4 == 0]
    assert len(got) == len(texts) and np.mean([got[i] == right[i] for i in held]) > 0.97
    assert all(r.accepted and r.score is None for r in quality.score_quality(documents(spark, ODD), labels.limit(0)).collect())


def test_views_learn_from_each_other(spark):
    r = random.Random(21)
    common, marks = [4 * a + b for a in "abcde" for b in "vwxyz"], [b + 4 * a for a in "fghijklmno" for b in "vw"]
    rows = []
    for i in range(1500):
        poor = i % 3 == 0
        # Poor documents come from a source of their own and have two of many marks, each rare among the labelled ones.
        words = r.choices(common, k=30) + (r.sample(marks, 2) if poor else [])
        rows.append((i, " ".join(words), "en", "dump" if poor else f"s{i % 4}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(240)], "doc_id long, good boolean")

    def apart(rounds):
        """How often a good document's text scores higher than a poor one's, among documents without a label."""
        got = {x.doc_id: x.text_score for x in quality.score_quality(docs, labels, rounds=rounds).collect()}
        good, poor = (np.array([got[i] for i in range(240, 1500) if (i % 3 > 0) == kind]) for kind in (True, False))
        return np.mean(good[:, None] > poor) + np.mean(good[:, None] == poor) / 2

    assert 1 - apart(2) < (1 - apart(0)) / 4


def test_lessons_bound_the_loss_of_all_documents():
    r = np.random.default_rng(3)
    sets = [np.sort(r.choice(12, r.integers(0, 8), False)).astype("<u4").tobytes() for _ in range(200)]
    rows, verdicts = quality.Rows.of(sets), r.integers(-1, 2, 200)
    loss = lambda w: np.sum(np.where(verdicts != 0, np.log1p(np.exp(-verdicts * rows.scores(w))), 0))
    start = r.normal(size=13)
    parts = [quality.Rows.of(sets[a:b]) for a, b in ((0, 70), (70, 200))]
    taught = sum(quality.lessons(p, p.scores(start), v, 12) for p, v in zip(parts, (verdicts[:70], verdicts[70:]))).sum(0)
    assert taught[0, -1] == np.count_nonzero(verdicts)
    for size in (1e-4, 0.1, 1, 5):
        step = size * r.normal(size=13)
        bound = loss(start) + taught[1] @ step + taught[2] @ step ** 2 / 2
        assert loss(start + step) <= bound + 1e-9
        assert size > 1e-4 or abs(loss(start + step) - bound) < 1e-4


def test_documents_like_the_target_lose_less(spark):
    a, b = sentences(40, seed=11), sentences(40, seed=12)
    texts = [" ".join(random.Random(i).sample((a if i % 2 else b), 3)) for i in range(60)] + ODD
    target = spark.createDataFrame([(i,) for i in range(1, 40, 2)] + [(None,), (10**9,)], "doc_id long")
    got = {r.doc_id: r.difference for r in language_model.loss_difference(documents(spark, texts), target).collect()}
    assert max(got[i] for i in range(41, 60, 2)) < min(got[i] for i in range(40, 60, 2)) and got[60] is None


def test_rare_words_tell_documents_apart(spark):
    r = random.Random(15)
    filler, topics = [f"f{i}" for i in range(1600)], [[f"{t}{i}" for i in range(3000)] for t in "ab"]
    texts = [" ".join(x for pair in zip(r.choices(filler, k=60), r.choices(topics[i % 2], k=60)) for x in pair) for i in range(400)]
    target = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    got = {x.doc_id: x.difference for x in language_model.loss_difference(documents(spark, texts), target).collect()}
    assert max(got[i] for i in range(300, 400, 2)) < min(got[i] for i in range(301, 400, 2))
    # A document in the target isn't favoured for words that the target has from it alone.
    assert abs(np.mean([got[i] for i in range(0, 300, 2)]) - np.mean([got[i] for i in range(300, 400, 2)])) < 0.1


def test_losses_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK", 3000)
    monkeypatch.setattr(language_model, "PART", 7000)
    r = random.Random(16)
    texts = [" ".join(r.choices([f"w{i}" for i in range(150)], weights=range(150, 0, -1), k=r.randint(1, 60))) for _ in range(300)] + ODD
    target = set(range(0, 300, 3)) | {301, 303}
    got = {x.doc_id: x for x in language_model.loss_difference(documents(spark, texts), spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    grams = [[Counter(zip(["<start>", *ws], ws)), Counter(ws), Counter(["<start>", *ws][:len(ws)])] for ws in words]
    sums = [[sum((grams[i][k] for i in chosen), Counter()) for k in range(3)] for chosen in (target, range(len(texts)))]
    vocabulary = len(sums[1][1])
    for i, ws in enumerate(words):
        sizes = [sum(sums[0][1].values()) - len(ws) * (i in target), sum(sums[1][1].values()) - len(ws)]
        for counts, size, less, by, found in ((sums[0], sizes[0], i in target, 1, got[i].target_loss), (sums[1], sizes[1], 1, sizes[0] / sizes[1], got[i].corpus_loss)):
            loss = 0
            for before, word in zip(["<start>", *ws], ws):
                pair, alone, first = ((counts[k][x] - less * grams[i][k][x]) * by for k, x in enumerate(((before, word), word, before)))
                loss -= math.log((pair + 20 * (alone + 0.5) / (size * by + 0.5 * vocabulary)) / (first + 20))
            assert found is None if not ws else abs(found - loss / len(ws)) < 0.01
        assert got[i].n_words == len(ws)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (simhash.near_duplicates(none), line_dedup.remove_shared_lines(none), decontaminate.find_leaks(none, items),
                   token_counts.count_tokens(none), packing.pack(none), quality.score_quality(none, labels),
                   language_model.loss_difference(none, labels.select("doc_id")), extraction.extract_text(pages),
                   url_reputation.judge_urls(pages, spark.createDataFrame([], "page_id long, bad boolean")),
                   vector_search.largest_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), 10)):
        assert result.count() == 0
