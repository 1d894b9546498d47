"""Hard negatives, repeated passages and the source audit, each against a brute-force version on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txnlake.llm import divergence, hard_negatives, repeats


def brute_negatives(rows, every, positives=5, negatives=3):
    whole = {i: (label, np.floor(np.array(x, float) * 256).astype(int)) for i, label, x in rows}
    want = set()
    for a, (label, x) in whole.items():
        if a % every:
            continue
        scores = sorted((-int(y @ x), i) for i, (_, y) in whole.items() if i != a and len(y) == len(x))
        for score, p in [s for s in scores if whole[s[1]][0] == label][:positives]:
            fits = [(n, i) for n, i in scores if whole[i][0] != label and 50 * -score <= 100 * -n <= 95 * -score]
            want |= {(a, p, rank, i, -score, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)}
    return want


@pytest.mark.parametrize("tile, step, part", [(50, 2, 400_000), (8192, 8, 30)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tile, step, part):
    for name, value in (("TILE", tile), ("STEP", step), ("SMALLEST", 40), ("GROUP", 7), ("PART", part)):
        monkeypatch.setattr(hard_negatives, name, value)
    r = np.random.default_rng(5)
    near = r.normal(size=(3, 8))
    vectors = [(near[i % 3] + r.normal(size=8) * 0.6).tolist() if i % 2 else r.normal(size=8).tolist() for i in range(400)]
    vectors += [near[0].tolist()] * 40 + [[0.0] * 8] * 3 + [[1.0, 2.0]] * 6
    rows = [(i * 5, int(r.integers(0, 4)), x) for i, x in enumerate(vectors)]
    odd = [(5001, 1, None), (5010, None, vectors[0]), (5020, 2, [float("nan")] * 8), (5030, 2, [None] * 8), (None, 1, vectors[0]),
           (5040, 2, []), (5050, 2, [float("inf")] + vectors[0][1:]), (0, 9, vectors[3])]  # the last repeats an id
    df = spark.createDataFrame([(*x, 1, 2) for x in rows + odd], "vec_id long, label int, embedding array<double>, part int, dims int")
    got = [tuple(x) for x in hard_negatives.hard_negatives(df, every=10).collect()]
    assert len(got) == len(set(got)) and len(got) > 500
    assert set(got) == brute_negatives(rows, 10)


def brute_repeats(rows, size):
    """(doc_id, n_words, n_removed, text that is left) of each row."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = [float("inf") if i is None else i for i, _ in rows]
    first = {}
    for i, ws in zip(order, words):
        for at in range(len(ws) - size + 1):
            run = tuple(ws[at: at + size])
            first[run] = min(first.get(run, i), i)
    found = []
    for (doc_id, _), i, ws in zip(rows, order, words):
        gone = {at + n for at in range(len(ws) - size + 1) if first[tuple(ws[at: at + size])] < i for n in range(size)}
        found.append((doc_id, len(ws), len(gone), " ".join(w for n, w in enumerate(ws) if n not in gone)))
    return found


@pytest.mark.parametrize("block", [24_000_000, 400])
def test_repeats_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "PART", 2 * block)
    r = random.Random(4)
    words = ["a", "b", "Word", "word", "é", " x", " ", "tail."]
    passages = [" ".join(r.choice(words) for _ in range(r.randint(3, 30))) for _ in range(12)]
    texts = ["\t ".join(r.choice(passages) for _ in range(r.randint(0, 6))) for _ in range(150)]
    odd = [None, "", " \n", "a", "a " * 40, "a " * 40, passages[0], "x\x0by\x0cz " * 9]
    rows = [(i * 3 % 157, text) for i, text in enumerate(texts + odd)] + [(5, passages[1]), (5, passages[1] + " more"), (None, passages[2]), (None, passages[2])]
    df = spark.createDataFrame([(*x, 1, "y") for x in rows], "doc_id long, text string, block int, words string").repartition(5)
    got = repeats.remove_repeats(df, size=5).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1:])
    assert sorted(((x.doc_id, x.n_words, x.n_removed, x.text) for x in got), key=key) == sorted(brute_repeats(rows, 5), key=key)
    for x in got:
        assert sum(s.length for s in x.removed) == x.n_removed
        assert all(a.start + a.length < b.start for a, b in zip(x.removed, x.removed[1:]))


def brute_audit(rows, top):
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for text, lang, source in rows]
    found = set()
    for lang in {d[0] for d in docs}:
        spread = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = sorted(t for t, n in spread.items() if n >= 3)
        counts = defaultdict(Counter)
        for l, source, terms in docs:
            if l == lang:
                for key in (source, None):
                    counts[key].update(t for t in terms if t in set(kept))
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in counts.items()}
        f = lambda a, b: (a - b) * (a - b) // b
        for s in p.keys() - {None}:
            parts = {"pair": [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in p.keys() - {None, s}],
                     "term": [(-f(p[s][t], p[None][t]), t.encode(), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]}
            for part, items in parts.items():
                found |= {(lang, s, part, item, -v, n) for n, (v, _, item) in enumerate(sorted(items)[: top if part == "term" else None], 1)}
    return found


@pytest.mark.parametrize("held, chunk", [(1_000_000, 1_000_000), (20, 60)])
def test_source_audit_equals_brute_force(spark, monkeypatch, held, chunk):
    monkeypatch.setattr(divergence, "HELD", held)
    monkeypatch.setattr(divergence, "CHUNK", chunk)
    r = random.Random(6)
    terms = [f"{a}{b}" for a in "abcdeéß中" for b in ["x", "Y", "z", "É", "w" * 30, "q", "qq"]]
    texts = [" ".join(r.choices(terms, weights=range(1, len(terms) + 1), k=r.randint(0, 60))) + "1common,Common" for _ in range(200)]
    rows = [(t, r.choice(["en", "de", None]), r.choice(["s1", "s2", "S2", "é", None])) for t in texts]
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("one", "fr", "s3"), ("a " * 5000, "en", "s1"), ("never seen twice", "xx", "only"), (None, "en", "blank")] * 2
    df = spark.createDataFrame([(*x, 1, 2) for x in rows], "text string, lang string, source string, term int, total int").repartition(3)
    got = [tuple(x) for x in divergence.audit_sources(df, top_terms=10).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_audit(rows, 10)


def test_large_counts_are_exact():
    counts = np.array([0, 5, 10**13])
    assert divergence.shares(counts, 10**13 + 5, 3).tolist() == [1 + 10**9 * (c + 1) // (10**13 + 8) for c in counts.tolist()]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    for result in (repeats.remove_repeats(none), divergence.audit_sources(none), hard_negatives.hard_negatives(vectors)):
        assert result.count() == 0
