"""The corpus pipeline on made-up documents, of which some are poor, copied or hold a benchmark item."""

import random

import corpus_pipeline


def test_each_stage_removes_what_it_should_and_keeps_the_rest(spark, tmp_path):
    r = random.Random(31)
    words = ["".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(r.choices(words, k=n))
    item = prose(40)
    banner = "subscribe to our letter and never miss a story again"
    texts = {i: "\n".join(prose(30) for _ in range(5)) for i in range(300)}
    poor = set(range(0, 300, 4))
    for i in poor:
        texts[i] = texts[i].upper().replace(" ", "!! ")
    bannered = set(range(1, 300, 4))
    for i in bannered:
        texts[i] += f"\n{banner}"
    texts |= {300 + k: texts[2 + 4 * k] for k in range(10)}  # exact copies
    leaks = {310, 311}
    texts |= {i: f"{prose(60)} {item} {prose(60)}" for i in leaks}
    texts |= {312: None, 313: ""}
    root = str(tmp_path)
    spark.createDataFrame([(i, t, "en", f"s{i % 40}", None if t is None else len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i not in poor), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        left[name] = {x.doc_id: x for x in docs.collect()}
    plain = {i for i in range(300) if i not in poor}
    assert not poor & set(left["quality"]) and plain | leaks <= set(left["quality"])
    assert set(left["line_dedup"]) == set(left["quality"])
    first = min(bannered)  # a shared line's first copy stays
    assert all(left["line_dedup"][i].text.strip() == (texts[i] if i == first else texts[i].replace(banner, "")).strip() for i in plain)
    copies = [{2 + 4 * k, 300 + k} for k in range(10)]
    assert all(len(pair & set(left["near_duplicates"])) == 1 for pair in copies)
    assert plain - set().union(*copies) | leaks <= set(left["near_duplicates"])
    assert set(left["near_duplicates"]) - set(left["benchmark_leaks"]) == leaks
    assert set(left["packing"]) == set(left["benchmark_leaks"])
