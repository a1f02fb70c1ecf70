"""All stages of the corpus pipeline on a small folder of texts made up for this test."""

import random

import corpus_pipeline


def _text(rng, n=120):
    return "\n".join(" ".join(f"word{rng.randrange(5000)}" for _ in range(n // 4)) for _ in range(4))


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(7)
    clean = {i: _text(rng) for i in range(1, 9)}
    item = " ".join(f"term{rng.randrange(900)}" for _ in range(40))
    nameless = _text(rng)
    rows = [(i, t) for i, t in clean.items()]
    rows += [(1, clean[1]), (None, nameless), (None, nameless), (20, "too short"), (None, "too short"),
             (21, None), (22, _text(rng) + "\n" + item), (None, _text(rng) + "\n" + item),
             (23, clean[2].replace(clean[2].split()[5], "changed"))]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame([(i, "s", None, len(t or ""), t) for i, t in rows], schema).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    docs = corpus_pipeline.table(spark, str(tmp_path), "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "test")
        kept[name] = sorted((r.doc_id or 0) for r in docs.collect())
    assert kept["quality rules"] == sorted([0, 0, 0, 1, *range(1, 9), 22, 23])
    assert kept["near-duplicates"] == [0, 0, *range(1, 9), 22]
    assert kept["decontamination"] == [0, *range(1, 9)]
    assert kept["packing"] == [0, *range(1, 9)]
