"""The pipeline's stages keep documents whole, and each works on what the one before it kept."""

from __future__ import annotations

import random

import corpus_pipeline
from rivulet.sources.tables import read_table


def test_stages(spark, odd_dir, scratch):
    docs = read_table(spark, odd_dir, "documents")
    columns, kept = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(f"{scratch}/{number}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and docs.exceptAll(before).isEmpty()
            kept.append(docs.count())
    assert all(a >= b for a, b in zip(kept, kept[1:])) and 0.5 * kept[0] < kept[-1] < kept[0]
    assert docs.select("doc_id").distinct().count() == kept[-1]


def test_no_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0


def test_rows_are_judged_one_by_one(spark, odd_dir):
    """Made-up rows that share an id or have none, and one that is there three times."""
    def sound(seed: int) -> str:
        return " ".join("".join(random.Random(f"{seed}-{i}").choices("aeinrst", k=5)) for i in range(120))

    bad = "too short"
    rows = [(1, sound(1)), (1, bad), (None, sound(2)), (None, bad), (3, sound(3)), (3, sound(3)), (3, sound(3)), (4, sound(4)), (9, sound(4))]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    ruled = corpus_pipeline.quality_rules(spark, docs, odd_dir)
    assert sorted(r.text for r in ruled.collect()) == sorted(text for _, text in rows if text != bad)
    single = corpus_pipeline.near_duplicates(spark, ruled, odd_dir)
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == sorted(
        [(1, sound(1)), (0, sound(2)), (3, sound(3)), (4, sound(4))])
