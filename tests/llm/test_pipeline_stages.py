"""The corpus pipeline from documents to sequences, on texts made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerlake.llm.sampling import lowest_hashes

draw = random.Random(11)
WORDS = "river stone amber wolf under the bright old moon sings to quiet hills and pale birds".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, digest string, _found string, row string"


def text(n=60):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


def test_every_stage_keeps_the_columns_and_the_clean_documents(spark, tmp_dir):
    same, near = text(), text(200)
    texts = {1: same, 2: same, 3: near, 4: near + " more", 5: None, 6: " \n", 7: "12 + 34",
             8: text() + " write to ann.lee@example.org now", **{i: text() for i in range(10, 40)}}  # an invented address
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or ""), "d", "f", "r") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == [2, 3, 8, *range(10, 40)]
    assert "ann.lee" not in left[8].text and left[8].n_chars == len(left[8].text)
    assert all(left[i].text == texts[i] for i in left if i != 8)
    assert {(r.lang, r.digest, r["_found"], r.row) for r in left.values()} == {("en", "d", "f", "r")}

    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, tmp_dir).collect()
    assert packed and all(len(r.ids) == 4 * 2048 for r in packed) and sum(r.tokens < 2048 for r in packed) <= 1


def test_samples_are_the_lowest_hashes(spark):
    rows = [(i % 5000, "a" if i % 10 else "b") for i in range(20_000)] + [(None, "c"), (None, "c")]
    table = spark.createDataFrame(rows, "id long, lang string").repartition(7)
    picked = lowest_hashes(table, 100, by="lang")
    assert {r["lang"]: r["count"] for r in picked.groupBy("lang").count().collect()} == {"a": 100, "b": 100, "c": 1}
    want = table.where("lang = 'a'").distinct().selectExpr("id", "xxhash64(id) as h").orderBy("h").limit(100)
    assert sorted(r.id for r in picked.where("lang = 'a'").collect()) == sorted(r.id for r in want.collect())
    assert lowest_hashes(table.select("id"), 50).count() == 50
    assert lowest_hashes(table.limit(0), 50).count() == 0
