"""Fingerprints against shingle sets worked out in plain Python, on texts made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlake.llm import fingerprints as fp

SIZE = fp.SIZE
draw = random.Random(4)
LONG = " ".join(str(draw.randrange(10**6)) for _ in range(60_000))


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_short_texts_are_compared_exactly(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [
        None, "", " \n\t ", "one", "One ", "one two three", " ".join(base), " ".join(base[:40] + ["x"] * 20),
        " ".join(base[20:]), "  ".join(base).upper(), "é ê " * 30, " ".join(base[::-1]),
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    rows = rows.withColumn("print", fp.fingerprint(F.col("text")))
    other = rows.select(F.col("i").alias("j"), F.col("print").alias("other"))
    got = rows.join(other, F.col("i") <= F.col("j")).select(
        "i", "j", fp.resemblance(F.col("print"), F.col("other")).alias("alike"),
        fp.containment(F.col("print"), F.col("other")).alias("within"), fp.distinct_shingles(F.col("print")).alias("n"),
    )
    for row in got.collect():
        a, b = shingle_set(texts[row.i]), shingle_set(texts[row.j])
        assert row.n == len(a)
        assert row.alike == (len(a & b) / len(a | b) if a | b else 1.0), (texts[row.i], texts[row.j])
        assert row.within == (len(a & b) / len(a) if a else 1.0)


def test_long_texts_are_estimated_closely(spark):
    words = LONG.split()
    other = " ".join(words[:30_000] + words[40_000:] + words[:100][::-1])
    row = spark.createDataFrame([(LONG, other)], "a string, b string").select(
        *[fp.fingerprint(F.col(c)).alias(c) for c in "ab"]
    )
    row = row.select("a", fp.resemblance(F.col("a"), F.col("b")).alias("alike"),
                     fp.containment(F.col("b"), F.col("a")).alias("within"), fp.distinct_shingles(F.col("a")).alias("n"))
    row = row.first()
    a, b = shingle_set(LONG), shingle_set(other)
    assert len(row.a) == SIZE and row.a == sorted(row.a)
    assert abs(row.alike - len(a & b) / len(a | b)) < 0.15
    assert abs(row.within - len(a & b) / len(b)) < 0.1
    assert abs(row.n / len(a) - 1) < 0.35


def test_merging_parts_gives_the_whole(spark):
    words = LONG.split()[:4000]
    parts = [(g, " ".join(words[i : i + 300])) for g in ("a", None) for i in range(0, 3800, 100)]
    parts += [("a", parts[0][1])] * 50 + [("empty", ""), ("empty", None)]  # repeated rows change nothing
    rows = spark.createDataFrame(parts, "g string, text string").repartition(5)
    rows = rows.withColumn("fingerprint", fp.fingerprint(F.col("text")))
    merged = {r.g: r.fingerprint for r in fp.merge_groups(rows, ["g"]).collect()}
    every = sorted({h for r in rows.filter("g = 'a'").collect() for h in r.fingerprint})
    assert merged["a"] == merged[None] == every[:SIZE] and merged["empty"] == []
    whole = spark.createDataFrame([(" ".join(words[:4000]),)], "text string")
    # The overlapping parts hold all shingles of the text that they were cut from.
    assert merged["a"] == whole.select(fp.fingerprint(F.col("text"))).first()[0]
    assert fp.merge_groups(rows.limit(0), ["g"]).count() == 0


def test_fingerprints_stay_in_the_jvm(spark):
    text = spark.range(1).select(F.lit("a b c").alias("text"))
    plan = text.select(fp.as_text(fp.fingerprint(F.col("text"))))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
