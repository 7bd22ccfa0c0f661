"""Corpus operators against plain Python on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerlake.llm import exact_dedup, interpolated_lm, jaccard_join, language_id, packing, personal_data
from ledgerlake.llm import sharding, topk_search, toxicity, unigram_pieces
from ledgerlake.llm.components import components
from ledgerlake.llm.tokens import encoder, read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, id string"
WORDS = "river stone amber wolf under the bright old moon sings to quiet hills and pale birds".split()


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


LONG = sentence(1, 30_000)
#: Nulls, empty and very long texts, copies, near copies, a repeated row, and a column named like an inner one.
ROWS = [
    (1, None, None, None, "x"), (2, "", "en", "a", "x"), (3, " \n", "en", "a", None), (4, LONG, "en", "b", "x"),
    (5, LONG + " more", "en", "b", "x"), (6, "Same text.", "en", "a", "x"), (7, "Same text.", None, "a", "x"),
    (7, "Same text.", None, "a", "x"), (8, "same TEXT.", "fr", None, "x"), (9, "no", "fr", "c", "x"),
    *[(10 + i, sentence(2, 200) + f" end{i}", "fr", "a", "x") for i in range(20)],
    *[(40 + i, sentence(50 + i, 60), "en", f"s{i % 3}", "x") for i in range(20)],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_duplicates(docs, empty):
    got = exact_dedup.duplicate_groups(docs).collect()
    assert len(got) == len(ROWS)
    groups = {}
    for i, t, *_ in ROWS:
        groups.setdefault(hashlib.sha256((t or "").encode()).hexdigest(), []).append(i)
    assert all((r.keep_id, r.group_size) == (max(groups[r.digest]), len(groups[r.digest])) for r in got)
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_similar_documents_share_a_component(docs, empty):
    sets = {}
    for i, t, *_ in ROWS:
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along the links
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if len(sets) and all(root[root[i]] == root[i] for i in root):
            break
    got = jaccard_join.near_duplicates(docs).collect()
    assert sorted((r.id, r.shingles, r.component) for r in got) == sorted((i, len(sets[i]), root[i]) for i, *_ in ROWS)
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_signatures_are_shared_by_every_similar_pair():
    draw = np.random.default_rng(3)
    scheme = jaccard_join.PartEnum(85)
    for size in [7, 8, 13, 40, 111, 600, 3000]:
        for _ in range(40):
            one = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
            drop = draw.integers(0, max(1, int(size * 0.08)) + 1)
            other = np.unique(np.concatenate([one[drop:], draw.integers(0, 2**63, drop).astype(np.uint64)]))
            common = len(np.intersect1d(one, other))
            if common < len(one) and 100 * common >= 85 * (len(one) + len(other) - common):
                # Each of the two must share at least as many signatures as it is said to need.
                pairs = [(x, y) for x in scheme.signatures(one) for y in scheme.signatures(other)]
                assert any(len(np.intersect1d(x[0], y[0])) >= max(x[1], y[1]) for x, y in pairs)


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    pieces = packing.pack(docs, vocabulary, 1, sequence_length=256, bin_tokens=20_000).cache()
    want = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for i, t, *_ in ROWS}
    assert sum(r.length for r in pieces.collect()) == sum(len(want[i]) // 4 for i, *_ in ROWS)
    assert all(r.ids == want[r.id][4 * r.start : 4 * (r.start + r.length)] for r in pieces.collect())
    full = packing.sequences(pieces, 256).collect()
    assert all(len(r.ids) == 1024 for r in full) and sum(r.tokens < 256 for r in full) <= 1
    assert packing.pack(empty, vocabulary, 1).count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary()
    plain, known = Tokenizer.from_str(vocabulary), encoder(vocabulary)
    draw = random.Random(17)
    odd = "_.,  \n\t\x1f\x85\xa0'-0²ªµßÀé×"
    texts = ["snake_, case", "a_. b", "x\x1f, y", "don't, it's."]
    texts += ["".join(draw.choice(odd + "abT") for _ in range(draw.randrange(1, 12))) for _ in range(3000)]
    wrong = [t for t in texts if known.encode(t) != np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes()]
    assert not wrong, wrong[:5]


def test_round_robin_follows_the_shares():
    lengths = {"a": [(i, 10) for i in range(300)], "b": [(300 + i, 30) for i in range(100)]}
    order = packing.serve(lengths, {"a": 75.0, "b": 25.0}, {"a": 0.0, "b": 0.0})
    assert sorted(order) == list(range(400))
    first = order[:200]  # while both last, three tokens of a for each of b
    a, b = (sum(10 if d < 300 else 30 for d in first if (d < 300) == side) for side in (True, False))
    assert 2.4 < a / b < 3.6


def test_shards_are_even_and_slots_gapless(docs, empty):
    got = sharding.shard_by_bytes(docs.filter("doc_id not in (4, 5)"), shards=4).toPandas()
    assert len(got) == len(ROWS) - 2
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert sharding.shard_by_bytes(empty).count() == 0


def test_languages(spark, empty):
    rows = [(i, ("der hund und die katze " if i % 2 else "le chien et la maison ") * 5, "de" if i % 2 else "fr") for i in range(40)]
    trees = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "die hunde und der mond"), (2, "la lune et le chat"), (3, None), (4, "12 !!"), (5, "")]
    got = language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), trees)
    assert [r.lang for r in got.orderBy("id").collect()] == ["de", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.collect())
    assert language_id.learn(empty) is None


def test_language_stage_keeps_texts_of_an_unlabelled_table(spark):
    import corpus_pipeline

    rows = [(1, "der hund", None), (2, "le chien", None), (3, None, "fr"), (4, "", None), (5, "12 !!", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted(map(tuple, got.collect())) == rows[:2]


def test_personal_data(docs, spark):
    field = personal_data.learn_potentials(docs)
    text = "Ask jo@mail.example.org or +1 (212) 555-0100, at 10.0.0.1; card 4111 1111 1111 1111, not 999.1.1.1."
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert found == [("email", "jo@mail.example.org"), ("phone", "+1 (212) 555-0100"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.t for r in rows.select("doc_id", personal_data.redact(rows.text, field).alias("t")).collect()}
    assert got == {1: "Ask <email> or <phone>, at <ip>; card <card>, not 999.1.1.1.", 2: None, 3: ""}


def test_copies_of_personal_numbers_are_found_in_other_spellings():
    from collections import Counter

    # Made-up numbers. Most phrases of ten digits in the sample are no personal data.
    field = personal_data.SkipChain(Counter({("False10True", personal_data.NONE): 5000, ("False11True", 3): 40}), Counter())
    others = ["1 (212) 555-0100", "212-555-0100", "(212) 555 0100", "2125550100", "001 212 555 0100"]
    text = "Call +1 (212) 555-0100, " + ", or ".join(others * 8) + "; order 2125550199, 12 of 340-555-7777."
    base, spans = personal_data.all_spans(text, field)
    assert [text[a:b] for a, _, b in base] == ["+1 (212) 555-0100"]
    assert [text[a:b] for a, _, b in spans] == ["+1 (212) 555-0100", *others * 8]
    assert {k for _, k, _ in spans} == {3}
    text = "Card 4111 1111 1111 1111, then 4111.1111.1111.1111 7 times."
    assert [text[a:b] for a, _, b in personal_data.all_spans(text, field)[1]] == ["4111 1111 1111 1111", "4111.1111.1111.1111"]


def test_pieces_decode_to_the_same_text(spark):
    import os

    codec = unigram_pieces.codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["", " ", "  two  spaces ", "line\nbreaks\r\n\t", "▁marker▁", "naïve 漢字 🙂 \u0000", LONG[:5000]]:
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert codec.decode(ids) == text
    word = b" understanding"
    best = {0: (0.0, [])}
    for end in range(1, len(word) + 1):  # every split of the word
        best[end] = max((best[a][0] + codec.scores[i], best[a][1] + [i]) for a in range(end) if a in best
                        for i, p in enumerate(codec.pieces) if p == word[a:end])
    assert sum(codec.scores[i] for i in codec.best(word)) == pytest.approx(best[len(word)][0])


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, sentence(i, 40) + (" dreadful" if i % 4 == 0 else ""), i % 4 != 1, i % 4 == 0) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality boolean, toxic boolean")
    labels = table.selectExpr("doc_id", "int(quality) quality", "int(toxic) toxic").filter("doc_id < 400")
    names = ["quality", "toxic"]
    got = toxicity.predict_chain(table, toxicity.learn_chain(table, labels, names), names).filter("id >= 400").collect()
    assert all((r.toxic > 0.5) == (r.id % 4 == 0) for r in got)


def test_language_model_counts_and_weights(docs, spark, empty):
    import math
    from collections import Counter

    from pyspark.sql import functions as F

    got = interpolated_lm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    counts = Counter(w for i, t, *_ in ROWS if i % 5 != 1 for w in [*words(t), None])
    total, room = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = {i: sum(math.log10((counts[w] + 0.5) / room) for w in [*words(t), None]) for i, t, *_ in ROWS}
    assert len(got) == len(ROWS)
    assert all(r.base_score == pytest.approx(want[r.id]) and r.train_tokens == total for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert interpolated_lm.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_learns_its_weights_from_all_blocks(spark):
    from pyspark.sql import functions as F

    rows = [(i, "one two three four five " * 9 if i % 20 == 0 else sentence(i, 40)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    learn = F.col("doc_id") % 5 != 1
    whole, dealt = ({r.id: r.score for r in interpolated_lm.score_texts(table.repartition(n, "doc_id"), learn).collect()} for n in (1, 40))
    assert dealt == pytest.approx(whole, rel=1e-9)


def test_search_finds_the_best_by_brute_force(spark):
    draw = np.random.default_rng(5)
    points = draw.integers(-900, 900, (700, 12)).astype(float)
    points[50:60] = points[3]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk_search.top_k_inner_product(table, table.filter("vec_id % 50 = 0"), k=7, vector_block=200).collect()
    found = {(r.query_id, r["rank"]): (r.score, r.id) for r in got}
    for q in range(0, 700, 50):
        best = sorted((-int(points[q] @ p), i) for i, p in enumerate(points) if i != q)[:7]
        assert [found[q, k + 1] for k in range(7)] == [(-s, i) for s, i in best]
    assert len(found) == 14 * 7


def test_texts_that_share_half_their_words_are_no_candidates(spark):
    # Made-up texts: each shares one passage with the text before and another with the one after.
    passage = lambda n: " ".join(f"w{n}x{i}" for i in range(60))
    texts = [passage(n) + " " + passage(n + 1) for n in range(150)]
    near = [text + " end" for text in texts[:20]]  # near copies, so 20 links are due
    docs = spark.createDataFrame([(t,) for t in texts + near], "text string")
    assert 20 <= jaccard_join.candidate_links(docs, 5, 80, 3).count() <= 25
    many = [passage(0) + f" end{n}" for n in range(3 * jaccard_join.GROUP)]  # signatures that many sets have
    links = jaccard_join.candidate_links(spark.createDataFrame([(t,) for t in many], "text string"), 5, 80, 3)
    assert components(links).select("root").distinct().count() == 1 and components(links).count() == len(many)
