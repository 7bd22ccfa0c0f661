"""Fill-in-middle texts against slicing by hand, on texts made up for these tests."""

from __future__ import annotations

import hashlib

import pytest

from ledgerlake.llm.fill_in_middle import fill_in_middle, restore, unit_ends

TEXTS = [None, "", "a", "two words\n", "é😀 line\r\nnext\x00", "holds <P> a mark", "<", "ends in <S", "<M", "x" * 300_000]
TEXTS += [f"text {i} <" + "S>"[: i % 2] * (i % 3) + " more" * (i % 7) for i in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 0, "x"), (7, TEXTS[7], 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, output string").repartition(3)


def by_hand(key, text):
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", i, j - i, "<S>" + text[j:] + "<P>" + text[:i] + "<M>" + text[i:j]
    return n, "psm", i, j - i, "<P>" + text[:i] + "<S>" + text[j:] + "<M>" + text[i:j]


def test_every_text_is_cut_as_by_hand_and_restored(docs):
    got = fill_in_middle(docs)
    rows = got.withColumn("restored", restore(got["output"], got["form"])).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "no id" if r.id is None else TEXTS[r.id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.id, text)
        assert r.restored == (text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_units_are_found_in_parts_as_in_one_match():
    text = "one two  three\nfour " * 50
    words = r"\S+\s*"
    assert len(unit_ends(text, words)) == 200
    for span in (7, 11, 64, 999):
        assert unit_ends(text, words, span) == unit_ends(text, words)
        assert unit_ends(text, span=span) == list(range(1, len(text) + 1))
    assert unit_ends("") == []
    with pytest.raises(ValueError):
        unit_ends("no digits here", r"\d")


def test_words_can_be_the_units(docs):
    rows = fill_in_middle(docs.filter("doc_id >= 10"), unit=r"\S+\s*|\s+", plain=0, spm=0).collect()
    for r in rows:
        if r.form == "psm":
            at = r.prefix_chars
            assert at == 0 or at == len(TEXTS[r.id]) or TEXTS[r.id][at - 1].isspace()
