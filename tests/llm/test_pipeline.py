import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, scratch, rows, stages):
    """``doc_id, text, lang`` of the documents that the first stages keep."""
    docs = spark.createDataFrame([(i, t, lang, "x", len(t or "")) for i, t, lang in rows], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:stages]:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return sorted(((r["doc_id"], r["text"], r["lang"]) for r in docs.collect()), key=str)


@pytest.mark.parametrize("stages", [2, 3])
def test_one_copy_stays_of_rows_with_the_same_id_or_none(spark, scratch, stages):
    twice, nameless, mixed, alone = (" ".join(f"{w}{chr(97 + i)}" for i in range(26)) for w in ("river", "stone", "cloud", "apple"))
    rows = [(7, twice, "en")] * 2 + [(None, nameless, "en")] * 3 + [(None, mixed, "en"), (9, mixed, "en"), (8, mixed, "en")]
    rows += [(9, alone, "en")]  # shares its id with a copy of another text
    want = [(7, twice, "en"), (None, nameless, "en"), (8, mixed, "en"), (9, alone, "en")]
    assert _run(spark, scratch, rows, stages) == sorted(want, key=str)


def test_near_copies_without_id(spark, scratch):
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))
    rows = [(None, text, "en"), (None, text.upper(), "en"), (5, text.title(), "en"), (5, text.capitalize(), "en")]
    got = _run(spark, scratch, rows, 3)
    assert len(got) == 1 and got[0][0] == 5


def test_documents_stay_when_none_has_a_language(spark, scratch):
    rows = [(1, "the cat and the dog", None), (2, None, None), (3, "12 !", None), (4, "", None), (5, "Привет", None)]
    assert _run(spark, scratch, rows, 1) == [(1, "the cat and the dog", None), (5, "Привет", None)]


def test_missing_languages_are_filled_in(spark, scratch):
    rows = [(1, "the cat and the dog " * 9, "en"), (2, "der Hund und die Katze " * 9, "de"), (3, "und die Hunde", None), (4, "12 !", "en")]
    assert [(i, lang) for i, _, lang in _run(spark, scratch, rows, 1)] == [(1, "en"), (2, "de"), (3, "de")]
