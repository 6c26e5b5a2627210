"""Stages of the corpus job on small made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text)) for i, text, lang in rows], SCHEMA)


def test_one_row_of_each_group_survives_whatever_its_id(spark):
    pick = random.Random(1)
    a, b, c, d = (" ".join(f"w{pick.randrange(900)}" for _ in range(60)) for _ in range(4))
    rows = [(7, a), (7, a), (7, b), (None, b), (None, c), (None, c), (3, d), (2, d), (None, d)]
    left = corpus_pipeline.one_of_near_duplicates(spark, _docs(spark, [(*r, "en") for r in rows]), "")
    assert sorted(((r.text, r.doc_id) for r in left.collect()), key=str) == sorted([(a, 7), (b, 7), (c, None), (d, 2)], key=str)
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_texts_with_words_stay_and_get_a_language(spark):
    english, german = "the cat and the dog were in the house", "der hund und die katze waren im haus"
    rows = [(1, english, None), (2, german, None), (3, "12 + 3", None)]
    found = corpus_pipeline.known_languages(spark, _docs(spark, rows), "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(1, None), (2, None)]
    rows += [(4, english, "en"), (5, german, "de")]
    found = corpus_pipeline.known_languages(spark, _docs(spark, rows), "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(1, "en"), (2, "de"), (4, "en"), (5, "de")]


def test_repeated_passages_go_from_all_documents(spark):
    pick = random.Random(3)
    passage, rest = (" ".join(f"w{pick.randrange(10_000)}" for _ in range(60)) for _ in range(2))
    rows = [(1, f"first {passage}", "en"), (2, f"{passage} second", "de"), (3, rest, None)]
    docs = _docs(spark, rows).union(spark.createDataFrame([(None, None, None, None, None)], SCHEMA))
    left = corpus_pipeline.without_repeated_passages(spark, docs, "")
    found = {(r.doc_id, r.lang): (r.text, r.n_chars) for r in left.collect()}
    assert left.columns == docs.columns
    assert found == {(1, "en"): ("first ", 6), (2, "de"): (" second", 7), (3, None): (rest, len(rest)), (None, None): ("", 0)}


def test_private_data_is_replaced_by_its_kind(spark):
    # The address is made up.
    docs = _docs(spark, [(1, "write to jane@example.org today", "en")]).union(spark.createDataFrame([(2, None, None, None, None)], SCHEMA))
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_private_data(spark, docs, "").collect()}
    assert found == {1: ("write to [email] today", 22), 2: (None, None)}


def test_every_document_gets_a_batch(spark):
    docs = _docs(spark, [(1, "two words", "en"), (1, "two words", "en"), (2, "", None)]).union(spark.createDataFrame([(None, None, None, None, None)], SCHEMA))
    found = corpus_pipeline.batches(spark, docs, "").collect()
    assert len(found) == 4 and all(r.batch is not None for r in found)


def test_all_stages_in_turn(spark, tmp_path):
    pick = random.Random(9)
    words = {lang: [lang + str(n) for n in range(400)] for lang in ("en", "de")}
    texts = [(" ".join(pick.choices(words[lang], k=80)), lang) for lang in ("en", "de") for _ in range(15)]
    rows = [*texts, (texts[0][0] + " more", "en"), (texts[0][0], None), ("", "en"), ("1 2 3", None)]
    docs = _docs(spark, [(i, text, lang) for i, (text, lang) in enumerate(rows)])
    docs.write.parquet(f"file://{tmp_path}/some/documents.parquet")
    found = corpus_pipeline.run(spark, f"file://{tmp_path}/some").collect()
    assert sorted(r.doc_id for r in found) == list(range(30))
    assert {r.doc_id: r.text for r in found} == {i: text for i, (text, _) in enumerate(texts)}
    docs.where("false").write.parquet(f"file://{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"file://{tmp_path}/none").count() == 0
