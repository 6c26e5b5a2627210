"""License notices, against a count of every block of every text."""

import random
import re
from math import ceil

from peopleledger.llm import queries
from peopleledger.llm.license_notices import find_license_notices, texts_with_words, words_of


def test_words_are_letters_digits_and_all_beyond_ascii():
    text = "The MIT-License (v2.0), É x_y\x00Z[a]"
    assert [w.decode() for w in words_of(text.encode())] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _covered(words, template, share, stretch):
    """Words that lie between the first and last template word of some block that holds enough of the template."""
    wanted, span, covered = set(template), int(stretch * len(template)), set()
    for at in range(len(words)):
        block = words[at : at + span]
        if len(wanted & set(block)) >= ceil(share * len(wanted)):
            hits = [at + i for i, word in enumerate(block) if word in wanted]
            covered |= set(range(hits[0], hits[-1] + 1))
    return covered


def test_notices_equal_those_of_all_blocks(spark):
    pick = random.Random(6)
    templates = [("a", "one two three four five six seven"), ("b", "red green blue red"), ("a", "six seven eight nine ten")]
    common = "the one red of six and".split()
    texts = [None, "", "...", "red green blue", "Blue, red; GREEN!", "one two three four five six seven"]
    for _ in range(150):
        words = [pick.choice(common) for _ in range(pick.randrange(30))]
        for _ in range(pick.randrange(3)):
            part = [w for w in pick.choice(templates)[1].split() if pick.random() > 0.15]
            pick.shuffle(part)
            at = pick.randrange(len(words) + 1)
            words[at:at] = part
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, notices int")
    found = {r.doc_id: r for r in find_license_notices(rows, templates=templates, phrases={"of six": "s"}, share=0.7, stretch=1.5).collect()}
    assert sum(len(r.notices) for r in found.values()) > 50
    for i, text in enumerate(texts):
        words = (text or "").lower().replace(",", " ").replace(";", " ").replace("!", " ").replace(".", " ").split()
        assert found[i].n_words == len(words)
        assert [n.start for n in found[i].named] == [at for at in range(len(words)) if words[at : at + 2] == ["of", "six"]]
        for label in "ab":
            expected = set().union(*(_covered(words, t.split(), 0.7, 1.5) for name, t in templates if name == label))
            assert {at for n in found[i].notices if n.label == label for at in range(n.start, n.end)} == expected
    assert find_license_notices(rows.where("false")).count() == 0


def test_word_counts_cover_all_texts(spark):
    rows = spark.createDataFrame([("the mit the",), ("MIT",), (None,), ("x",)], "text string").repartition(3)
    assert texts_with_words(rows, [b"the", b"mit", b"gnu"]) == {b"the": 1, b"mit": 2, b"gnu": 0}


def test_licenses_of_documents(spark, tmp_path):
    texts = [
        "Made here. Released under the MIT license. Under the MIT License!", "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.", "The general public has a license to work under the bridge.", None,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"file://{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.licenses(spark, f"file://{tmp_path}").orderBy("doc_id").collect()]
    assert found == [
        (0, 11, 2, 3, 7, "mit", "mit", 1.0), (1, 12, 0, None, None, "", "gpl", 1.0),
        (2, 7, 1, 2, 2, "cc-by-nc", "cc-by-nc", 1.0), (3, 11, 0, None, None, "", "", 0.0), (4, 0, 0, None, None, "", "", 0.0),
    ]
