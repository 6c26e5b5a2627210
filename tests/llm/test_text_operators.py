"""Operators on single texts, against plain versions and the libraries they must agree with."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from peopleledger.llm import language_id, main_text, order_minhash, page_tree, piece_codec, private_data, token_store
from peopleledger.llm.neighbours import BUCKET_ROWS, even_ranges, with_next
from peopleledger.llm.perfect_hash import PerfectHash

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd characters, spaces and repeats.
TEXTS = [None, "", " ", "  a  b\n c\t▁ x ﬁ é \x00𝕏 <s>", "a" * 300, "abab" * 90, "=-" * 70, "日本語 テキスト", "Don't stop, we'll see.", "A<|endoftext|>b, <|startoftext|> <|EndOfText|>", "word " * 2000]
SCHEMA = "doc_id bigint, text string, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None)], SCHEMA)


def test_piece_ids_and_text_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in piece_codec.encode_texts(docs, PIECES).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == model.decode(ids)


def test_token_store_returns_every_document(spark, docs, tmp_path):
    token_store.write_token_store(docs, f"file://{tmp_path}/store", WORDS, end_id=2)
    tokenizer = Tokenizer.from_file(WORDS)
    expected, start = [], 0
    for key, text in [(None, "no id"), *enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1])]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_store.document_checksums(spark, f"file://{tmp_path}/store").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    some = token_store.read_documents(spark, f"file://{tmp_path}/store", [8, 999])
    assert list(some) == [8] and some[8].tolist() == [*tokenizer.encode(TEXTS[8], add_special_tokens=False).ids, 2]


def test_words_joined_from_remembered_ids_equal_the_library():
    tokenizer = Tokenizer.from_file(WORDS)
    encoder = token_store.WordEncoder(tokenizer, kept=500)
    # Made-up strings of characters that combine, open contractions, count as white space or as markers.
    signs = [*"aHeK tT'.,;<>=\n\t12é×÷ÉÀß—İ漢ǅª²", "\x1c", "\x85", "\xa0", "̱", "̸", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", " the", " The"]
    random.seed(3)
    for _ in range(20):
        texts = [None, "", *("".join(random.choices(signs, k=random.randrange(30))) for _ in range(200))]
        expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_a_word_is_encoded_once_whatever_stands_around_it():
    class Model:
        def __init__(self, model):
            self.model, self.words = model, []

        def tokenize(self, word):
            self.words.append(word)
            return self.model.tokenize(word)

    encoder = token_store.WordEncoder(Tokenizer.from_file(WORDS))
    encoder._model = Model(encoder._model)
    encoder.encode(pa.array(["one river, one River. one river!", "a river; a river?"]))
    encoder.encode(pa.array(["one river: a river"]))
    assert sorted(encoder._model.words) == ["a", "a", "one", "one", "river"]  # a text's first word has no space before it


def test_perfect_hash_gives_each_key_a_slot_of_its_own():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:0])) == 0


def test_plain_identifiers_follow_their_patterns():
    text = "mail a.b@c.de or x@y, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 call +44 (20) 7946-0958"  # made up
    found = {kind: text[start:end] for kind, start, end in private_data.plain_spans(text)}
    assert found == {"email": "a.b@c.de", "ip": "10.0.0.25", "card": "4111 1111 1111 1111", "phone": "+44 (20) 7946-0958"}


def _spans_by_definition(text):
    """Plain identifiers by one unguarded pattern for each kind."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_plain_identifiers_equal_their_definition(spark, data_root, odd_root):
    pick, noise = random.Random(4), ["a", "b.c", "@", ".", "-", " ", "+1", "4111111111111111", "255", "0256", "(", "x@y.zz", "٣"]
    texts = ["".join(pick.choices(noise, k=12)) for _ in range(20_000)]
    for root in (data_root, odd_root):
        texts += [r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("text").collect()]
    for text in texts:
        assert private_data.plain_spans(text) == list(_spans_by_definition(text))


@pytest.mark.parametrize("unit", ["a.", "a dot ", "1 dot ", "a at ", "a@", "4111 ", "+1 (", "dot "])
def test_long_repeats_take_time_in_line_with_their_length(unit):
    start = time.process_time()
    private_data.private_spans(unit * (400_000 // len(unit)) + " at (at) @ dot")
    assert time.process_time() - start < 10


@pytest.mark.parametrize("hidden", ["jane (at) example (dot) org", "jane at example dot org", "jane at firm dot law", "jane at uni dot ac dot nz", "jаne@exаmple.org", "+４４２０７９４６０９５８", "192[.]168[.]1[.]10", "192 dot 168 dot 1 dot 10"])
def test_disguised_identifiers_map_to_the_source(hidden):  # made-up addresses
    _, spans = private_data.private_spans(f"ask {hidden} now")
    assert [(start, end) for _, start, end in spans] == [(4, 4 + len(hidden))]


@pytest.mark.parametrize("hidden", ["jаne@example.org", "jane@example.cоm"])
def test_addresses_disguised_in_part_are_found_and_masked_whole(spark, hidden):  # made-up addresses with a Cyrillic letter
    plain, spans = private_data.private_spans(f"ask {hidden} now")
    assert ("email", 4, 4 + len(hidden)) in spans and set(plain) < set(spans)
    masked = private_data.mask_private_data(spark.createDataFrame([(f"ask {hidden} now",)], "text string"))
    assert masked.first().text == "ask [email] now"


def test_ordinary_prose_has_no_disguised_identifiers(spark):
    text = "Look at this dot plot. We met at home (at noon). One two, and three."
    assert private_data.private_spans(text) == ([], [])
    masked = private_data.mask_private_data(spark.createDataFrame([("to a@b.cd", 1), (None, 2)], "text string, spans int"))
    assert sorted(masked.collect(), key=lambda r: r.spans) == [("to [email]", 1), (None, 2)]


def test_addresses_in_long_texts_take_little_time():
    text = "a." * 100_000 + " dot jane at example dot org"
    begun = time.monotonic()
    assert ("email", len(text) - 23, len(text)) in private_data.private_spans(text)[1]
    assert time.monotonic() - begun < 20


def test_more_languages_than_a_byte_holds():
    scores = np.zeros((6, 300), np.float32)
    scores[:3, 250] = scores[3:, 150] = 9
    assert language_id.best_path(scores, np.array([3, 3]), 1.0).tolist() == [250] * 3 + [150] * 3


def test_languages_and_spans_of_mixed_text(spark):
    english, german = "the cat and the dog were in the house with them ", "der hund und die katze waren mit ihnen im haus "
    rows = [(i, (english, german)[i % 2] * 3, "en" if i % 2 == 0 else "de") for i in range(20)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    texts = spark.createDataFrame([(1, english + german * 2), (2, "12 + 3"), (3, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in language_id.label_languages(texts, model).collect()}
    assert [s.lang for s in found[1].language_spans] == ["en", "de"] and found[1].lang_pred == "de"
    assert {found[2].lang_pred, found[3].lang_pred} == {"und"}
    nothing = language_id.fit_languages(texts.selectExpr("text", "cast(null as string) lang"))
    assert language_id.label_languages(texts, nothing).first().lang_pred == "und"


def test_main_text_without_its_surroundings(spark):
    page = (
        "<html><body><nav><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>part</b>,\n of it.<p>Second part, and the end.</article>"
        "<div class=ad>Buy this.</div><footer>Imprint</footer><script>var x = '<p>no</p>';</script></body></html>"
    )
    other = page.replace("<article>", "<div id='content'>").replace("</article>", "</div><div class='comments'><p>I agree, fully.</p></div>")
    pages = spark.createDataFrame([(i, page.replace("First", f"First {i}")) for i in range(60)] + [(100, None), (101, other)], "page_id int, html string")
    found = dict(main_text.extract_main_text(pages, main_text.fit_main_text(pages)).collect())
    assert found[0] == "Title & more\n\nFirst 0 part, of it.\n\nSecond part, and the end."
    assert found[100] == "" and found[101] == found[0].replace("First 0", "First")
    assert page_tree.parse("<p>a<b>b</p><").blocks[0][1] == "ab"


def test_pages_without_a_marked_article_lose_their_menus(spark):
    page = "<body><nav><a href=x>Home</a><a href=y>News</a></nav><div><h1>Title</h1><p>First part, of it.<p>Second part, and the end.</div><footer>Imprint</footer></body>"
    pages = spark.createDataFrame([(i, page.replace("First", f"First {i}")) for i in range(60)], "page_id int, html string")
    found = dict(main_text.extract_main_text(pages, main_text.fit_main_text(pages)).collect())
    assert found == {i: f"Title\n\nFirst {i} part, of it.\n\nSecond part, and the end." for i in range(60)}
    bare = spark.createDataFrame([(1, "<p>Only text"), (2, None)], "page_id int, html string")
    assert dict(main_text.extract_main_text(bare, main_text.fit_main_text(bare)).collect()) == {1: "Only text", 2: ""}


class _ArticleReader(HTMLParser):
    """The marked article's text by the standard library's parser, cut at block elements."""

    def __init__(self):
        super().__init__()
        self.blocks, self.inside, self.skipped = [""], 0, 0

    def handle_starttag(self, tag, attrs):
        self.inside += tag == "article"
        self.skipped += tag in ("aside", "script", "style", "form")
        if tag in page_tree.BLOCKS:
            self.blocks.append("")
        elif tag == "br":
            self.blocks[-1] += " "

    def handle_endtag(self, tag):
        self.inside -= tag == "article"
        self.skipped -= tag in ("aside", "script", "style", "form")
        if tag in page_tree.BLOCKS:
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside and not self.skipped:
            self.blocks[-1] += data


def test_main_text_equals_a_plain_reading_of_the_marked_article(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/pages.parquet")
    found = dict(main_text.extract_main_text(pages, main_text.fit_main_text(pages)).collect())
    for row in pages.select("page_id", "html").collect():
        reader = _ArticleReader()
        reader.feed(row.html or "")
        reader.close()
        assert found[row.page_id] == "\n\n".join(text for block in reader.blocks if (text := " ".join(block.split())))


@pytest.mark.parametrize("unit", ["<a ", '<a ">" ', "<!x ", "<script>", "</script", "<p>a</div>", '<p class="', "<", "<!--"])
def test_broken_pages_take_time_in_line_with_their_length(unit):
    def seconds(length):
        html = "<div>" * 1000 + unit * (length // len(unit))
        start = time.process_time()
        page_tree.features(page_tree.parse(html))
        return time.process_time() - start

    assert seconds(1_000_000) < 10 * seconds(250_000) + 0.5


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:390] + ["new"]), " ".join(words[::-1]), None, " "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    prints = dict(order_minhash.with_order_minhash(rows, "text", "p").select("id", "p").collect())
    share = lambda a, b: len(set(prints[a]) & set(prints[b])) / max(len(prints[a]), len(prints[b]))
    assert share(0, 1) > 0.8 and share(0, 2) == 0 and prints[3] == prints[4] == []


def test_each_row_is_followed_by_the_next_smaller_id(spark):
    rows = spark.createDataFrame([(i * i, hashlib.md5(b"%d" % i).hexdigest()) for i in range(3000)], "id bigint, v string")
    found = {r.id: r.next_v for r in with_next(rows, "id", ["v"]).collect()}
    values = dict(rows.collect())
    ids = sorted(values, reverse=True)
    assert found == {a: values[b] for a, b in zip(ids, ids[1:] + ids[:1])}
    assert re.fullmatch("[0-9a-f]{32}", found[0])


def test_ranges_of_uneven_ids_hold_like_numbers_of_rows(spark):
    ids = [*range(20_000), *(10**6 + i**3 for i in range(1, 5000)), 2**62]
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    found = rows.select("id", even_ranges(rows, "id", len(ids)).alias("n")).orderBy("id").collect()
    assert [r.n for r in found] == sorted(r.n for r in found)
    assert max(Counter(r.n for r in found).values()) < 2 * BUCKET_ROWS
