"""Operators on single texts, against plain Python or the tokenizers library.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from logsift.llm import credentials, language, language_model, quality, simhash, token_files, token_ids, url_filter, word_bpe
from logsift.llm.token_ids import TextEncoder

ODD = [
    None, "", " \n\t ", "one", "é 日本語 😀 don't I'LL 12½", "a  b   c \n\n d", "x" * 5000, "the cat sat on it. " * 40,
    "line one here\nline one here\n\nline two", "</w> a</w>b <|endoftext|> end", "# $ % | < > & *", "tab\tand\x0bfeed\x0c",
]


@pytest.fixture()
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate([*ODD, ODD[4]])] + [(None, "null key", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, again = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            again.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_measures_match_plain_counts(docs):
    for r in quality.text_measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text), r.text


def test_poor_texts_go_and_columns_stay(spark):
    good = "The house stands by the river and the road to it is long."
    df = spark.createDataFrame([(1, good, 7), (2, "too short", 8), (3, None, 9), (4, "a b c d e f " * 9, 9)], "doc_id long, text string, n_words int")
    assert [tuple(r) for r in quality.drop_poor_texts(df).collect()] == [(1, good, 7)]
    assert quality.drop_poor_texts(df.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"xx": "kala vesi talo puu metsa jarvi", "yy": "brod szcz krzy wrzos chleb grzyb"}
    random = np.random.default_rng(0)
    rows = [(i, " ".join(random.choice(words[lang].split(), 12)), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    model = language.fit_languages(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    tried = spark.createDataFrame([*rows[60:], (90, None, None), (91, "12 !?", "xx"), (92, "日本語", None)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.identify_languages(tried, model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[60:])
    assert (found[90].lang_pred, found[91].lang_pred, found[90].score) == ("und", "und", 0)
    assert found[92].rejected
    assert {r.doc_id for r in language.drop_unknown_languages(tried, model).collect()} == {i for i, _, _ in rows[60:]}


def made_up_language(seed, letters):
    """2000 words in which each letter has its own likely followers, and how common each word is."""
    random = np.random.default_rng(seed)
    follows = random.dirichlet(np.full(len(letters), 0.3), len(letters)) * 0.8 + 0.2 / len(letters)
    words = []
    for size in random.integers(2, 10, 2000):
        word = [random.integers(len(letters))]
        while len(word) < size:
            word.append(random.choice(len(letters), p=follows[word[-1]]))
        words.append("".join(letters[i] for i in word))
    common = 1 / np.arange(1, 2001)
    return words, common / common.sum()


def test_paragraphs_in_unlearned_languages_are_rejected(spark):
    latin, random = "abcdefghiklmnoprstuvy", np.random.default_rng(0)
    languages = {
        "xx": made_up_language(1, latin), "yy": made_up_language(2, latin),
        "same script": made_up_language(3, latin), "other script": made_up_language(4, "абвгдежзиклмнопрстуя"),
    }

    def paragraph(lang, size):
        words, common = languages[lang]
        return " ".join(random.choice(words, size, p=common))

    known = [(paragraph(lang, int(random.integers(5, 400))), lang) for lang in ("xx", "yy") for _ in range(60)]
    model = language.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    tried = [(paragraph(lang, size), lang) for lang in languages for size in (40, 300, 3000)]
    for r in language.identify_languages(spark.createDataFrame(tried, "text string, lang string"), model).collect():
        assert r.rejected == ("script" in r.lang), (r.lang, len(r.text), r.score)


def test_languages_without_training_rows(spark, docs):
    empty = spark.createDataFrame([], "text string, lang string")
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_languages(empty)).collect()} == {"und"}


def test_credentials_match_patterns_and_weak_parts_need_complements(spark):
    key = "aB3" * 12
    texts = {
        'é password="hunter22" ' + "f" * 30: ["assign:2:20", "hex:22:52"],
        "secret=token:abcdefgh": [],
        "AKIA" + "Q" * 16 + f" {key}": ["access:0:20", "key:21:57"],
        f"{key} alone": [],
        f"AKIA{'Q' * 16} {'far ' * 80} {key}": ["access:0:20"],
        "user: bob at https://db.example": [],
        "user: bob token=123456 https://db.example": ["login:0:9", "assign:10:22", "endpoint:23:41"],
        "": [],
    }
    rows = [(text, "own") for text in [*texts, *texts]] + [(None, "own")]
    df = spark.createDataFrame(rows, "text string, spans string")
    found = credentials.find_credentials(df).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] == texts.get(r.text, []), r.text
    masked = credentials.mask_credentials(df)
    assert masked.columns == ["text", "spans"]
    assert Counter(r.text for r in masked.collect())["[SECRET] [SECRET] [SECRET]"] == 2
    assert masked.where("text is null").count() == 1


def test_weak_parts_meet_secrets_that_only_end_near_them(spark):
    texts = {f"token={'x' * 600} login=bob": "login:607:616"}
    for at in range(0, 400, 37):  # a short secret and a login 190 characters after it, wherever they stand
        texts["." * at + "f" * 40 + " " * 190 + "login=bob"] = f"login:{at + 230}:{at + 239}"
    found = credentials.find_credentials(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in found:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans][1:] == [texts[r.text]], r.text


RULES = [url_filter.UrlRule(*r) for r in (("allow", "good.example", "/"), ("block", "example", "/bad/"), ("block", "a.good.example", "/x"))]


def test_url_rules_and_aliases(spark):
    link = '<link href="https://m.example/bad/1" rel="canonical">'
    pages = [
        (1, "https://M.Example/bad/1?q#f", None, "m.example", "/bad/1", "example/bad/", "block"),
        (2, "http://other.test/page", f"<head>{link.replace('href', 'data-x=1 href')}</head>", "other.test", "/page", None, "block"),
        (3, "http://www.good.example/bad/2", link, "www.good.example", "/bad/2", None, None),
        (4, "http://b.a.good.example/xy", "", "b.a.good.example", "/xy", "a.good.example/x", "block"),
        (5, "http://good.example/", link, "good.example", "/", "good.example/", "allow"),
        (6, "no scheme", link, "", "", None, "allow"),
        (7, None, None, "", "", None, "allow"),
        (8, "http://third.test", '<meta http-equiv="refresh" content="0; url=http://other.test/page/">', "third.test", "", None, "block"),
    ]
    df = spark.createDataFrame([(*p[:3], "own") for p in pages], "page_id long, url string, html string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(df, RULES).collect()}
    assert len(found) == len(pages)
    for page in pages:
        if page[6]:
            assert found[page[0]] == page[3:], page
    assert found[3][2:] == ("good.example/", "allow")


#: Links on http://a/b/c/d;p?q with what they lead to: the examples of RFC 3986, section 5.4.
LINKS = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g#s", ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g",
    "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g?y/../x": "http://a/b/c/g?y/../x",
}


def test_links_are_resolved(spark):
    df = spark.createDataFrame([(link,) for link in LINKS], "link string")
    found = {r.link: r.to for r in df.select("link", url_filter.resolve(F.lit("http://a/b/c/d;p?q"), F.col("link")).alias("to")).collect()}
    assert found == LINKS


def test_only_real_aliases_of_blocked_pages_are_blocked(spark):
    rules = [url_filter.UrlRule("block", "m.example", "/de/"), url_filter.UrlRule("block", "m.example", "/x?")]
    pages = [
        ("http://m.example/de/1", '<link rel=canonical href="#">', "block"),
        ("http://m.example/de/x", '<link rel=canonical href="?p=2">', "block"),
        ("http://m.example/other", '<link rel=canonical href="./other">', "allow"),
        ("http://m.example/de", '<link rel=canonical href="http://own.test/de">', "allow"),  # the rule has a last slash
        ("http://own.test/de", "", "allow"),
        ("http://own.test/a", '<link rel=canonical href="http://m.example/de/1?a=1&amp;b=2">', "block"),
        ("http://own.test/b", '<link rel=canonical href="http://own.test/a">', "block"),
    ]
    df = spark.createDataFrame([(*p, "own") for p in pages], "url string, html string, want string, _blocked string")
    found = url_filter.filter_urls(df, rules).collect()
    assert [r.url for r in found if r.verdict != r.want] == [] and len(found) == len(pages)
    assert {r._blocked for r in found} == {"own"}


def test_input_columns_may_have_any_names(spark):
    row = ("password=abcdefgh near login=bob", 1, *"abcdefgh")
    df = spark.createDataFrame([row, row], "text string, doc_id long, linked string, _linked string, _base string, _text string, _own string, _fingerprint string, _row string, spans string")
    found = credentials.find_credentials(df.drop("spans")).collect()
    assert len(found) == 2 and all(r[1:9] == row[1:9] and [s.kind for s in r.spans] == ["assign", "login"] for r in found)
    assert [tuple(r) for r in credentials.mask_credentials(df).collect()] == [("[SECRET] near [SECRET]", *row[1:])] * 2
    assert [tuple(r) for r in simhash.drop_near_duplicates(df).collect()] == [row]


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_ids_are_the_librarys():
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for text, ids in zip(ODD, TextEncoder(path).encode_all(pa.array(ODD, pa.string())), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_token_ids_stay_right_when_words_are_forgotten(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), TextEncoder(path)
    monkeypatch.setattr(token_ids, "_REMEMBERED", 40)
    monkeypatch.setattr(token_ids, "_KEPT", 15)
    texts = [" ".join(f"word{(i * j) % 97} the" for j in range(12)) for i in range(30)] + ["x" * 5000, *ODD]
    for text in texts:
        ids = next(encoder.encode_all(pa.array([text], pa.string())))
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_word_bpe_is_the_librarys(docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = word_bpe.encode_and_decode(docs.withColumn("own", F.col("text")).withColumn("ids", F.lit(1)), path).collect()
    assert len(found) == len(ODD) + 2
    for r in found:
        ids = library.encode(r.own or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("size", [0, 1, 63, 65, 5000, 300_001])
def test_sections_round_trip(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype(np.uint32)
    assert np.array_equal(token_files.decode_section(token_files.encode_section(ids)), ids)


def test_damaged_section_is_noticed():
    data = bytearray(token_files.encode_section(np.arange(5000, dtype=np.uint32)))
    data[-1] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_section(bytes(data))


def test_token_files_keep_order_and_rows(spark, docs, scratch_dir):
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", path, 0)
    rows = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(len(ODD) + 1)]
    at, encoder = 0, TextEncoder(path)
    for r, text in zip(rows, ["null key", *ODD, ODD[4]], strict=True):
        ids = np.frombuffer(r.ids, "<u4")
        assert (r.start, ids.tolist()) == (at, [*next(encoder.encode_all(pa.array([text], pa.string()))).tolist(), 0])
        at += len(ids)


def test_words_are_parted_by_ascii_white_space():
    texts = [None, "", " \t\n", "A b\x0bc\x0c d\r\n", "\x1cx\x1f é\x85É z", " İ lead", "tail ", "b b b"]
    found = language_model._tokens(pa.array(texts))
    want = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [b"\n"] for t in texts]
    assert found.sizes.tolist() == [len(words) for words in want]
    assert found.distinct[found.place].tolist() == [xxh64_intdigest(word) >> 1 for words in want for word in words]


def test_section_holds_small_and_large_ids():
    for top in (1 << 16, (1 << 32) - 1):
        ids = np.array([top, 3, top, 0, 3, top - 1] * 50, np.uint32)
        assert np.array_equal(token_files.decode_section(token_files.encode_section(ids)), ids)


def test_plain_words_go_straight_to_the_model():
    path = tokenizer_file("byte_bpe_50k.json")
    library, encoder, searched = Tokenizer.from_file(path), TextEncoder(path), []

    class Recorded:
        def encode_batch_fast(self, texts, add_special_tokens):
            searched.extend(texts)
            return library.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    encoder._tokenizer = Recorded()
    text = "Plain wörds, (with) ends... it's 3rd élan! x_y"
    assert next(encoder.encode_all(pa.array([text]))).tolist() == library.encode(text, add_special_tokens=False).ids
    assert "".join(searched) == " (with) it's 3rd x_yPlain"
