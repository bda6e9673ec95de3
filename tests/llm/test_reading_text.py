"""Main text, language, benchmark passages and quality counts on small made-up input."""

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from entityscope.llm.compression_quality import quality_verdicts
from entityscope.llm.decontamination import Phrases, with_passages
from entityscope.llm.language_id import CrossParser, language_of, language_samples
from entityscope.llm.main_text import extract_main_text, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><li>Menu</nav>
<div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1><p><b>One   long paragraph
of text about food<br>and more of it.<p>Short.</p><aside>Aside</aside><form>Sign <input> up</form><ul><li>First<li>Second</ul>
<script>var t="</p>";</script><section class="comments"><p>Nice post!</p></section></article><footer>&copy; us</footer>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Fish & chips\nOne long paragraph of text about food and more of it.\nShort.\nFirst\nSecond"
    pages = spark.createDataFrame([(1, "u", PAGE), (None, None, None), (2, "v", ""), (2, "v", "<p>"), (3, "w", "plain")], "page_id long, url string, html string")
    found = Counter((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect())
    assert found == Counter([(1, main_text(PAGE), len(main_text(PAGE))), (None, "", 0), (2, "", 0), (2, "", 0), (3, "plain", 5)])
    assert extract_main_text(pages.limit(0)).collect() == []


def test_main_text_inside_marked_wrappers():
    article = "<article><h1>Title</h1><p>A long <b>first</b> paragraph about the <i>matter</i> at hand.</p><p>And a second one.</p></article>"
    text = "Title\nA long first paragraph about the matter at hand.\nAnd a second one."
    aside = '<div class="sidebar"><p>Other <span>things</span></p></div>'
    for name in ("content has-sidebar", "menu-open", "social", "search results"):
        for page in (article, f"<main>{article}</main>", article.replace("article", "div")):
            assert main_text(f'<body><div class="{name}">{page}{aside}</div></body>') == text
    assert main_text(f'<main><div class="has-sidebar">{article}{aside}</div></main>') == text
    comments = '<section id="comments">' + "<article><p>I think so too.</p></article>" * 9 + "</section>"
    assert main_text(f"<body>{article}{comments}</body>") == text
    for start in ("<body>", "", "<body class='x'><div>"):
        assert main_text(f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>{start}{article}") == text


ARTICLE = "<h1>Title</h1><p>A long <b>first</b> paragraph about the <i>matter</i> at hand.</p><p>And a second one, not much shorter.</p>"
ARTICLE_TEXT = "Title\nA long first paragraph about the matter at hand.\nAnd a second one, not much shorter."
MENU = "<ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("Home", "News", "Help")) + "</ul>"


def test_main_text_keeps_the_whole_article():
    hit = ARTICLE.replace("matter", "<span class='search-hit'>matter</span>")
    assert main_text(f"<article>{hit}</article>") == ARTICLE_TEXT
    assert main_text(f"<article>{ARTICLE.replace('<p>And', '<p class=notice-body>And')}</article>") == ARTICLE_TEXT
    assert main_text(f"<form>{MENU}{ARTICLE}<input></form>") == ARTICLE_TEXT
    assert main_text(f"<form><nav>{MENU}</nav><article>{ARTICLE}</article></form>") == ARTICLE_TEXT
    assert main_text(f"<nav>{MENU}<article>{ARTICLE}</article><footer>Us</footer>") == ARTICLE_TEXT
    last = "<div><p>The last paragraph stands in an element of its own.</p></div>"
    body = ARTICLE.removeprefix("<h1>Title</h1>")
    assert main_text(f"<nav>{MENU}</nav><h1>Title</h1><article>{body}</article>{last}<footer>Us</footer>") == ARTICLE_TEXT + "\nThe last paragraph stands in an element of its own."


def test_main_text_of_deeply_nested_pages():
    begin = time.process_time()
    assert main_text("<div>x" * 20000) == "\n".join("x" * 20000)
    assert main_text("<div>" * 20000 + "</b></section>" * 20000 + "text") == "text"
    assert time.process_time() - begin < 2


def test_language_on_held_out_rows(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["sch", "ung", "lo", "ein"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i in range(60) for lang in ("aa", "bb")]
    docs = spark.createDataFrame(rows + [(999, None, "aa"), (1000, "12 34!", "bb"), (1001, "", None)], "doc_id long, text string, lang string")
    samples = language_samples(docs, F.col("doc_id") % 2 == 0)
    found = docs.where("doc_id % 2 = 1 or doc_id >= 999").select("doc_id", "lang", language_of("text", samples).alias("f")).collect()
    assert all(r["f"]["lang"] == (r["lang"] if r["doc_id"] < 999 else "und") and 0 <= r["f"]["score"] <= 1 for r in found)
    assert docs.limit(0).select(language_of("text", {})).collect() == []


def test_rare_language_leaves_the_others_right():
    rng = random.Random(4)
    syllables = {"bb": ["ka", "lo", "mi", "ter", "son"], "cc": ["sch", "ung", "lo", "ein", "ter"], "aa": ["qui", "zo", "vra"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    samples = {"bb": text("bb", 900), "cc": text("cc", 900), "aa": text("aa", 4), "a0": "12 34"}
    wanted = [lang for lang in ("bb", "cc") for _ in range(50)]
    assert [lang for lang, _ in CrossParser(samples).predict([text(lang, 12) for lang in wanted])] == wanted
    assert CrossParser({"a0": "12 34"}).predict(["some words"]) == [("und", 0.0)]


def test_benchmark_passages(docs, spark, rows):
    taken = [r[1].split(" ")[5:40] for r in rows[:25] if len(r[1].split(" ")) > 50]
    items = [(i, " ".join(words).upper()) for i, words in enumerate(taken)] + [(90, "changed"), (91, None), (None, "x"), (90, "changed")]
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, words_of(t)[a : a + 10]) for i, t in items for a in range(max(1, len(words_of(t)) - 9)) if words_of(t)]
    want = Counter()
    for doc_id, text, *_ in rows:
        words = words_of(text)
        hits = [(i, a, a + len(w)) for i, w in windows for a in range(len(words)) if words[a : a + len(w)] == w]
        want[doc_id, len(words), len({x for _, a, b in hits for x in range(a, b)}), tuple(sorted({str(i) for i, *_ in hits if i is not None}))] += 1
    found = with_passages(docs, spark.createDataFrame(items, "item_id long, text string")).select("doc_id", "passages.*").collect()
    assert Counter((r["doc_id"], r["n_words"], sum(b - a for a, b in r["spans"]), tuple(r["items"])) for r in found) == want


def test_passage_in_one_short_text_against_a_large_vocabulary():
    words = [f"w{i}" for i in range(5000)]
    passage = [words[i] for i in (2, 4999, 3, 5, 6, 7, 8, 9, 10, 11)]
    phrases = Phrases((("a", " ".join(words)), ("b", " ".join(passage))), 10)
    assert phrases.find([" ".join(passage)]) == [(10, [(0, 10)], ["b"])]
    assert phrases.find(["x " + " ".join(words[4000:4012])]) == [(13, [(1, 13)], ["a"])]


def test_quality_counts(docs, no_docs, rows):
    want = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = quality_verdicts(docs).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r["kept"] and r["base_failed"] for r in got) and any(r["kept"] for r in got)
    assert quality_verdicts(no_docs).collect() == []


def test_quality_of_the_end_of_a_text(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(2000)]
    prose = " ".join(rng.choices(words, k=4000))[: 4 * 4096]
    repeated = ("The same sentence comes again and again. " * 99)[:4000]
    docs = spark.createDataFrame([(1, prose + prose[:4000]), (2, prose + repeated), (3, prose)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, False, True] and not got[2]["base_failed"]
