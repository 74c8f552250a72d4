"""Each operator on small made-up rows, with NULLs, empty and long texts, repeated rows,
clashing column names and empty tables, against plain versions of the same task."""

import itertools
import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import (
    language_id, nearest_vectors, packing, page_text, personal_data, quality_classifier, quality_rules, similar_sets)

SCHEMA = "doc_id long, text string, lang string, score double, n long, piece int"
#: Made-up sentences, not real documents.
WORDS = {"en": "the of and that with this from have which were".split(), "de": "der und nicht auch eine wird über für sich mit".split()}


def _text(lang, seed, size=40):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS[lang], size))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(_text(lang, i), lang) for i, lang in enumerate(["en", "de"] * 20)]
    odd = [(None, "en"), ("", None), ("   \n ", "de"), ("x", None), (_text("en", 0), "en"), (_text("en", 5, 30_000), "en"), ("12 34", None)]
    return spark.createDataFrame([(i, t, lang, None, None, None) for i, (t, lang) in enumerate(texts + odd)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# ----- personal data: the e-mail addresses, numbers and cards are made up ---------------

PERSONAL = ("Write to ann.lee@mail.example.com or call +1 (234) 555-7975. From 59.146.245.182, not 1.2.3.999. "
            "Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Again: 555-7975.")


def test_personal_data_patterns_and_repeats(spark):
    field = personal_data.learn_field([personal_data.text_nodes(t, personal_data.pattern_spans(t)) for t in [PERSONAL.split(" Again")[0], "Call +1 (234) 555-7975, yes, +1 (234) 555-7975.", "version 2.0 of 1999"] * 50])
    rows = spark.createDataFrame([(0, PERSONAL), (1, None), (2, ""), (3, PERSONAL)], "doc_id int, text string")
    found = rows.select("text", personal_data.personal_spans(rows.text, field).alias("spans"), personal_data.redacted(rows.text, field).alias("hidden")).collect()
    base = [(s.kind, PERSONAL[s.start:s.end]) for s in found[0].spans if s.base]
    assert base == [("email", "ann.lee@mail.example.com"), ("ip", "59.146.245.182"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-7975")]
    assert ("phone", "555-7975") in [(s.kind, PERSONAL[s.start:s.end]) for s in found[0].spans if not s.base]
    assert found[1].spans == found[2].spans == [] and found[1].hidden is None and found[2].hidden == ""
    assert found[0].spans == found[3].spans and "ann.lee" not in found[0].hidden


def test_partial_repeats_in_the_training_texts_are_still_found(spark):
    rng = np.random.default_rng(5)
    texts = []
    for i in range(300):
        a, b, c = (int(n) for n in rng.integers([200, 200, 1000], [999, 999, 9999]))
        again = [f"+1 ({a}) {b}-{c}", f"{b}-{c}", f"{b}-{c}, so {b}-{c}"][i % 3]
        texts.append(f"Call +1 ({a}) {b}-{c} by day. At night again {again}. Order 20{i:03}-77 of 1999, order 20{i:03}-77.")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    field = personal_data.learn_from(docs)
    for text in texts:
        spans = personal_data.find_spans(text, field)
        number = text.split(") ")[1].split(" ")[0]
        assert all(any(s <= m.start() and m.end() <= e for _, s, e, _ in spans) for m in re.finditer(number, text))
        assert all(e < text.index("Order") for _, _, e, _ in spans)


@pytest.mark.parametrize("text, again", [
    ("Call +1-555-123-4567 now. Later 555-123-4567.", ["555-123-4567"]), ("Call +49 30 1234 5678 now. Later 1234 5678.", ["1234", "5678"]),
    ("Call +49 30 1234 5678 now. Later 030/12345678.", ["030/12345678"]), ("Write to ann.lee@mail.example.com. Later ann.lee@intern or ann.lee.", ["ann.lee@intern", "ann.lee"])])
def test_words_that_repeat_part_of_a_match_are_linked(text, again):
    nodes = personal_data.text_nodes(text, personal_data.pattern_spans(text))
    group = {i for i, label in enumerate(nodes.labels) if label != personal_data.NONE}
    for one, other in sorted(nodes.skip.tolist(), key=max):
        group |= {one, other} if {one, other} & group else set()
    later = text.index("Later")
    assert [text[nodes.starts[i]:nodes.ends[i]] for i in sorted(group) if nodes.starts[i] > later] == again


def test_regrouped_numbers_and_names_are_found():
    texts = []
    for i in range(90):
        whole, again = [(f"+1-2{i:02}-555-{1000 + i}", f"2{i:02}-555-{1000 + i}"), (f"+49 30 {2000 + i} {7000 - i}", f"{2000 + i} {7000 - i}"),
                        ("kim.lee@mail.example.com", "kim.lee")][i % 3]
        texts.append((f"Reach us at {whole} by day. In 1999 we had {7000 - i} visitors, version 2.0 then. Later {again} again.", again))
    field = personal_data.learn_field([personal_data.text_nodes(t, personal_data.pattern_spans(t)) for t, _ in texts])
    for text, again in texts:
        assert [text[s:e] for _, s, e, base in personal_data.find_spans(text, field) if not base] == [again]


def test_long_training_texts_count_as_they_are(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"word {rng.integers(10 ** 5)} and {PERSONAL}" for _ in range(n)) for n in (1, 2, 300)]
    assert len(texts[-1]) > 20_000
    found = personal_data.learn_from(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    whole = personal_data.learn_field([personal_data.text_nodes(t, personal_data.pattern_spans(t)) for t in texts])
    for one, other in ((found.unary, whole.unary), (found.chain, whole.chain), (found.skip, whole.skip)):
        np.testing.assert_allclose(one, other, atol=1e-3)


def test_links_stay_linear():
    for text in ("1 " * 20_000, "12 345678 " * 10_000, "+49 30 1234 5678 " * 5_000):
        nodes = personal_data.text_nodes(text, [])
        assert len(nodes.skip) <= 4 * len(nodes.starts)


def test_email_and_address_patterns_equal_plain_search():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = np.random.default_rng(2)
    for _ in range(5000):
        text = "".join(rng.choice(list("a1@@..-_ %2"), rng.integers(25)))
        assert [m.span() for m in email.finditer(text)] == list(personal_data._emails(text))
        assert [m.span() for m in ip.finditer(text)] == [m.span() for m in personal_data.IP.finditer(text)]


# ----- quality rules ---------------------------------------------------------------------

def test_measures_equal_a_plain_count(spark):
    texts = [None, "", " ", "a b c a b c a", "x y", "one line\none line\n\none line", "a a a a", "# $ %\n\t\x0b|", "ä b ä b ä b c d e", _text("en", 1, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in rows.select("text", quality_rules.text_measures(rows.text).alias("m")).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 100 else {w for w, g in itertools.groupby(sorted(windows)) if len(list(g)) > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(row.m)[:5] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_and_cutoffs(spark):
    from math import comb
    cases = [(0, 10, 0.1), (3, 100, 0.1), (7, 400, 0.05), (19, 21, 0.99)]
    for k, n, p in cases:
        exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert got == pytest.approx(exact, rel=1e-9)
    good = spark.range(6000).select(F.lit("en").alias("lang"), *[F.lit(0.1).alias(r) for r in quality_rules.RATES])
    few = good.limit(20).withColumn("lang", F.lit(None).cast("string"))
    cutoffs = {r.stratum: r for r in quality_rules.calibrate_cutoffs(good.union(few), "lang").collect()}
    assert cutoffs["en"].max_repeat_rate == 0.1 and cutoffs[None].max_repeat_rate is None
    worse = good.limit(1).withColumn("repeat_rate", F.lit(0.5)).union(good.limit(1))
    kept = quality_rules.apply_cutoffs(worse, quality_rules.calibrate_cutoffs(good, "lang"), "lang")
    assert sorted(r.within_cutoffs for r in kept.collect()) == [False, True]
    assert quality_rules.calibrate_cutoffs(good.limit(0), "lang").count() == 0


# ----- packing ---------------------------------------------------------------------------

def test_packing_is_whole_and_gapless(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for doc in docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        for i, at in enumerate(range(0, len(ids), 2048)):
            r = pieces.pop((doc.doc_id, i))
            assert (r.start, r.length, r.ids_crc32) == (at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
    assert not pieces
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 2048)
    assert packing.pack_documents(empty, path).count() == 0


def test_tokens_equal_the_tokenizer(spark):
    """Also where a text spells out the tokenizer's own marks."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|> b", "foo<|endoftext|>bar\n<|startoftext|>", "<|endoftext|>", "The Straße, IS wide. don't <| x", "É é ½ 字 12",
             "İ, x", "<|ENDOFTEXT|> Word*** x,$", "ΣΑΣ, H\u0331! A'S. a_b_"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.p for r in rows.select("doc_id", packing.token_pieces(rows.text, file).alias("p")).collect()}
    for i, text in enumerate(texts):
        ids = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids + [0]
        assert [(p.length, p.ids_crc32) for p in found[i]] == [(len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))]


def test_local_search_empties_bins():
    lengths = np.random.default_rng(3).integers(650, 720, 600).tolist()
    first, packed = packing.best_fit(lengths, 2048), packing.pack_lengths(lengths, 2048)
    assert len(packed) < len(first)
    assert sorted(x for b in packed for x in b) == list(range(600)) and all(sum(lengths[x] for x in b) <= 2048 for b in packed)


# ----- learned filters -------------------------------------------------------------------

def test_language_of_new_texts(docs, empty):
    sample = language_id.training_words(docs)
    model = language_id.train(sample["word"].tolist(), sample["lang"].tolist(), steps=150)
    fresh = docs.sparkSession.createDataFrame([(_text(lang, 100 + i), lang) for i, lang in enumerate(["en", "de"] * 10)], "text string, lang string")
    found = fresh.select("lang", language_id.identify(fresh.text, model).alias("l")).collect()
    assert all(r.lang == r.l.lang_pred and 0 <= r.l.score <= 1 for r in found)
    odd = docs.where("text IS NULL OR trim(text) = '' OR text = '12 34'")
    assert {r[0].lang_pred for r in odd.select(language_id.identify(odd.text, model)).collect()} == {"und"}
    assert language_id.training_words(empty).empty
    signs = docs.sparkSession.createDataFrame([("½ ² Ⅳ ①",), ("ª",), ("字",)], "text string")
    assert [r[0].lang_pred == "und" for r in signs.select(language_id.identify(signs.text, model)).collect()] == [True, False, False]


def test_no_language_without_labelled_texts(docs, empty):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    for table in (unlabelled, empty):
        sample = language_id.training_words(table)
        model = language_id.train(sample["word"].tolist(), sample["lang"].tolist())
        assert {tuple(r[0]) for r in docs.select(language_id.identify(docs.text, model)).collect()} == {("und", 0.0)}


def test_training_samples_are_bounded_and_ignore_other_columns(docs):
    clashing = docs.withColumns({"_key": F.lit(1), "key": F.lit("x"), "dice": F.lit(0), "rank": F.lit(0), "word": F.lit("")})
    sample = language_id.training_words(clashing, docs_per_language=3, words_per_doc=10, word_chars=2)
    assert sample.groupby("lang")["key"].nunique().to_dict() == {"de": 3, "en": 3}
    assert sample.groupby("key")["word"].count().max() <= 10 and sample["word"].str.len().max() == 2
    assert personal_data.learn_from(clashing).unary is not None


def test_back_propagation_equals_differences():
    """The gradient through time against finite differences."""
    rng = np.random.default_rng(4)
    inputs, size = rng.integers(0, 5, (6, 3)), 4
    table, recur, errors = rng.standard_normal((5, 3 * size)), rng.standard_normal((size, 3 * size)), rng.standard_normal((6, 3, size))
    _, kept = language_id._read(inputs, table, recur, keep=True)
    got = language_id._learn_back(inputs, kept, errors, recur, 5)
    for weights, gradient in zip((table, recur), got):
        for place in [(0, 0), (1, 5), (3, 11), (2, 8)]:
            losses = []
            for step in (1e-5, -1e-5):
                weights[place] += step
                losses.append((language_id._read(inputs, table, recur) * errors).sum())
                weights[place] -= step
            assert gradient[place] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-6)


def test_quality_of_held_out_texts(spark, empty):
    def bad(text):
        return " ".join(w + "$$$" for w in text.split())

    rows = [(i, _text("en", i) if i % 2 else bad(_text("en", i)), i % 2) for i in range(300)] + [(900, None, 1), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit(table.select("doc_id", "text"), table.where("doc_id < 200"))
    scored = table.select("*", quality_classifier.quality_score(table.text, model).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored if 200 <= r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in scored)
    nothing = quality_classifier.fit(empty.select("doc_id", "text"), table.limit(0))
    assert nothing.probability(np.zeros((1, 2 * quality_classifier.SIZE + 1)))[0] == pytest.approx(0.5)


# ----- vectors ---------------------------------------------------------------------------

def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3000, 16))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0]), (5400, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(table, F.col("vec_id") % 50 == 0, block_rows=700).collect()
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distances[query] = np.inf
        best = np.lexsort((np.arange(3000), distances))[:10]
        assert [r.rank for r in own] == list(range(1, 11)) and all(r.score == pytest.approx(distances[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
        if query == 50:
            assert [r.vec_id for r in own] == list(range(51, 61))
    assert hits >= 0.9 * 600
    assert len({r.query_id for r in found}) == 60
    assert nearest_vectors.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert nearest_vectors.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


# ----- near duplicates -------------------------------------------------------------------

def test_groups_equal_brute_force(spark, empty):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "one", "One", "one two", "a b c"]
    for _ in range(12):
        words = rng.choice(vocabulary, rng.integers(30, 200)).tolist()
        for _ in range(rng.integers(1, 25)):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if root[i] != root[j] and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in similar_sets.similar_groups(table, 3, 90).collect()}
    assert found == {i: (root[i], len(sets[i])) for i in range(len(texts))}
    assert similar_sets.similar_groups(empty).count() == 0


# ----- pages -----------------------------------------------------------------------------

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><div class="top-menu"><a>Home</a></div>
<div id=wrap><div class=post><h2>Head &amp; more</h2><div>First long paragraph, with a comma. And another sentence, too.<br>Line</div>
<div>Second&nbsp;paragraph, also long   enough. Yes, it is.</div><div class="ad">Buy!</div><script>"</div>"</script><div>Short.</div></div>
<ul class="sidebar"><li>One<li>Two</ul><div class="comments"><p>I agree, very much. Great article, thanks for it.</p></div></div></body>"""


def test_main_text(spark):
    rows = spark.createDataFrame([(0, PAGE), (1, None), (2, ""), (3, "<p>"), (4, "plain"), (5, "<nav>a</nav>"), (6, PAGE)], "i int, html string")
    found = [r[0] for r in rows.select(page_text.extract_text(rows.html)).collect()]
    article = "Head & more\nFirst long paragraph, with a comma. And another sentence, too. Line\nSecond paragraph, also long enough. Yes, it is.\nShort."
    assert found == [article, "", "", "", "plain", "", article]


PROSE = [f"Paragraph {i} of the article, which is long enough, has commas, and ends here." for i in range(6)]


def _paragraphs(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


@pytest.mark.parametrize("start, end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"), ("<form id=aspnet>", "</form>"),
    ("<div class='sidebar layout'>", "</div>"), ("<div class='comments-open'>", "</div>")])
def test_wrappers_named_after_other_parts_keep_the_article(start, end):
    page = f"<body>{start}<ul class=menu><li>Home<li>News</ul><div>{_paragraphs(PROSE)}</div><div class=ad>Buy!</div>{end}<p>Imprint</p></body>"
    assert page_text.main_text(page) == "\n".join(PROSE)


def test_sections_named_after_their_topic_stay():
    sections = [f"<section id={name}><h2>{name}</h2>{_paragraphs(PROSE[i:i + 1])}</section>" for i, name in enumerate(["start", "search-methods", "related-work", "end"])]
    page = f"<article>{''.join(sections)}<div id=related-posts><ul><li>One<li>Two</ul></div></article><div class=comments>{_paragraphs(PROSE * 2)}</div>"
    assert page_text.main_text(page).split("\n") == ["start", PROSE[0], "search-methods", PROSE[1], "related-work", PROSE[2], "end", PROSE[3]]


def test_long_advert_beside_a_short_article():
    assert page_text.main_text(f"<div class=ad>{PROSE[0]}</div><article><h1>Short news</h1><p>It rains.</p></article>") == "Short news\nIt rains."


LEAD = "In short, this lead sums up, what follows."


@pytest.mark.parametrize("page", [
    f"<article><p>{LEAD}</p>{_paragraphs(PROSE[:3])}</article><article>{_paragraphs(PROSE[3:])}</article>",
    f"<div><div class=lead>{LEAD}</div><div class=body>{_paragraphs(PROSE)}</div></div>",
    f"<div class=lead><p>{LEAD}</p></div><article>{_paragraphs(PROSE)}</article>",
    f"<div class=lead><p>{LEAD}</p></div><div>{_paragraphs(PROSE)}</div>"])
def test_article_in_several_elements(page):
    found = page_text.main_text(f"<body><nav>Home</nav>{page}<footer>Imprint</footer></body>")
    assert found.split("\n") == [LEAD, *PROSE]


def test_deeply_nested_pages():
    """Elements that are never closed make a page as deep as it is long."""
    page = "<div>" * 100_000 + f"<ul class=menu><li>Home</ul>{_paragraphs(PROSE)}" + "</section>" * 1000
    tracemalloc.start()
    assert page_text.main_text(page) == "\n".join(PROSE)
    assert tracemalloc.get_traced_memory()[1] < 120 << 20
    tracemalloc.stop()
