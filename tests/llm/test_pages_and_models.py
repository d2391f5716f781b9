"""Page text, languages, quality, packing and vector search on rows built here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm import best_fit, block_search, language, page_text, passage_quality


def test_page_text_keeps_the_article_only(spark):
    article = ('<html><head><title>T</title></head><body class="with-sidebar"><header>Site</header><nav>Menu</nav>'
               '<article><h1>A &amp; B</h1><p>One <b>t</b>wo<br>three<div class="comments">nice</div></article>'
               '<form>Go</form><footer>F</footer><script>"</p>"</script>')
    notice = "please note that this site is moving to a new address in the coming spring of this year"
    own = ["stone river light", "tin roof", "a cup of winter tea"]
    loose = [f"<div>{notice}</div><div>{text}</div>" for text in own]
    rows = [(1, "http://a.x/1", article), (2, None, None), (3, "http://a.x/3", ""), (3, "http://a.x/3", "")]
    rows += [(10 + i, "http://b.x/" + str(i), t) for i, t in enumerate(loose)] + [(20, "http://c.x/", loose[0])]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "A & B One two three"), (2, ""), (3, ""), (3, ""), *zip((10, 11, 12), own), (20, f"{notice} {own[0]}")]


def test_names_of_a_state_do_not_discard_the_text():
    for page in ('<article class="post has-comments">Text<div class="comment-list">C</div></article><div>Other</div>',
                 '<div class="layout with-sidebar" id="no-ads"><div class="left sidebar">S</div>Text<div id="site-footer">F</div></div>',
                 '<main class="has-header share-enabled"><p>Text</p><ul class="share-buttons"><li>S</ul></main>'):
        assert page_text.page_text(page)[0] == "Text"


def test_repeats_of_a_host_go_whatever_its_size(spark):
    rng = random.Random(6)
    draw = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notices = [draw(15) for _ in range(10)]
    own = [draw(20) for _ in range(20)]
    rows = [(i, "http://a.x/", f"<p>{text}</p><p>{notices[i // 2]}</p>") for i, text in enumerate(own)]
    pages = spark.createDataFrame(rows + rows[:1] * 5, "page_id long, url string, html string")
    for size in (300, 20_000_000):
        found = page_text.extract_pages(pages, chunk_chars=size).collect()
        assert sorted((r.page_id, r.text) for r in found) == sorted([*enumerate(own), *[(0, own[0])] * 5])


@pytest.mark.parametrize("size", [300, 20_000_000])
def test_an_article_that_only_repeats_other_pages_goes(spark, size):
    rng = random.Random(8)
    draw = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    quote = draw(15)
    own = [f"{draw(30)} {quote} {draw(30)}" for _ in range(6)]
    teaser = lambda i: " ".join(own[i].split()[:14])
    page = lambda *articles: "".join(f"<article><p>{a}</p></article>" for a in articles)
    rows = [(i, "http://a.x/", page(text, teaser((i + 1) % 6))) for i, text in enumerate(own)]
    # A page of teasers alone keeps them, as does a page whose longest article is a copy.
    front, copy = [teaser(i) for i in range(3)], [own[0], teaser(1)]
    rows += [(6, "http://a.x/", page(*front)), (7, "http://a.x/", page(*copy, "more")), (8, "http://b.x/", page(own[0], teaser(1)))]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), chunk_chars=size).collect()
    assert {r.page_id: r.text for r in found} == {
        6: " ".join(front), 7: " ".join([*copy, "more"]), 8: " ".join(copy),
        # The first article also stands on page 7, so page 0 counts as a copy.
        0: " ".join(copy), **{i: own[i] for i in range(1, 6)}}


def test_rare_languages_are_learned(spark):
    rows = [(i, "en" if i % 50 else "fi", "some text of this language") for i in range(500)]
    assert language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"),
                                  max_documents=40).languages == ["en", "fi"]


@pytest.mark.parametrize("few", [50_000, 0])
def test_language_follows_text_and_doubtful_text_follows_its_host(spark, monkeypatch, few):
    monkeypatch.setattr(language, "_FEW_HOSTS", few)
    rng = random.Random(1)
    words = {"en": "the of and that with this from have".split(), "de": "der die und nicht eine auch werden über".split()}
    docs = spark.createDataFrame([(i, lang, " ".join(rng.choices(words[lang], k=60)))
                                  for i, lang in enumerate(["en", "de"] * 20)], "doc_id long, lang string, text string")
    model = language.fit_languages(docs)
    rows = docs.withColumn("host", F.col("lang")).unionByName(spark.createDataFrame(
        [(100, None, None, "en"), (101, "xx", "123 456", None), (102, None, "und nicht auch über die", "de")],
        "doc_id long, lang string, text string, host string"))
    found = {r.doc_id: r for r in language.identify(rows, model, "text", F.col("lang"), host=F.col("host")).collect()}
    assert all(found[i].language == ("en", "de")[i % 2] for i in range(40)) and found[102].language == "de"
    assert found[100].language is None and found[101].confidence == 0.0
    assert language.identify(rows.limit(0), language.fit_languages(docs.limit(0)), "text").count() == 0


def test_texts_in_no_known_language_go_but_stay_if_none_is_known(spark):
    rng = random.Random(4)
    words = {"en": "the of and that with this from have been which their would there".split(),
             "de": "der die und nicht eine auch werden über sich noch einen wurde".split(),
             "fi": "että mutta hänen kuitenkin joka olivat myös kanssa jälkeen sitten".split()}
    langs = ["en", "de"] * 20 + ["fi"] * 3
    docs = spark.createDataFrame([(i, k, " ".join(rng.choices(words[k], k=60)), "s") for i, k in enumerate(langs)]
                                 + [(99, None, "12 34", "s")], "doc_id long, lang string, text string, source string")
    kept = lambda d: sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, d, "").collect())
    assert kept(docs) == list(range(40))
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == list(range(43))


def test_attention_finds_the_bad_passage_and_gradients_are_right():
    rng = np.random.default_rng(0)
    good = lambda: " ".join(rng.choice(["stone", "river", "light", "winter"], 200))
    examples = [(good() * 3, 1) for _ in range(60)] + [(good() * 2 + "$$$ %%% " * 150, 0) for _ in range(60)]
    model = passage_quality.fit(examples)
    assert min(model.score([good() * 4])) > 0.8 and max(model.score([good() * 2 + "%%% $$$ " * 200])) < 0.2
    assert 0 <= model.score([""])[0] <= 1
    x, first = passage_quality.encode_passages([t for t, _ in examples[::20]])
    y = np.array([label for _, label in examples[::20]], np.float64)
    for k, v in vars(model).items():
        setattr(model, k, v.astype(np.float64))
    loss = lambda: -np.mean(np.log(np.where(y == 1, (p := model.forward(x, first)[-1]), 1 - p)))
    for name, grad in model.gradients(x, first, y).items():
        flat, at = getattr(model, name).reshape(-1), int(np.abs(grad).argmax())
        before = flat[at]
        flat[at] = before + 1e-5
        up = loss()
        flat[at] = before - 1e-5
        assert abs((up - loss()) / 2e-5 - grad.reshape(-1)[at]) < 1e-5 + 0.01 * abs(grad.reshape(-1)[at])
        flat[at] = before


def test_documents_that_the_classifier_rejects_go(spark, sf001, monkeypatch):
    monkeypatch.setattr(passage_quality, "fit_quality", lambda docs, labels: None)
    monkeypatch.setattr(passage_quality, "quality_score", lambda model: F.col("score"))
    docs = spark.createDataFrame([(0.2,), (0.4,), (0.5,), (0.9,)], "score double")
    assert [r.score for r in corpus_pipeline.keep_good_texts(spark, docs, sf001).collect()] == [0.5, 0.9]


def test_packing_places_every_word_once_without_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, "copy of a text" if i % 3 == 0 else "w " * rng.randrange(1, 90), f"s{rng.choice([0, 0, 0, *range(9)])}")
            for i in range(600)] + [(600, None, None), (601, "long " * 230, "s1"), (602, "", "s1")]
    found = best_fit.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=100, shard_documents=200).collect()
    held, bins = {}, {}
    for r in found:
        held.setdefault(r.doc_id, []).append((r.start, r.n_words))
        if r.bin_id is not None:
            bins.setdefault(r.bin_id, []).append(r)
    for doc, text, _ in rows:
        at = 0
        for start, n in sorted(held[doc]):
            assert start == at
            at += n
        assert at == len((text or "").split())
    for pieces in bins.values():
        assert sum(p.n_words for p in pieces) <= 100
        assert len({rows[p.doc_id][2] for p in pieces}) == len(pieces) == len({rows[p.doc_id][1] for p in pieces})


def test_near_copies_do_not_share_a_sequence(spark):
    rng = random.Random(9)
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(40)]
    rows = [(2 * i + j, " ".join(t[:59 + (1 - j)]) + "x" * j, f"s{2 * i + j}") for i, t in enumerate(texts) for j in (0, 1)]
    found = best_fit.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=2400).collect()
    bins = {r.doc_id: r.bin_id for r in found}
    assert all(bins[2 * i] != bins[2 * i + 1] for i in range(40)) and len(set(bins.values())) == 2


@pytest.mark.parametrize("size", [0.0, 1e7])
def test_block_search_is_exact_with_ties_and_odd_vectors(spark, size):
    rng = np.random.default_rng(4)
    vectors = [[float(v) for v in rng.integers(-3, 4, 7) / 256] + [size] for _ in range(1500)]
    rows = list(enumerate(vectors)) + [(50, vectors[3]), (2000, None), (2050, [None] * 8), (2100, [float("nan")] * 8), (None, vectors[0])]
    found = block_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=50, k=5, cell_rows=400)
    usable = [(i, np.floor(np.array(v) * 256).astype(np.int64)) for i, v in rows[:1501]]
    expected = []
    for at, (i, v) in enumerate(usable):
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for other, (j, w) in enumerate(usable) if other != at)[:5]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(50)]])
def test_without_both_labels_no_text_is_rejected(spark, labels):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(50)], "doc_id long, text string")
    model = passage_quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {r[0] for r in docs.select(passage_quality.quality_score(model)).collect()} == {0.5}


@pytest.mark.parametrize("count", [0, 40])
def test_pipeline_keeps_clean_documents_of_an_unlabelled_corpus(spark, tmp_path, count):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(900)]
    rows = [(i, " ".join(rng.choices(words, k=60)), None, f"s{i % 4}", 419) for i in range(count)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in found}) == list(range(count)) and sum(r.n_words for r in found) == 60 * count


@pytest.mark.parametrize("page,text", [
    ("<article>Story.<div class='comments'><article class='comment-body'>I agree</article></div> End.</article>", "Story. End."),
    ("<article>Story.</article><article class='comment-body'>I agree</article>", "Story."),
    ("<aside><article>Teaser</article></aside><article>Story.</article>", "Story."),
    ("<article>Story. <p class='advert'>Buy <span>this</span></p> <span class=ad>and <span>this</span> too</span>More.</article>", "Story. More."),
    ("<article><p class='advert'>Buy<p>Story.<ul><li class=ad>Buy<li>Item</ul></article>", "Story. Item"),
    ("<article data-title='The hidden city'>Story.</article>", "Story."),
    ("<form action='/'><div>Menu</div><article>Story.<form>Name</form></article></form>", "Story."),
    ("<article>Story.<div hidden>x</div><div style='color: red; display: none'>y</div><img class=ad>Rest</article>", "Story. Rest"),
])
def test_what_is_set_aside_stays_out(page, text):
    assert page_text.page_text(page)[0] == text
