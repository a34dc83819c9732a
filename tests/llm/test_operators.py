"""Operators against plain Python over small made-up rows, with null, empty and repeated ones."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitecover.llm import (decontamination, html_text, jaccard_join, language, packing, quality_classifier,
                           quality_rules, repeated_passages, token_counts, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, words string, score double"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)] + ["é", "Ü9", "the"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    rows = [make(rng.randrange(5, 200)) for _ in range(30)]
    passage = make(60)
    rows += [make(20) + " " + passage + "\n" + make(n) for n in (0, 5, 90)]
    for source in rows[:6]:  # near copies
        own = source.split(" ")
        own[len(own) // 2] = "changed"
        rows += [" ".join(own), source]
    return [*rows, None, "", "  \n", "one", "One", "a b", "x " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "w", 0.5) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_classes(docs, empty, texts, width, percent):
    sets = []
    for text in texts:
        words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in WORD.findall(text or "")]
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_classes(docs, width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similar_classes(empty, width, percent).count() == 0


def test_outlines_find_all_sets_that_may_link():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 32, n, dtype=np.uint32) for n in (1, 30, 250, 250, 260, 900, 5000)]
    for source in (sets[2], sets[4], sets[5], sets[6]):
        near = source[:len(source) - len(source) // 10]
        sets += [near, np.append(source, rng.integers(0, 1 << 32, len(source) // 20, dtype=np.uint32))]
    order = rng.permutation(len(sets))
    size = np.array([len(sets[i]) for i in order])
    outlines = jaccard_join.outlines(np.concatenate([sets[i] for i in order]), size)
    found = jaccard_join.may_link(size, outlines, 80)
    assert set(order[found].tolist()) == {2, 4, 5, 6, *range(7, 15)}  # sets without a near copy stay out
    assert sum(map(len, outlines)) * 10 < 4 * size.sum()


def test_repeated_passages(docs, empty, texts):
    seen, want = set(), set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        for at in range(len(words) - 49):
            key = tuple(words[at:at + 50])
            if key in seen:
                want.update((i, k) for k in range(at, at + 50))
            seen.add(key)
    spans = repeated_passages.find_repeats(docs).collect()
    assert {(r.doc_id, k) for r in spans for k in range(r.start_word, r.start_word + r.n_words)} == want
    cleaned = repeated_passages.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    assert repeated_passages.find_repeats(cleaned).count() == 0
    assert repeated_passages.find_repeats(empty).count() == 0


def test_repeated_passages_of_rows_with_one_id(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (1, a), (2, b), (2, f"{c} {b} end"), (3, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 0, r.text) for r in repeated_passages.remove_repeats(docs).collect())
    assert kept[:2] == [(0, a), (1, a)]
    # Either row 2 may count as the first to hold b.
    assert kept[2:] in ([(2, b), (2, f"{c} end")], [(2, f"{c} {b} end")])


def test_decontamination(spark, docs, texts):
    words = WORD.findall(texts[0])
    items = spark.createDataFrame([(1, texts[0]), (2, "one"), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.overlap_report(docs, items).collect()}
    assert got[0].contaminated and got[0].n_hit == got[0].n_words == got[0].longest_match == len(words)
    one = texts.index("One")
    assert (got[one].n_hit, got[one].n_items, got[one].contaminated) == (1, 1, True)
    assert not got[texts.index(None)].contaminated
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and not {0, one} & {r.doc_id for r in kept.collect()}
    # Rows that share an id, or are equal, stay apart however many blocks the benchmark takes.
    rows = docs.unionByName(docs.limit(9)).unionByName(docs.selectExpr("7L doc_id", "text", "words", "score"))
    found = [sorted((r.doc_id, r.n_words, sorted(map(tuple, r.matches))) for r in
                    decontamination.find_matches(rows, items, items_per_pass=n).collect()) for n in (1, 3, 100)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 2 * len(texts) + 9


def test_contaminated_rows_without_an_own_id(spark):
    passage, other = (" ".join(f"{word}{i}" for i in range(30)) for word in ("exam", "other"))
    docs = spark.createDataFrame([(1, passage), (1, other), (None, passage), (None, other), (None, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", passage)], "item_id string, text string")
    kept = decontamination.remove_contaminated(docs, items).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, other), (None, other), (None, None)], key=repr)


def test_token_counts_equal_the_library(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    model = token_counts.load_model(path)
    for text in ("  a  b ", "▁▁x<s>", "☃𓀀\t\n", "aeinthr" * 300):
        assert sum(model.count(token_counts.pre_tokens(text))) == len(library.encode(text))


def test_word_ids_equal_the_tokenizers():
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts with marks, special strings and closing punctuation of every kind.
    texts = ["", " ", "Word, word. word!? It's\tI'll\u00a0go...", "a\x01b \x01 c\x01.", "x<|endoftext|>y. <|endoftext|>, 9\u00bd.",
             "'s 't. e\u0301. \u03a3\u03a3, #$% (a) \"b\".", "\n\nword,,\nword"]
    expected = [e.ids + [2] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = packing.WordEncoder(path, 2)
    for _ in range(2):  # the second time all words are known
        found = encoder.encode(pa.array([*texts, None]))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [*expected, [2]]


def test_word_ids_with_few_kept_words(monkeypatch):
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeéß01", k=rng.randrange(1, 5))) + rng.choice(["", "", ".", "!?", ")", "***", "“"])
    texts = ["".join(word() + rng.choice(" \n ") for _ in range(rng.randrange(60))) for _ in range(40)]
    expected = [e.ids + [2] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(packing, "KEPT_WORDS", 150)
    monkeypatch.setattr(packing, "PART_BYTES", 100)
    encoder = packing.WordEncoder(path, 2)
    for low in range(0, 40, 7):
        found = encoder.encode(pa.array(texts[low:low + 7]))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected[low:low + 7]


def test_packing_round_trip(docs, empty, texts):
    import numpy as np
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    ids, lengths = defaultdict(bytes), Counter()
    for r in packing.pack_documents(docs, path, 2, 256).orderBy("doc_id", "start").collect():
        assert r.start * 4 == len(ids[r.doc_id])
        ids[r.doc_id] += bytes(r.ids)
        lengths[r.sequence_id] += r.length
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in ids.items()} == {
        i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack_documents(empty, path, 2).count() == 0


def test_quality_rules(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge(docs.select("doc_id", "text"), labels).collect()}
    for i, text in enumerate(texts):
        words, covered = WORD.findall(text or ""), set()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        count = Counter(windows)
        for k, window in enumerate(windows):
            if count[window] > 1:
                covered.update(range(k, k + 8))
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
    assert quality_rules.keep_good(docs, labels.limit(0)).count() == sum(not r.base_failed for r in got.values())


def test_learned_scores_on_held_out_rows(spark):
    # made up for the test: shouting marks poor texts, one insult marks toxic ones
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = ["".join(rng.choices("bcefgh", k=6)) for _ in range(40)]
        bad, toxic = i % 3 == 0, i % 5 == 0
        if toxic:
            words[7] = rng.choice(["idiot", "1diot", "Idiots"])
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    learn, rest = table.where("doc_id < 200"), table.where("doc_id >= 200").select("doc_id", "text")
    rest = rest.unionByName(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    model = quality_classifier.train(learn.select("text", F.col("quality").alias("label")))
    good = {r[0]: r[1] >= 0.3 for r in quality_classifier.score_texts(rest, model).collect()}
    assert all(good[i] == bool(q) for i, _, q, _ in rows[200:]) and len(good) == 102
    lexicon = toxicity.train(learn.select("text", F.col("toxic").alias("label")))
    scores = {r[0]: r[1] for r in toxicity.score_texts(rest, lexicon).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, _, _, t in rows[200:]) and scores[900] == 0


def test_language(spark):
    model = language.fit({"en": ["the cat and the other thing with that hat"] * 3,
                          "de": ["der Hund und die Katze sind nicht im Haus über"] * 3})
    rows = spark.createDataFrame([(1, "the thing with the cat"), (2, "die Katze und der Hund"), (3, None), (4, "12 ☃")],
                                 "doc_id long, text string")
    assert {r[0]: r[1] for r in language.identify(rows, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert {r[1] for r in language.identify(rows, None).collect()} == {"und"}


def test_language_sample_stays_in_the_tasks(spark, monkeypatch):
    texts = {"de": ["die Katze über dem Haus", "", "ä"], "en": ["the cat", "a b, 12 thing"], "ru": ["кот и дом"]}
    rows = [(i, lang, text) for i, (lang, text) in enumerate((k, t) for k, own in texts.items() for t in own)]
    docs = spark.createDataFrame([*rows, (90, "en", None), (91, None, "x")], "doc_id long, lang string, text string")
    collect = type(docs).collect

    def collect_without_texts(table):
        assert "text" not in table.columns
        return collect(table)

    monkeypatch.setattr(type(docs), "collect", collect_without_texts)
    model, expected = language.train(docs.repartition(3), F.lit(True)), language.fit(texts)
    assert model.languages == expected.languages
    assert (model.symbol_of == expected.symbol_of).all() and (model.code == expected.code).all()
    assert language.train(docs.limit(0), F.lit(True)) is None


def test_html(spark):
    article = "<nav>menu</nav><article><h1>T &amp; t</h1><p class=ad>buy<p>a<b>b</b>\n c<script>x</script></article>"
    rows = [(i, f"http://h.x/a/{i}", f"<div>Site</div><div>own {i}</div>") for i in range(3)]
    pages = spark.createDataFrame([*rows, (7, "http://h.x/b", article), (8, None, None)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {0: "own 0", 1: "own 1", 2: "own 2", 7: "T & t ab c", 8: ""}


@pytest.mark.parametrize("html, lines", [
    ('<div class="site-content has-sidebar"><p>Own text</p></div><div class="sidebar">Menu</div>', ["Own text"]),
    ('<article class="post search-result"><p>Own text</article><form class="search">Find</form>', ["Own text"]),
    ('<table><tr><td class="sidebar"><div>Menu</div><p>More<td><p>Own text</table>', ["Own text"]),
    ('<ul><li class="menu"><ul><li>Menu</ul></ul><p class="ad">Buy<div>Own text</div>', ["Own text"]),
])
def test_html_marks(html, lines):
    assert html_text.page_lines(html)[0] == lines


def test_html_articles_that_a_site_repeats(spark):
    # made-up pages: a teaser on every page, and one article under two addresses with other surroundings
    page = "<p>{}</p><article><p>Read this too</article><article><p>Hello<p>own {}</article>"
    rows = [(0, "http://h.x/a", page.format("one", "a")), (1, "http://h.x/b", page.format("two", "b")),
            (2, "http://i.x/a", "<p>one</p><article>copied</article>"),
            (3, "http://i.x/b", "<p>two</p><article>copied</article>")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {0: "Hello own a", 1: "Hello own b", 2: "copied", 3: "copied"}


@pytest.mark.parametrize("partitions", [1, 50])
def test_html_of_copied_pages(spark, partitions):
    # made-up pages: copies under several addresses, and one that is alone on its host
    urls = {"h.x/a?id=1": "a", "h.x/a?id=2": "a", "h.x/a/copy": "a", "h.x/b": "b", "h.x/c": "c", "i.x/a": "a"}
    rows = [(i, f"http://{url}", f"<div>Site</div><div>own {name}</div>") for i, (url, name) in enumerate(urls.items())]
    pages = spark.createDataFrame([*rows, rows[0], (9, None, rows[0][2])], "page_id long, url string, html string")
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = sorted((r.page_id, r.text) for r in html_text.extract_text(pages).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == [(0, "own a"), (0, "own a"), (1, "own a"), (2, "own a"), (3, "own b"), (4, "own c"),
                   (5, "Site own a"), (9, "Site own a")]
