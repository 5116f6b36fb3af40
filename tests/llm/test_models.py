"""Models and searches: held-out accuracy, brute force and worked examples."""

from __future__ import annotations

import collections
import itertools
import math
import random
import zlib

import numpy as np
import pandas as pd

from sluice.llm import decontamination, hidden_markov, language, page_text, toxicity


def test_toxicity_on_held_out_texts(spark, words):
    rng = random.Random(5)
    # Made-up insults: two plain words and one stem with changing ends.
    insults = ["blorg", "snarf", *("quazz" + e for e in ("a", "en", "ung", "ity", "os", "ier"))]
    rows = []
    for i in range(600):
        text, toxic = rng.choices(words, k=rng.randint(5, 80)), int(i % 4 == 0)
        rows.append((i, " ".join([*text, *rng.choices(insults, k=2)] if toxic else text), toxic))
    documents = spark.createDataFrame(rows + [(600, None, 0), (601, "", None)], "doc_id long, text string, toxic int")
    labels = documents.select("doc_id", "toxic")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(documents.drop("toxic"), labels).collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert sum(got[i].held_out for i in got) == len(held) + sum(zlib.crc32(str(i).encode()) % 5 == 0 for i in (600, 601))
    assert sum(got[i].predicted == t for i, _, t in held) >= 0.95 * len(held)
    assert got[600].score == got[601].score < 0.5
    assert {r.doc_id for r in toxicity.drop_toxic(documents, labels).collect()} == {i for i in got if not got[i].predicted}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": "ka lo mi ru ta ne".split(), "bb": "schu zen gro ält ich ung".split(), "cc": "ção rei lha nho ães que".split()}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(rng.randint(3, 30))), x) for i, x in enumerate(rng.choices(list(syllables), k=400))]
    documents = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "kalo miru", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.languages(documents).collect()}
    assert sum(got[i].lang_pred == x for i, _, x in rows if got[i].held_out) >= 0.97 * sum(got[i].held_out for i, _, _ in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_languages_are_learned_from_a_large_table(spark):
    rare = [(f"r{chr(97 + k)}", f"{chr(97 + k)}x{chr(97 + k)} " * 5) for k in range(26)]
    texts = spark.range(60_000).selectExpr("id AS doc_id", "'kalo miru tane' AS text", "'aa' AS lang")
    texts = texts.union(spark.createDataFrame([(60_000 + i, text, lang) for i, (lang, text) in enumerate(rare)], texts.schema))
    assert set(language.fit_profiles(texts)) == {"aa", *(lang for lang, _ in rare)}


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(2)
    start, moves, emits = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 5, 3).T
    model = hidden_markov.Model(*[np.zeros(1)] * 4, 0, 0, start, moves, emits)
    texts = [np.array([4, 0, 2, 2, 1]), np.array([3, 3]), np.array([1])]
    got = hidden_markov._forward(model, texts)[-1]
    for text, value in zip(texts, got):
        total = sum(
            start[path[0]] * math.prod(moves[a, b] for a, b in zip(path, path[1:])) * math.prod(emits[s, k] for s, k in zip(text, path))
            for path in itertools.product(range(3), repeat=len(text))
        )
        assert math.isclose(value, math.log10(total), rel_tol=1e-9)


def test_training_settles_on_all_texts(spark, words):
    rng = random.Random(13)
    halves = words[:200], words[200:]
    # Every text stays within one half of the words, which takes several rounds to learn.
    texts = spark.createDataFrame([(" ".join(rng.choices(halves[i % 2], k=12)),) for i in range(6_000)], "text string").repartition(4).cache()
    model = hidden_markov.fit(texts, hidden_markov.count_words(texts))
    better, now = hidden_markov._round(texts, model)
    _, after = hidden_markov._round(texts, better)
    assert after - now <= hidden_markov.SETTLED * abs(now)


def test_text_scores(documents, odd_texts):
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    counts = collections.Counter(w for i, t in enumerate(odd_texts) if zlib.crc32(str(i).encode()) % 5 != 1 for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in hidden_markov.text_scores(documents).collect()}
    for i, text in enumerate(odd_texts):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens(text))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(tokens(text)), total)
        assert got[i].n_known == sum(counts[w] > 0 for w in tokens(text)) and got[i].score < 0


def test_benchmark_items_are_found(spark, words):
    rng = random.Random(8)
    items = [(k, " ".join(rng.choices(words, k=rng.randint(12, 60)))) for k in range(30)]
    texts = []
    for i in range(120):
        text = rng.choices(words, k=rng.randint(0, 500))
        if i % 3 == 0:
            text[rng.randint(0, len(text)) : 0] = items[i % 30][1].upper().replace(" ", ", ").split(" ")
        texts.append((i, " ".join(text)))
    benchmark = spark.createDataFrame([*items, (30, None), (31, "")], "item_id long, text string")
    documents = spark.createDataFrame([*texts, (500, None)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, decontamination.as_items(benchmark)).collect()}
    assert found == {(i, i % 30) for i in range(0, 120, 3)}
    assert decontamination.drop_leaks(documents, benchmark).count() == 81


def test_benchmark_items_with_changed_ends_are_found(spark, words):
    rng = random.Random(12)
    item = rng.sample(words, 59)
    texts = [item[:-2], [*item[:-2], "xa", "xb"], [*item[:-5], "xc", *item[-4:]], item[:30]]
    documents = spark.createDataFrame([(i, " ".join(["xx", *t, "xy"])) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(documents, decontamination.as_items(benchmark)).collect()} == {0, 1, 2}
    answered = spark.createDataFrame([(0, " ".join(item[:-5]), " ".join(item[-5:]))], "item_id long, question string, answer string")
    assert {r.doc_id for r in decontamination.find_leaks(documents, answered).collect()} == {2}


def test_benchmark_items_are_found_in_any_script_and_type(spark):
    items = [(0, "今天天气很好我们去公园散步吧"), (1, "he said it's a well known fact that \"time flies\" when we all have fun"), (2, "วันนี้อากาศดีมากเราไปเดินเล่นกัน")]
    texts = [
        "昨天下雨了。今天天气很好，我们去公园散步吧！明天再说。",
        "So he said it’s a well–known fact that “time\u00a0flies” when we all have fun…",
        "เมื่อวานฝนตกวันนี้อากาศดีมากเราไปเดินเล่นกันพรุ่งนี้ค่อยว่ากัน",
        "昨天下雨了。明天再说。",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(documents, decontamination.as_items(benchmark)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_numbers_tell_items_apart(spark):
    # Made-up exercises that differ in their numbers alone.
    items = [(0, "What is 17 times 23 plus 4?", "395"), (1, "12 + 7 = 19", None), (2, "Name the largest planet of all", "?!")]
    texts = ["What is 17 times 23 plus 4? 395", "What is 88 times 12 plus 9? 1065", "What is 17 times 23 plus 4? 396", "so 12 + 7 = 19.", "so 13 + 7 = 20", "name the largest planet of all"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.answer_overlap for r in decontamination.find_leaks(documents, spark.createDataFrame(items, "item_id long, question string, answer string")).collect()}
    assert found == {(0, 0): 1.0, (3, 1): None, (5, 2): None}


def test_short_items_are_found_but_drop_nothing(spark):
    documents = spark.createDataFrame([(1, "oh yes of course"), (2, "one two three four five six seven eight")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "yes"), (1, "one two three four five six seven eight"), (2, None)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(documents, decontamination.as_items(benchmark)).collect()} == {1, 2}
    assert [r.doc_id for r in decontamination.drop_leaks(documents, benchmark).collect()] == [1]


def test_an_index_in_parts_finds_the_same(spark, words):
    rng = random.Random(14)
    items = [(k, " ".join(rng.choices(words[:80], k=rng.randint(3, 30))), rng.choice([None, "", rng.choice(words)])) for k in range(200)]
    items += [(200, None, None), (201, "...", "")]
    texts = [" ".join([*rng.choices(words[:80], k=40), *rng.choice(items[:200])[1].split()[rng.randint(0, 2) :], *rng.choices(words, k=9)]) for _ in range(150)]
    documents, benchmark = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string")

    def found(at_once):
        rows = decontamination.find_leaks(documents, benchmark, min_overlap=0.3, at_once=at_once).collect()
        return sorted((r.doc_id, r.item_id, round(r.score, 9), r.question_overlap, r.answer_overlap or -1.0) for r in rows)

    assert len(found(1000)) > 100
    assert found(30) == found(1000)


def test_search_finds_what_full_scoring_finds(words):
    rng = random.Random(9)
    items = pd.DataFrame([(k, " ".join(rng.choices(words[:60], k=rng.randint(3, 12))), "") for k in range(400)], columns=["item_id", "question", "answer"])
    index = decontamination.build_index(items)
    for _ in range(60):
        terms = np.array(sorted(rng.sample(range(len(index.terms)), 25)))
        full = np.zeros(len(items))
        for t in terms:
            own = slice(index.bounds[t], index.bounds[t + 1])
            full[index.items[own]] += index.weights[own]
        assert sorted(i for i, _ in decontamination.search(index, terms, 0.5)) == np.flatnonzero(full >= 0.5 - 1e-9).tolist()


def test_main_text(spark):
    menu = "".join(f"<li>entry {i}</li>" for i in range(9))
    page = "<title>t</title><div>{menu}</div><p>own &amp; {k}<b>!</b></p><div class='x ad'>buy</div><script>var a='</p>'</script>"
    rows = [(k, f"http://h.example/{k}", page.format(menu=menu, k=k)) for k in range(3)]
    rows += [(7, "http://g.example/", "<nav>m</nav><article><h1>A</h1><p>b<br>c <i>d</i>e<p>f</article><p>g <![x[ h"), (8, None, None), (9, "", "")]
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[8] == got[9] == ("", 0)
    assert got[7][0].startswith("A b c de f g")
    assert [got[k][0] for k in range(3)] == [f"own & {k}!" for k in range(3)]


def test_elements_around_the_article_are_kept():
    assert page_text.main_text("<body class='has-sidebar'><p>a b</p></body>") == "a b"
    assert page_text.main_text("<form id='f'><nav>m</nav><div class='menu'><main>a b</main></div></form>") == "a b"
    assert page_text.main_text("<form id='f'><nav>m</nav><p>a page in one form</p></form>") == "a page in one form"
    assert page_text.main_text("<article><h2 id='related-work'>A</h2><p>b</p><div class='x related'>c</div></article><form>d</form>") == "A b"


def test_tags_that_begin_like_others_or_close_themselves():
    assert page_text.main_text("<p>a <svg-icon></svg-icon>b <svg width='1' />c <svg><path/>x</svg>d <title-bar>e</title-bar>") == "a b c d e"


def test_copied_articles_and_quotes_stay(spark, words):
    rng = random.Random(11)
    menu, quote = (" ".join(rng.sample(words, 12)) for _ in range(2))
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(6)]
    texts[0] += " " + quote
    texts[1] = quote + " " + texts[1]
    addresses = [*range(6), 5, 5, 5]  # the last article is stored under four
    rows = [(i, f"http://h.example/{i}", f"<div>{menu}</div><p id='p{i}'>{texts[k]}</p>") for i, k in enumerate(addresses)]
    pages = spark.createDataFrame([*rows, rows[4], rows[4]], "page_id long, url string, html string").repartition(7)
    got = {(r.page_id, r.text) for r in page_text.extract_texts(pages).collect()}
    assert got == {(i, texts[k]) for i, k in enumerate(addresses)}


def test_repeated_blocks_go_without_any_markup(spark, words):
    """Made-up pages of one host: notices that only a few pages have go, and a sentence that articles share stays."""
    rng = random.Random(15)
    notices = [" ".join(rng.sample(words, 9)) for _ in range(12)]
    shared = " ".join(rng.sample(words, 10))
    rows, articles = [], {}
    for k in range(60):
        articles[k] = " ".join([*rng.choices(words, k=25), *([shared] if k % 12 == 0 else []), *rng.choices(words, k=25)])
        blocks = [notices[k % 12], articles[k], notices[(k + 5) % 12]]
        rows.append((k, "http://h.example/" + str(k), "".join(f"<div>{b}</div>" for b in blocks)))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(9)
    assert {r.page_id: r.text for r in page_text.extract_texts(pages).collect()} == articles


def test_runs_repeat_across_tasks_and_match_brute_force(spark, words):
    rng, size = random.Random(10), page_text.MIN_RUN
    notices = [" ".join(rng.choices(words, k=k)) for k in (7, 8, 30)]
    rows = []
    for k in range(24):
        parts = [" ".join(rng.choices(words, k=rng.randint(1, 12))), rng.choice(notices)]
        rows.append((k, f"http://{'ab'[k % 2]}.example/{k}", "".join(f"<p>{x}</p>" for x in parts)))
    rows.append((24, "http://c.example/", f"<p>{notices[2]}</p>"))  # the only page of its host

    def tokens(html):
        return html.replace("<p>", " <p> ").replace("</p>", " </p> ").split()

    def runs(row):
        t = tokens(row[2])
        return {(row[1][7], *t[i : i + size]) for i in range(len(t) - size + 1)}

    seen = collections.Counter(r for row in rows for r in runs(row))
    got = {r.page_id: r.text for r in page_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(25)).collect()}
    for page, url, html in rows:
        t = [x for x in tokens(html.replace("</p><p>", "</p> <p>"))]
        lost = {j for i in range(len(t) - size + 1) if seen[(url[7], *t[i : i + size])] > 1 for j in range(i, i + size)}
        assert got[page].split() == [x for j, x in enumerate(t) if j not in lost and x[0] != "<"]


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.toxicity_scores(nothing, labels).count() == toxicity.drop_toxic(nothing, labels).count() == 0
    assert language.languages(nothing).count() == hidden_markov.text_scores(nothing).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_leaks(nothing, benchmark).count() == 0
    assert page_text.extract_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
