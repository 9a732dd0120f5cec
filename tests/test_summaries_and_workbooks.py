"""Summarizers, model files and workbooks on texts that are made up for the tests."""

from __future__ import annotations

from itertools import product

from presswork.operators import summarizer
from presswork.operators.beam import END, START, NextWordModel
from presswork.operators.inference import CentralSentences
from presswork.plans.scoring import summarize_model
from presswork.sources import xlsx
from presswork.sources.files import save_model

RULES = {"num_beams": 50, "min_length": 2, "max_length": 4, "no_repeat_ngram_size": 3}


def model_rows():
    words = ["a", "b", "c"]
    rows = [(START, w, -10 * i, -1) for i, w in enumerate(words)]
    rows += [(p, n, -(7 * i + 3 * j) % 11 - 11, -2 * j - 1) for (i, p), (j, n) in product(enumerate(words), repeat=2)]
    return rows + [(w, END, -5, -5) for w in words]


def test_wide_beam_finds_the_best_of_all_texts(spark):
    rows = model_rows()
    score = {(p, n): (s, c) for p, n, s, c in rows}
    model = NextWordModel(save_model(spark.createDataFrame(rows, "prev_word string, next_word string, score bigint, copy_score bigint"), "test-model"))
    for article in ("A. x", "b c.", ""):
        copied = {w.lower().rstrip(".") for w in article.split()}
        texts = [t + (END,) for n in (2, 3) for t in product("abc", repeat=n)] + list(product("abc", repeat=4))
        texts = [t for t in texts if len({t[i:i + 3] for i in range(len(t) - 2)}) == len(t) - 2]
        total = lambda t: sum(score[p, n][n in copied] for p, n in zip((START, *t), t))
        # The beam ends once it holds 50 finished texts, more than these few words give before the last step.
        best = min(texts, key=lambda t: (-total(t) / len(t), t))
        assert model([article], RULES) == [" ".join(w for w in best if w != END)]


def test_texts_that_cannot_end_have_no_summary(spark):
    rows = spark.createDataFrame([(START, "a", 0, 0), ("a", END, 0, 0)], "prev_word string, next_word string, score bigint, copy_score bigint")
    assert NextWordModel(save_model(rows, "test-model"))(["a"], RULES) == [None]


def plain_search(score, article, rules):
    """The beam search of few words, with every extension of every text written out."""
    copied, n = {w.lower().rstrip(".") for w in article.split()}, rules["no_repeat_ngram_size"]
    running, finished = [(0, (START,))], []
    while running and len(finished) < rules["num_beams"]:
        steps = [(total - s[w in copied], (*t, w)) for total, t in running for (p, w), s in score.items() if p == t[-1]]
        steps = [(total, t) for total, t in steps if t[-n:] not in [t[i:i + n] for i in range(len(t) - n)]
                 and (t[-1] != END or len(t) - 1 > rules["min_length"])]
        kept = sorted(steps)[:rules["num_beams"] - len(finished)]
        done = [t[-1] == END or len(t) > rules["max_length"] for _, t in kept]
        finished += [x for x, d in zip(kept, done) if d]
        running = [x for x, d in zip(kept, done) if not d]
    best = min(((total / (len(t) - 1), t) for total, t in finished), default=(0, None))[1]
    return best and " ".join(w for w in best[1:] if w != END)


def test_narrow_beams_are_the_same_as_a_plain_search(spark):
    rows = model_rows()
    model = NextWordModel(save_model(spark.createDataFrame(rows, "prev_word string, next_word string, score bigint, copy_score bigint"), "test-model"))
    score = {(p, n): (s, c) for p, n, s, c in rows}
    articles = ["A. x", "b c.", "", "b c.", "nothing known"]
    for beams, least, most, n in product((1, 2, 4), (0, 3), (4, 9, 30), (1, 2, 3)):
        rules = {"num_beams": beams, "min_length": least, "max_length": most, "no_repeat_ngram_size": n}
        assert model(articles, rules) == [plain_search(score, a, rules) for a in articles]


def test_following_words_are_ranked_once_for_an_article(spark):
    class Counted(dict):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    model = NextWordModel(save_model(spark.createDataFrame(model_rows(), "prev_word string, next_word string, score bigint, copy_score bigint"), "test-model"))
    model.after = Counted(model.after)
    assert model(["a b"], RULES | {"num_beams": 4, "min_length": 12, "max_length": 20})[0]
    assert model.after.asked <= len(model.words)


def test_every_row_with_an_article_gets_a_summary(spark, tmp_dir):
    rows = [(START, "w0", 0, 0)] + [(f"w{i}", f"w{i + 1}", -1, 0) for i in range(60)] + [("w60", END, 0, 0)]
    spark.createDataFrame(rows, "prev_word string, next_word string, score bigint, copy_score bigint").write.parquet(f"{tmp_dir}/summary_model.parquet")
    pairs = [(1, "w1 w2."), (1, "w1 w2."), (2, None), (3, ""), (4, "w1 w2.")]
    spark.createDataFrame(pairs, "pair_id bigint, article string").write.parquet(f"{tmp_dir}/summary_pairs.parquet")
    text = " ".join(f"w{i}" for i in range(61))
    assert sorted(map(tuple, summarize_model(spark, tmp_dir).collect())) == [(1, text), (1, text), (3, text), (4, text)]


def test_summarizer_learns_where_summaries_come_from(spark, tmp_dir):
    words = [f"w{i}x" for i in range(400)]
    pairs = spark.createDataFrame([(i, " ".join(words[i:i + 200]), " ".join(words[i + 160:i + 200])) for i in range(12)],
                                  "pair_id bigint, article string, summary string")
    place, length = summarizer.load(spark, summarizer.fit(pairs.where("pair_id < 9"), pairs.where("pair_id >= 9"), tmp_dir))
    assert place == 1.0 and 30 <= length <= 50


def test_central_sentence_may_come_last():
    text = "One thing. Another matter here. " + "Filler words that differ. " + "The flood hit the town. " * 3 + "The flood hit the town hard."
    assert CentralSentences(5)([text], {})[0].startswith("The flood hit the town")


def test_workbooks_keep_every_character_and_are_replaced(spark, tmp_dir):
    odd = "a\x00b\r\nc\x1f_x0041_x0042_<&>"
    texts = [odd, "x" * 40_000 + odd, "😀" * 30_000, "", None]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "k int, text string, n int")
    xlsx.export_xlsx(rows, tmp_dir, ["k"], rows_per_workbook=2)
    got = xlsx.read_xlsx(spark, tmp_dir, "text string, n int").collect()
    assert {r.n: r.text for r in got} == dict(enumerate(texts))
    assert len({r.path for r in got}) == 3
    xlsx.export_xlsx(rows.where("k = 3"), tmp_dir, ["k"])
    assert [r.n for r in xlsx.read_xlsx(spark, tmp_dir, "text string, n int").collect()] == [3]


def test_reading_a_workbook_holds_a_small_part_of_it():
    import io
    import tracemalloc

    target = io.BytesIO()
    book = xlsx.Workbook(target, ["n", "text"])
    for n in range(3000):
        book.add((n, f"{n} " + "a" * 10_000))
    book.close()
    tracemalloc.start()
    read = sum(row["n"] == int(row["text"].split()[0]) for row in xlsx.workbook_rows(target))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert read == 3000 and peak < 10_000_000


def test_articles_are_split_once_for_all_spans(spark):
    from presswork.operators import summarizer

    pairs = spark.createDataFrame([(1, "a b c d", "c d"), (2, "e f", "e f")], "pair_id long, article string, summary string")
    texts = summarizer.span_texts(pairs, [(0.0, 2), (1.0, 2)])
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("split(article") > plan.index("Generate explode")  # below the step that repeats rows
    assert summarizer.mean_rouge_l(pairs, [(0.0, 2), (1.0, 2)]) == {(0.0, 2): 0.5, (1.0, 2): 1.0}
