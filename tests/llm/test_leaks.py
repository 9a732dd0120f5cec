import re

from presswork.llm import leaks, queries
from tests.llm.helpers import documents

ITEM = "A train leaves the old station with 40 km to go and Alice waits for it 3 hours before she walks home alone"


def found(spark, texts, items=((7, ITEM),)):
    rows = leaks.find_leaks(documents(spark, list(enumerate(texts))),
                            spark.createDataFrame(list(items), "item_id long, text string")).collect()
    return {(r.doc_id, r.item_id): r.verbatim for r in rows}


def test_values_may_change_but_must_be_consistent(spark):
    filler = "nothing of interest stands in these words at all "
    twice = "Take 5 apples from the basket near the door then put 5 apples back on the shelf near the window"
    assert found(spark, [filler + ITEM + ". " + filler, filler + ITEM.replace("40", "95").replace("Alice", "Bob"),
                         filler * 5, ITEM[:30], None, ""]) == {(0, 7): True, (1, 7): False}
    texts = [twice.replace("5", "8"), twice.replace("5", "8", 1), twice]
    assert found(spark, texts, [(1, twice)]) == {(0, 1): False, (2, 1): True}


def test_equal_numbers_of_different_things_may_change_apart(spark):
    pens = "Tom buys 2 pens for 2 dollars at the shop"
    prices = "The two tickets cost 1.50 and 2.50 when they are bought at the door"
    items = [(1, pens), (2, prices)]
    texts = [pens.replace("2 pens", "3 pens").replace("2 dollars", "5 dollars"),
             prices.replace("1.50", "3.25").replace("2.50", "4.75"), prices.replace("1.50", "12"), prices]
    assert found(spark, texts, items) == {(0, 1): False, (1, 2): False, (2, 2): False, (3, 2): True}


def test_a_clash_discounts_only_the_windows_around_it(spark):
    item = "Take 5 apples and put 5 apples back " + "then look for the way home through the dark wood behind the old mill"
    assert found(spark, [item.replace("5", "8", 1)], [(1, item)]) == {(0, 1): False}


def test_short_items_and_items_of_few_plain_words(spark):
    capital, total, sums = "What is the capital of France?", "What is 12 plus 30?", "Add 1 2 3 4 5 6 7 8 9 10 11"
    items = [(1, capital), (2, total), (3, sums), (4, "12 30")]
    filler = "nothing of interest stands in these words at all. "
    texts = [filler + capital, "Question: " + capital.lower(), filler + capital.replace("France", "Spain"), filler + total,
             total.replace("12", "13"), filler + sums + " 12", sums[:-3], "12 30", filler]
    assert found(spark, texts, items) == {(0, 1): True, (1, 1): True, (2, 1): False, (3, 2): True, (5, 3): True}


def test_matches_plain_search_for_whole_items(spark, sf01):
    texts = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").collect()
    held = {(d.doc_id, b.item_id) for d in texts for b in items if b.text and len(b.text.split()) > 12 and b.text in (d.text or "")}
    got = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf01).collect()}
    assert held and held <= got


def test_odd_tables(spark):
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (None, ITEM), (3, "too short"), (4, "1 2 3 4 5 6 7 8 9 10")],
                                  "item_id long, text string")
    docs = documents(spark, [(None, ITEM, 1), (5, ITEM, 1), (5, ITEM, 1), (6, "1 2 3 4 5 6 7 8 9 10 11", 1), (7, None, 1)],
                     "doc_id long, text string, text_key int")
    assert sorted((r.doc_id or 0, r.item_id) for r in leaks.find_leaks(docs, items).collect()) == [(0, 1), (5, 1)]
    kept = leaks.drop_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [6, 7]
    assert leaks.find_leaks(docs, items.limit(0)).collect() == leaks.find_leaks(docs.limit(0), items).collect() == []


def test_reflowed_lower_case_and_renamed_items(spark):
    names = "Then Alice met Bob and Carol near Paris before Dan and Eve left Rome with Frank for Oslo on Monday"
    pens = "Tom has 5 red pens. Ann has twice as many pens as he does. How many pens do they have together?"
    items = [(1, names), (2, pens), (3, "Paris"), (4, "the old")]
    filler = "nothing of interest stands near Paris in the old words at all. "
    texts = [names.replace(" ", "\n"), names.lower(), "x " + pens.replace("Tom", "Kim").replace("Ann", "Lee").replace("5", "8"),
             pens.upper(), filler, pens.replace("pens", "pens\t\n")]
    assert found(spark, texts, items).keys() == {(0, 1), (1, 1), (2, 2), (3, 2), (5, 2)}


def test_changed_questions_are_found_and_clean_documents_left(spark, sf01):
    """Every benchmark item with all its numbers and half of its names changed, against documents without any item."""
    items = [(b.item_id, b.text) for b in spark.read.parquet(f"{sf01}/benchmark.parquet").collect() if b.text]
    change = lambda t: re.sub("[0-9]+", lambda m: str(int(m[0]) + 7), re.sub(r"\b[A-M][a-z]+", lambda m: m[0][0] + "xo" + m[0][1:], t))
    texts = [change(t) for _, t in items]
    got = found(spark, texts, items)
    assert sum((i, item) in got for i, (item, _) in enumerate(items)) >= 0.9 * len(items)
    docs = [d.text for d in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    clean = [d for d in docs if d and not any(t[i:i + 40].lower() in d.lower() for _, t in items for i in range(0, max(1, len(t) - 40), 20))][:400]
    assert len({d for d, _ in found(spark, clean, items)}) <= 0.01 * len(clean)
