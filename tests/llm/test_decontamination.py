from skyledger.llm import decontamination

ITEM = "A train leaves Arven at 60 km per hour and Anna leaves at 45 km per hour, who arrives first after 60 minutes?"
CLEAN = "The river ran low that summer, and people walked across it to reach the market on the other side."


def found(spark, docs, items, **kw):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_benchmark_items(docs, benchmark, **kw).collect()
    return {(r["doc_id"], r["item_id"]): r["altered"] for r in rows}


def test_verbatim_and_altered_questions_are_found_and_clean_texts_are_not(spark, make_docs):
    altered = ITEM.replace("60", "80").replace("45", "70").replace("Anna", "Boris").replace("Arven", "Luzen")
    mixed = ITEM.replace("60", "80", 1)  # one value of the item stands for two values
    texts = [CLEAN, f"{CLEAN} {ITEM} {CLEAN}", f"{CLEAN}\n{altered}", f"{CLEAN} {mixed}", None, "", " ", "one two", CLEAN.upper()]
    out = found(spark, make_docs(texts), [(1, ITEM), (2, None), (3, ""), (1, ITEM)])
    assert out == {(1, 1): False, (2, 1): True}


def test_a_larger_benchmark_is_shuffled_with_the_same_result(spark, make_docs, monkeypatch):
    docs = make_docs([ITEM, CLEAN])
    before = found(spark, docs, [(1, ITEM)])
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 1)
    assert found(spark, docs, [(1, ITEM)]) == before == {(0, 1): False}


def test_stored_passages(spark, small_dir):
    """Items held word for word are found, and nothing else is."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    items, texts = ({r[0]: " ".join((r[1] or "").split()) for r in t.select(k, "text").collect()} for t, k in ((benchmark, "item_id"), (docs, "doc_id")))
    whole = {(d, i) for d, t in texts.items() for i, x in items.items() if x and x in t}
    rows = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} >= whole
    assert all(r["share"] >= 0.75 for r in rows)


def test_empty_tables_and_removal(spark, make_docs):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    assert decontamination.find_benchmark_items(make_docs([]), benchmark).count() == 0
    assert decontamination.find_benchmark_items(make_docs([ITEM]), benchmark.limit(0)).count() == 0
    kept = decontamination.drop_contaminated(make_docs([ITEM, CLEAN, None]), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_values_are_compared_place_by_place(spark, make_docs):
    teams = "The red team scored 9 points in the first half and the blue team scored 4 points in the first half. Who won the game?"
    variant = ITEM.replace("60", "80").replace("45", "70")
    longer = teams.replace("half and", "half of the long game and")
    out = found(spark, make_docs([teams, f"{variant} {ITEM}", f"{CLEAN} {longer}"]), [(1, ITEM), (2, teams)])
    assert out == {(0, 2): False, (1, 1): False, (2, 2): False}


def test_two_values_may_get_the_same_new_value(spark, make_docs):
    cows = "The farmer on the hill has 12 cows and buys 30 more at the market, how many cows are there now?"
    assert found(spark, make_docs([cows.replace("12", "20").replace("30", "20")]), [(1, cows)]) == {(0, 1): True}


def test_names_that_begin_sentences_may_change(spark, make_docs):
    tom = "Tom has 5 apples. Tom buys 3 more apples at the shop. How many apples does Tom have now?"
    texts = [tom.replace("Tom", "Ben"), f"Ben asked: {tom}", f"He asked, {tom}", tom.replace("Tom", "Will")]
    assert found(spark, make_docs(texts), [(1, tom)]) == {(0, 1): True, (1, 1): False, (2, 1): False, (3, 1): True}


def test_items_of_numbers_are_found_verbatim_only(spark, make_docs):
    series, question = "2, 4, 8, 16, 32, ?", "What comes next: 2, 4, 8, 16, 32, 64, 128?"
    texts = [f"{CLEAN} {series}", f"{CLEAN} {question}", "What comes next: 10, 20 or nothing", "3, 6, 9, 12, 15, ?"]
    assert found(spark, make_docs(texts), [(1, series), (2, question)]) == {(0, 1): False, (1, 2): False}
