import random

from walletscope.llm import contamination as C


def made_items(rng, n):
    """Made-up questions and answers from a small stock of words."""
    stock = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    sentence = lambda k: " ".join(rng.choices(stock, weights, k=k)).capitalize() + "."
    return [(i, f"{sentence(rng.randint(8, 40))} {sentence(rng.randint(1, 9))}") for i in range(n)], sentence


def test_search_finds_all_items_above_the_threshold():
    rng = random.Random(6)
    items, sentence = made_items(rng, 70)
    index = C.ItemIndex(tuple(items))
    for k in range(200):
        words = set(C.words_of(sentence(rng.randint(5, 120)) + items[k % 70][1] * (k % 2)))
        terms = [index.terms[w] for w in words if w in index.terms]
        scores = [0.0] * 70
        for t in terms:
            for item, weight in zip(*index.postings[t]):
                scores[item] += weight
        want = {i for i, s in enumerate(scores) if s >= C.THRESHOLD}
        assert {i for i, _ in index.search(terms)} == want


def test_planted_items_are_found_and_others_left(spark):
    rng = random.Random(7)
    items, sentence = made_items(rng, 30)
    rows, want = [], set()
    for d in range(120):
        parts = [sentence(rng.randint(3, 150)) for _ in range(3)]
        if d % 4 == 0:
            parts.insert(rng.randint(0, 3), items[d % 30][1].upper().replace(" ", "\n"))
            want.add((d, d % 30))
        rows.append((d, " ".join(parts)))
    rows += [(200, None), (201, ""), (None, items[3][1])]
    want.add((None, 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(items + [(99, None), (98, "...")], "item_id long, text string")
    found = C.with_matches(docs, tests, "found").selectExpr("doc_id", "inline(found)")
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    clean = C.drop_contaminated(docs, tests)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len(want)
    assert C.drop_contaminated(docs, tests.limit(0)).count() == len(rows)
    assert C.drop_contaminated(docs.limit(0), tests).count() == 0


def test_items_with_one_changed_word_are_found():
    rng = random.Random(8)
    items, sentence = made_items(rng, 40)
    items = [(i, f"{t} {sentence(12)}") for i, t in items]
    index = C.ItemIndex(tuple(items))
    for n, (i, text) in enumerate(items):
        words = C.words_of(text)
        for place in {len(words) - 6, len(words) // 2}:
            edited = [*words[:place], "changed", *words[place + 1:]]
            terms = {index.terms[w] for w in edited if w in index.terms}
            if index.ids.index(i) in dict(index.search(list(terms))):
                assert i in [m["item_id"] for m in index.matches([edited])[0]], (n, place)


def test_indexes_of_a_large_benchmark_add_up(spark, sf_dir, monkeypatch):
    rows = lambda: sorted((r.doc_id, r.item_id, round(r.score, 6)) for r in C.contaminated_documents(spark, sf_dir).collect())
    whole = rows()
    monkeypatch.setattr(C, "INDEX_ITEMS", 15)
    assert whole and rows() == whole
