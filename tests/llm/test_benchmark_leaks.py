from seqferry.llm.benchmark_leaks import flag_leaks
from seqferry.llm.queries import benchmark_contamination
from tests.checks import to_multiset, read_parquet_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} along the river every morning, while {1} cycles {5} {7} over the hills. "
    "How much further than {2} does {3} travel on such a morning?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "Bob", 3, 12, "km", "km"
)


def verdicts(spark, texts: dict[str, str], items) -> dict:
    rows = [
        (doc_id, f"{generate_text(20, doc_id)} {text} {generate_text(20, -doc_id)}")
        for doc_id, text in enumerate(texts.values(), 1)
    ]
    results = (
        flag_leaks(documents(spark, rows), documents(spark, items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(texts, results, strict=True))


def test_flags_exactly_the_documents_containing_an_item_in_edge_case_corpus(
    spark, corpus_dir, corpus
):
    items = [
        (row["item_id"], row["text"].upper())
        for row in read_parquet_rows(corpus_dir, "benchmark")
        if row["text"]
    ]
    expected_matches = [
        (
            doc["doc_id"],
            [item_id for item_id, item in items if item in (doc["text"] or "").upper()],
        )
        for doc in corpus
    ]
    result_df = benchmark_contamination(spark, corpus_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert any(ids for _, ids in expected_matches)
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, bool(ids), ids) for doc_id, ids in expected_matches]
    )


def test_detects_consistently_substituted_numbers_names_and_units(
    spark, without_broadcasts
):
    texts = {
        "verbatim": ORIGINAL_QUESTION,
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        "lower": ORIGINAL_QUESTION.lower().replace(",", ""),
        "title": ORIGINAL_QUESTION.title(),
        "interrupted": ORIGINAL_QUESTION.replace(
            "hills.", "hills, which is a long way."
        ),
        "changed": QUESTION_TEMPLATE.format(
            "Zoë", "Omar", "Zoë", "Omar", "2.5", "twenty", "miles", "miles"
        ),
        "inconsistent": QUESTION_TEMPLATE.format(
            "Zoë", "Omar", "Lena", "Piet", 4, 9, "miles", "hours"
        ),
        "collapsed": QUESTION_TEMPLATE.format(
            "Zoë", "Zoë", "Zoë", "Zoë", 4, 4, "km", "km"
        ),
        "half copied": QUESTION_TEMPLATE.format(
            "Alice", "Bob", "Bob", "Alice", 3, 12, "km", "km"
        ),
        "fragment": " ".join(ORIGINAL_QUESTION.split()[:10]),
        "reworded": "Alice swims 3 km across the lake each evening, and Bob rows 12 km down the coast.",
    }
    results = verdicts(
        spark,
        texts,
        [
            (7, ORIGINAL_QUESTION),
            (7, ORIGINAL_QUESTION),
            (8, generate_text(30, "other")),
        ],
    )
    flagged = {name: row for name, row in results.items() if row.contaminated}
    actual = {
        name: (row.item_ids, row.coverage, row.reparameterised)
        for name, row in flagged.items()
    }
    assert actual == {
        **dict.fromkeys(
            ["verbatim", "shouted", "lower", "title", "interrupted"], ([7], 1.0, False)
        ),
        "changed": ([7], 1.0, True),
        "half copied": ([7], 21 / 29, False),
    }


def test_multi_word_number_fills_one_slot(spark):
    # A synthetic question, too short to match on the words between its numbers alone.
    question = "a crate holds {} pears and {} of them go bad"
    slot_values = {
        "verbatim": ("forty-two", 7),
        "without the hyphen": ("forty two", 7),
        "digits": (90, 4),
        "scales": ("two hundred thirty-one", "1.5 million"),
        "capitals": ("NINETY NINE", "Twenty-One"),
        "two numbers": ("five six", 7),
    }
    texts = {name: question.format(*numbers) for name, numbers in slot_values.items()}
    results = verdicts(spark, texts, [(1, texts["verbatim"])])
    assert {
        name: (row.coverage, row.reparameterised) for name, row in results.items()
    } == {
        **dict.fromkeys(["verbatim", "without the hyphen"], (1.0, False)),
        **dict.fromkeys(["digits", "scales", "capitals"], (1.0, True)),
        "two numbers": (0.0, False),
    }


def test_detects_title_case_copy_without_treating_words_as_names(spark):
    item = "what is the name of the river in the north of the island"
    texts = {
        "copy": item.title(),
        "other": "What Is The Price Of The Bread In The Shop Of The Baker",
    }
    results = verdicts(spark, texts, [(1, item)])
    assert {name: row.coverage for name, row in results.items()} == {
        "copy": 1.0,
        "other": 0.0,
    }


def test_handles_short_numeric_and_null_id_items(spark):
    texts = {
        "short": "which river feeds the northern marsh",
        "phrase": "the end",
        "primes": "2 3 5 7 11 13 17 19 23",
    }
    items = [*enumerate(texts.values(), 1), (None, ORIGINAL_QUESTION)]
    results = verdicts(
        spark,
        texts | {"numbers": "1 2 3 4 5 6 7 8 9", "unnamed": ORIGINAL_QUESTION},
        items,
    )
    actual = {name: row.item_ids for name, row in results.items() if row.contaminated}
    assert actual == {"short": [1], "primes": [3], "unnamed": []}


def test_scores_rows_independently_regardless_of_id_and_length(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (1, "clean"),
        (None, f"{generate_text(40_000, 1)} {ORIGINAL_QUESTION}"),
        (None, None),
    ]
    docs = with_colliding_columns(documents(spark, rows), "item_id", "coverage")
    results = flag_leaks(
        docs, documents(spark, [(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    ).collect()
    assert_colliding_columns_preserved(results)
    expected = [(1, 1.0), (1, 1.0), (1, 0.0), (None, 1.0), (None, 0.0)]
    assert to_multiset([(row.doc_id, row.coverage) for row in results]) == to_multiset(
        expected
    )


def test_empty_tables(spark, empty_dir):
    assert benchmark_contamination(spark, empty_dir).collect() == []
    assert not verdicts(spark, {"any": ORIGINAL_QUESTION}, [])["any"].contaminated
