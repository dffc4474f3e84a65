import random

import pytest
from pyspark.sql.functions import lit

from epiframe.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from epiframe.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    apply_random_edits,
    generate_words,
    read_sample_rows,
    tokenize_words,
)
from tests.support.comparison import rows

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to school and {b} walks {y} {unit} to school. If {c} walks there and back again, "
    "how many more {unit} does {d} walk than {e}?"
)
BENCHMARK_ITEMS = [
    (
        1,
        QUESTION_TEMPLATE.format(
            a="Tom", b="Sue", c="Tom", d="Tom", e="Sue", x=3, y=5, unit="miles"
        ),
    ),
    (2, "which planet has the most moons"),
    (3, "too short"),
    (4, None),
]
CASES = {
    "as written": (f"Before this Thing {BENCHMARK_ITEMS[0][1]} After that", (1, False)),
    "in capitals": (BENCHMARK_ITEMS[0][1].upper().replace(" ", " | "), (1, False)),
    "with other values": (
        QUESTION_TEMPLATE.format(
            a="Zoë Li",
            b="Émile",
            c="Zoë Li",
            d="Zoë Li",
            e="Émile",
            x="2.5",
            y="twelve",
            unit="km",
        ),
        (1, True),
    ),
    "with inconsistent values": (
        QUESTION_TEMPLATE.format(
            a="Ann", b="Bob", c="Cat", d="Dan", e="Eve", x=2, y=7, unit="km"
        ),
        None,
    ),
    "with a name for a number": (
        QUESTION_TEMPLATE.format(
            a="4", b="9", c="4", d="4", e="9", x="Tom", y="Sue", unit="km"
        ),
        None,
    ),
    "one window alone": (
        "and so they asked: walks there and back again, how many more times?",
        None,
    ),
    "a short item": ("Quiz. Which planet has the most moons? Saturn.", (2, False)),
    "part of a short item": (
        "which planet has the most rings, or is that too short",
        None,
    ),
}


@pytest.fixture(scope="module")
def items(table):
    return table("item_id long, text string", *BENCHMARK_ITEMS, BENCHMARK_ITEMS[0])


@pytest.fixture(scope="module")
def findings(documents, items):
    findings_df = find_contamination(
        documents(enumerate(text for text, _ in CASES.values())), items
    )
    return {
        list(CASES)[row.doc_id]: (row.item_id, row.reparameterised)
        for row in findings_df.collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_question_matches_only_with_consistent_values(findings, case):
    assert findings.get(case) == CASES[case][1]


def test_matched_word_counts_equal_brute_force_ngram_overlap(documents, table):
    rng = random.Random(1)
    items = [rng.sample(VOCABULARY, rng.randint(8, 50)) for _ in range(10)]
    texts = [
        generate_words(rng, 9)
        + apply_random_edits(rng, rng.choice(items), rng.randrange(9))
        for _ in range(150)
    ]

    expected = []
    for doc_id, words in enumerate(texts):
        ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
        for item_id, item in enumerate(items):
            matched_positions = {
                start + offset
                for start in range(len(item))
                if item[start : start + 8] in ngrams
                for offset in range(8)
            }
            expected += [(doc_id, item_id, len(matched_positions), False)] * (
                len(matched_positions) >= min(13, len(item) / 2)
            )

    benchmark_df = table("item_id long, text string", *enumerate(map(" ".join, items)))
    assert (
        rows(
            find_contamination(documents(enumerate(map(" ".join, texts))), benchmark_df)
        )
        == expected
    )
    assert 50 < len(expected) < 150


def test_flags_only_contaminated_sample_documents(spark, sample_dir):
    items = [
        tokenize_words(text)
        for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    ngrams = {
        tuple(item[start : start + 8])
        for item in items
        for start in range(len(item) - 7)
    }
    flags = dict(
        rows(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
    )
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        words = tokenize_words(text)
        if ngrams.isdisjoint(zip(*(words[start:] for start in range(8)))):
            assert not flags[doc_id]
        elif any(" ".join(item) in " ".join(words) for item in items):
            assert flags[doc_id]
    assert any(flags.values())


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_contamination(
    documents, items
):
    contaminated_text = "x " * 600_000 + BENCHMARK_ITEMS[1][1]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, contaminated_text),
        (20, contaminated_text),
        (21, "twice"),
        (21, "twice"),
        (None, BENCHMARK_ITEMS[1][1]),
    ]
    corpus_df = documents(records).withColumns({"item_id": lit("clash"), "row": lit(0)})
    findings_df = find_contamination(corpus_df, items)
    assert rows(
        flag_contaminated(corpus_df, findings_df), "doc_id", "contaminated"
    ) == [(doc_id, doc_id == 20) for doc_id, _ in records]
    assert rows(drop_contaminated(corpus_df, findings_df)) == [
        (*record, "clash", 0) for record in records if record[0] != 20
    ]


def test_empty_corpus_or_benchmark_returns_no_findings(documents, items):
    assert find_contamination(documents([]), items).collect() == []
    assert (
        find_contamination(
            documents([(1, BENCHMARK_ITEMS[0][1])]), items.limit(0)
        ).collect()
        == []
    )


# Synthetic questions and texts with a high density of template parameters.
DEAL_TEMPLATE = "{} buys {} {u} for {} {c}, {} buys {} {u} for {} {c} and {} buys {} {u} for {} {c}. Who got the best deal?"
RACE_TEMPLATE = "{} {} {u}, {} {} {u}, {} {} {u}, {} {} {u}, {} {} {u}."
DENSE_ITEMS = [
    DEAL_TEMPLATE.format("Tom", 3, 12, "Ann", 5, 18, "Bob", 8, 30, u="kg", c="dollars"),
    RACE_TEMPLATE.format("Tom", 3, "Ann", 5, "Bob", 8, "Sue", 2, "Max", 6, u="km")
    + " Who ran the farthest?",
]
RACE_VARIANT = RACE_TEMPLATE.format(
    "Eve", 4, "Joe", 7, "Kim", 9, "Lee", 1, "Pat", 11, u="km"
)
DENSE_CASES = {
    "other values": (
        DEAL_TEMPLATE.format(
            "Eve", 4, 15, "Joe", 7, 21, "Kim", 9, 40, u="lbs", c="euros"
        ),
        [(0, 27, True)],
    ),
    "inconsistent values": (
        DEAL_TEMPLATE.format("Eve", 4, 4, "Eve", 4, 4, "Eve", 4, 4, u="lbs", c="euros"),
        [],
    ),
    "windows of slots alone": (
        f"{RACE_VARIANT} Who ran the farthest?",
        [(1, 19, True)],
    ),
    "a table of the same shape": (f"{RACE_VARIANT} The race was held in the rain.", []),
    "literal words at another offset": (
        f"{RACE_VARIANT} It is not known who ran the farthest.",
        [],
    ),
}


@pytest.fixture(scope="module")
def findings_by_case(documents, table):
    """Search each case's text for the given benchmark items and return findings by case, omitting ``doc_id``."""

    def search_cases(cases: dict, item_texts: list[str]) -> dict[str, list[tuple]]:
        corpus_df = documents(enumerate(text for text, _ in cases.values()))
        matches = find_contamination(
            corpus_df, table("item_id long, text string", *enumerate(item_texts))
        ).collect()
        return {
            case: [row[1:] for row in matches if row.doc_id == doc_id]
            for doc_id, case in enumerate(cases)
        }

    return search_cases


@pytest.fixture(scope="module")
def dense_findings(findings_by_case):
    return findings_by_case(DENSE_CASES, DENSE_ITEMS)


@pytest.mark.parametrize("case", DENSE_CASES)
def test_parameter_dense_question_matches_on_full_alignment(dense_findings, case):
    assert dense_findings[case] == DENSE_CASES[case][1]


# Synthetic short questions and texts.
SHORT_ITEMS = [
    "What is 15 percent of 240 dollars?",
    "How many minutes are in 3.5 hours?",
    "Convert 5 km to miles.",
    "When was Mary Ann Lee born?",
    "What is 7 squared?",
]
SHORT_CASES = {
    "other numbers": (
        "Quiz. What is 20 percent of 310 dollars? Think first.",
        [(0, 7, True)],
    ),
    "every value replaced": ("What is 20 grams of 3 kg?", [(0, 7, True)]),
    "inconsistent values": ("What is 20 grams of 20 grams?", []),
    "eight words in seven tokens": (
        "so how many seconds are in two days, then?",
        [(1, 8, True)],
    ),
    "part of the template": ("how many seconds are in two of them?", []),
    "one literal word and unchanged values": (
        "Convert 12 km to miles.",
        [(2, 5, True)],
    ),
    "one literal word and nothing else": ("Allow 3 days to weeks for delivery.", []),
    "four tokens": ("When was Joe born?", [(3, 6, True)]),
    "as written": (SHORT_ITEMS[0], [(0, 7, False)]),
    "an item of four words": ("What is 9 squared?", []),
}


@pytest.fixture(scope="module")
def short_findings(findings_by_case):
    return findings_by_case(SHORT_CASES, SHORT_ITEMS)


@pytest.mark.parametrize("case", SHORT_CASES)
def test_short_question_matches_on_full_template(short_findings, case):
    assert short_findings[case] == SHORT_CASES[case][1]
