"""Tests that decontamination detects benchmark questions with substituted values, not near misses."""

import random
import re

import pytest

from remitweave.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from remitweave.llm.jobs import benchmark_contamination, read_table
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_text

ITEMS_SCHEMA = "item_id long, text string"

# Synthetic question, not taken from a real benchmark.
QUESTION_TEMPLATE = (
    "{0} cycles {3} {5} to the market, and {1} walks {4} {5} to the same place. "
    "Afterwards {2} rides home along the river. How much farther does {0} travel than {1}?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Mia", "Tom", "Mia", "12", "3", "miles")

CASES = {
    "copied": (ORIGINAL, True),
    "in capitals": (ORIGINAL.upper(), True),
    "in lower case without marks": (re.sub(r"\W+", "\n", ORIGINAL.lower()), True),
    "other values": (
        QUESTION_TEMPLATE.format("Omar", "Zoé", "Omar", "1,250.5", "seven", "km"),
        True,
    ),
    "values of several words": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Jean-Luc Roy", "Mary Ann", "twenty-five", "2 hundred", "km"
        ),
        True,
    ),
    "long names that do not recur": (
        "Mary Ann cycles 5 km to the market, and Jo Roy walks 2 feet to the same place. Afterwards "
        "Cy Fox rides home along the river. How much farther does Eve Li travel than Kim Oh?",
        False,
    ),
    "a word added": (
        ORIGINAL.replace("same", "very same").replace("much", "very much"),
        True,
    ),
    "a long part": (ORIGINAL[:80], True),
    "names that do not recur": (
        "Omar cycles 5 km to the market, and Ida walks 2 feet to the same place. "
        "Afterwards Ben rides home along the river. How much farther does Eve travel than Kim?",
        False,
    ),
    "one name for two people": (
        QUESTION_TEMPLATE.format("Omar", "Omar", "Ida", "5", "2", "km"),
        False,
    ),
    "words where values were": (
        QUESTION_TEMPLATE.format("one", "who", "it", "far", "on", "out"),
        False,
    ),
    "a short phrase": ("Ben rides home along the river. How much fun!", False),
    "unrelated": (generate_text(0, 40), False),
}


@pytest.fixture(scope="module")
def report(spark):
    rows = enumerate(
        f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"
        for text, _ in CASES.values()
    )
    benchmark = documents(
        spark, [(41, ORIGINAL), (42, generate_text("item", 30))], ITEMS_SCHEMA
    )
    report_rows = (
        contamination_report(documents(spark, rows), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(CASES, report_rows, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_classifies_question_variants(report, case):
    expected = (True, 1, 41) if CASES[case][1] else (False, 0, None)
    assert (
        report[case].contaminated,
        report[case].n_items,
        report[case].item_id,
    ) == expected


def test_counts_changed_slots(report):
    assert (report["copied"].coverage, report["copied"].changed_slots) == (1, 0)
    assert (report["other values"].coverage, report["other values"].changed_slots) == (
        1,
        9,
    )


def test_rejects_full_template_match_with_inconsistent_slots(spark):
    docs = documents(
        spark, [(1, f"Three words first. {CASES['names that do not recur'][0]}")]
    )
    match = find_benchmark_matches(
        docs, documents(spark, [(41, ORIGINAL)], ITEMS_SCHEMA)
    ).first()
    assert (match.coverage, match.slot_consistency, match.first_word) == (1, 0, 3)
    assert not match.contaminated


def test_handles_edge_case_inputs_and_skewed_matches(wide_spark):
    sums = "2 + 3 = 5, 7 + 8 = 15, 1 + 9 = 10"
    short = "what colour is a ripe plum"
    items = [
        (1, ORIGINAL),
        (1, ORIGINAL),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, short),
        (6, sums),
    ]
    contaminated = [
        (n, f"{generate_text(n, 20)} {ORIGINAL} {ORIGINAL}") for n in range(10)
    ]
    contaminated += [
        (None, ORIGINAL),
        (908, f"So, {short}?"),
        *[(20, f"Sums: {sums}")] * 2,
    ]
    clean = [*edge_case_rows(), (21, "4 + 4 = 8, 6 + 1 = 7, 2 + 9 = 11")]
    docs = documents(wide_spark, contaminated + clean).selectExpr(
        "*", "'mine' AS text_key"
    )
    benchmark = documents(wide_spark, items, ITEMS_SCHEMA)

    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        (*row, "mine") for row in clean
    )
    item_counts = contamination_report(docs, benchmark).select("doc_id", "n_items")
    assert to_multiset(item_counts) == to_multiset(
        [(i, 1) for i, _ in contaminated] + [(i, 0) for i, _ in clean]
    )


def test_multiword_slots_match_single_words_and_respect_item_boundaries(spark):
    question = "Ann Lee gave twenty-five apples to Bo Diaz, so who thanks Ann Lee"
    texts = ["Raj gave 7 apples to Cy, so who thanks Raj", f"Quiz {question} Next Page"]
    docs = documents(spark, enumerate(texts))
    matches = find_benchmark_matches(
        docs, documents(spark, [(1, question)], ITEMS_SCHEMA)
    )
    assert to_multiset(
        matches["doc_id", "contaminated", "changed_slots"]
    ) == to_multiset([(0, 1, 4), (1, 1, 0)])


def test_boilerplate_alone_yields_no_candidate_pairs_or_contamination(wide_spark):
    phrase = "which of the following is the most likely cause of"
    preamble = generate_text("preamble", 17)
    items = [(n, f"{phrase} topic{n} {generate_text(n, 4)}") for n in range(60)]
    items += [
        (n, f"{preamble} topic{n} {generate_text(n, 20)}") for n in range(100, 120)
    ]
    rows = [
        (n, f"{generate_text(-n, 20)} {phrase} rain. {preamble}") for n in range(1, 90)
    ]
    rows += [
        (None, items[3][1]),
        (200, f"{items[5][1]}. {items[6][1]}"),
        (201, items[60][1]),
    ]
    rows += [
        (202, f"{preamble} topic101 and more"),
        (203, items[62][1].removeprefix(preamble)),
    ]
    docs = documents(wide_spark, rows)
    benchmark = documents(wide_spark, items, ITEMS_SCHEMA)

    pairs = find_benchmark_matches(docs, benchmark)["doc_id", "item_id", "contaminated"]
    contaminated_pairs = [(None, 3), (200, 5), (200, 6), (201, 100), (203, 102)]
    assert to_multiset(pairs) == to_multiset(
        [(202, 101, False), *((*pair, True) for pair in contaminated_pairs)]
    )


def test_flags_shared_passage_but_not_shared_instruction(spark):
    instruction = generate_text("instruction", 17)
    passage = generate_text("passage", 80)
    stem = generate_text("stem", 25)
    items = [(n, f"{instruction} topic{n} {generate_text(n, 9)}") for n in (1, 2)]
    items += [(n, f"{passage} topic{n} {generate_text(n, 9)}") for n in (3, 4, 5)]
    items += [(6, f"{stem} more"), (7, f"{stem} less")]
    cases = {instruction: 0, items[0][1]: 1, passage: 3, stem: 2}
    docs = documents(
        spark, enumerate(f"{generate_text(-1, 20)} {text}" for text in cases)
    )
    result = contamination_report(docs, documents(spark, items, ITEMS_SCHEMA))
    assert to_multiset(result["doc_id", "n_items"]) == to_multiset(
        enumerate(cases.values())
    )


def test_boilerplate_only_item_requires_full_match(spark):
    preamble = generate_text("preamble", 17)
    items = [
        (0, preamble),
        *((n, f"{preamble} topic{n} {generate_text(n, 9)}") for n in range(1, 30)),
    ]
    docs = documents(spark, enumerate([preamble, preamble.rpartition(" ")[0]]))
    result = contamination_report(docs, documents(spark, items, ITEMS_SCHEMA))
    assert to_multiset(result["doc_id", "n_items", "item_id"]) == to_multiset(
        [(0, 1, 0), (1, 0, None)]
    )


def test_handles_short_items_unsegmented_text_and_ties(spark):
    # Synthetic questions, not taken from a real benchmark.
    chinese = (
        "小明有12个苹果，他给了小红5个，又从商店买了8个，请问小明现在一共有多少个苹果？"
    )
    english = "Mary Ann gave twenty-five apples to Bo Diaz"
    benchmark = documents(
        spark, [(1, "Who wrote Moby Dick?"), (3, chinese), (2, english)], ITEMS_SCHEMA
    )
    cases = {
        "Quiz: who wrote MOBY DICK? Who wrote Moby Dick!": (0, None, 1),
        "Who wrote Oliver Twist?": (0, None, 0),
        f"今天的题目{chinese}答案如下": (1, 3, 0),
        chinese.replace("12", "40").replace("5", "7"): (1, 3, 0),
        f"{chinese} {english}": (2, 2, 0),
        "Raj gave 7 apples to Cy": (1, 2, 0),
    }
    docs = documents(spark, enumerate(cases))
    result = contamination_report(docs, benchmark).sort("doc_id")
    assert result["n_items", "item_id", "n_short_items"].collect() == list(
        cases.values()
    )
    strict_result = drop_contaminated(
        docs, benchmark, MatchConfig(short_items_count=True)
    )
    assert [row.doc_id for row in strict_result.collect()] == [1]


def test_matches_brute_force_template_search_on_random_items(spark):
    rng = random.Random(7)
    values = {
        "name": ["Mia", "Mary Ann", "Jean-Luc Roy", "Omar", "Bo Diaz"],
        "number": ["7", "twenty-five", "3 million", "1,250.5", "forty"],
        "unit": ["km", "miles", "hours", "kg", "euros"],
    }

    def fill_template(template):
        sampled = {kind: rng.sample(options, 2) for kind, options in values.items()}
        return " ".join(
            sampled[kind][n] if kind in values else kind for kind, n in template
        )

    def compile_pattern(template):
        slot_patterns = {
            kind: f"(?:{'|'.join(map(re.escape, options))})"
            for kind, options in values.items()
        }
        return re.compile(
            rf"\b{' '.join(slot_patterns.get(kind, kind) for kind, _ in template)}\b"
        )

    def generate_term(item, position):
        is_slot = (item + position) % 2 and item > 1 and rng.random() < 0.7
        return (
            rng.choice([*values]) if is_slot else f"w{item}x{position}"
        ), rng.randrange(2)

    templates = {
        item: [generate_term(item, position) for position in range(item // 2 + 1)]
        for item in range(60)
    }
    items = {item: fill_template(template) for item, template in templates.items()}
    texts = [
        *items.values(),
        *map(fill_template, templates.values()),
        generate_text(1, 50),
    ]
    texts = [
        f"{generate_text(n, 5)} {text} {generate_text(-n, 5)}"
        for n, text in enumerate(texts)
    ]

    def occurs_in(item, text):
        if len(templates[item]) >= 5:
            return compile_pattern(templates[item]).search(text)
        return f" {items[item]} " in text

    expected = {
        (n, item)
        for n, text in enumerate(texts)
        for item in items
        if occurs_in(item, text)
    }
    input_dfs = documents(spark, enumerate(texts)), documents(
        spark, items.items(), ITEMS_SCHEMA
    )
    matches = find_benchmark_matches(*input_dfs).filter("contaminated OR is_short")
    assert (
        set(to_multiset(matches["doc_id", "item_id"])) == expected
        and len(expected) > 100
    )


def make_mean_question(values):
    """Build a synthetic benchmark question asking for the mean of the given values."""
    *leading, last = values
    return f"What is the mean of {', '.join(map(str, leading))} and {last}?"


def test_detects_mostly_numeric_question_with_substituted_numbers(wide_spark):
    items = [(1, make_mean_question(range(12, 34, 3)))]
    number_words = [
        f"forty-{digit}" for digit in "one two three four five six seven eight".split()
    ]
    texts = [
        make_mean_question(range(50, 58)),
        make_mean_question(number_words),
        items[0][1],
    ]
    docs = documents(
        wide_spark, enumerate(f"Ann Lee {generate_text(1, 9)} {text}" for text in texts)
    )
    result = contamination_report(docs, documents(wide_spark, items, ITEMS_SCHEMA))
    assert to_multiset(
        result["doc_id", "contaminated", "coverage", "changed_slots"]
    ) == to_multiset([(0, True, 1, 8), (1, True, 1, 8), (2, True, 1, 0)])


def test_number_list_matches_only_when_contiguous_with_question(spark):
    table = " ".join(map(str, range(100, 3000)))
    cases = {
        make_mean_question(range(50, 74)): True,
        make_mean_question(range(50, 74)).replace("62", "then 62"): True,
        table: False,
        f"What is the mean of 3, 4, 5? {generate_text(1, 30)} {table}": False,
        "What is the mean of 51, 52, 53, 54, 55, 56, 57, 58, 59, 60?": False,
        " ".join(map(str, range(1, 32))): False,
    }
    benchmark = documents(
        spark, [(1, make_mean_question([*range(1, 9), *range(80, 96)]))], ITEMS_SCHEMA
    )
    result = contamination_report(documents(spark, enumerate(cases)), benchmark)
    assert to_multiset(result["doc_id", "contaminated"]) == to_multiset(
        enumerate(cases.values())
    )


def test_matches_boilerplate_combined_with_number_list(spark):
    items = [(n, make_mean_question(range(10 * n, 10 * n + 8))) for n in range(40)]
    docs = documents(spark, [(None, make_mean_question(range(900, 908)))])
    assert (
        contamination_report(docs, documents(spark, items, ITEMS_SCHEMA))
        .first()
        .n_items
        == 40
    )


def test_duplicate_items_are_matched_once_but_all_counted(spark):
    docs = documents(spark, [(1, ORIGINAL)])
    benchmark = documents(spark, [(n, ORIGINAL) for n in range(5, 505)], ITEMS_SCHEMA)
    assert find_benchmark_matches(docs, benchmark).count() == 1
    assert contamination_report(docs, benchmark)["n_items", "item_id"].first() == (
        500,
        5,
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [(1, ORIGINAL)])
    assert to_multiset(
        drop_contaminated(docs, documents(spark, [], ITEMS_SCHEMA))
    ) == to_multiset(docs)


def test_job_flags_exactly_the_documents_containing_an_item(spark, medium_tables):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item.text)
        for item in read_table(spark, medium_tables, "benchmark").collect()
    ]
    texts = {
        doc.doc_id: normalize(doc.text)
        for doc in read_table(spark, medium_tables).collect()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flags = benchmark_contamination(spark, medium_tables).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(flags) == to_multiset(expected)
