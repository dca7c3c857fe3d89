"""Test that verbatim and parameter-substituted benchmark items are found without false positives."""

import random

import pytest

from roadtick.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from roadtick.toolkit import joins
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"

# Synthetic question written for these tests.
_QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to school and {3} walks {4} {5}. If {6} then meets {7} at the gate, how "
    "many {8} has {9} walked beyond the distance that {10} has covered?"
)


def question(
    name_a: str, name_b: str, unit: str, distance_a: str, distance_b: str
) -> str:
    return _QUESTION_TEMPLATE.format(
        name_a,
        distance_a,
        unit,
        name_b,
        distance_b,
        unit,
        name_a,
        name_b,
        unit,
        name_a,
        name_b,
    )


ORIGINAL_QUESTION = question("Ann", "Bob", "miles", "5", "3")
SHORT_QUESTION = "which river runs through old town"
ARITHMETIC_QUESTION = "12 + 345 * 6 - 78 / 9 + 10 * 11 - 13 = ?"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, ARITHMETIC_QUESTION),
        (4, None),
        (5, ""),
        (6, "ka lo"),
    ]
    return with_conflicting_columns(create_df(spark, ITEM_SCHEMA, items))


def test_detects_copies_and_consistent_substitutions_without_false_positives(
    spark, benchmark
):
    inconsistent_values = (
        "Al",
        "1",
        "km",
        "Bo",
        "2",
        "hours",
        "Cy",
        "Di",
        "euros",
        "Ed",
        "Flo",
    )
    passages = {
        "copy": ORIGINAL_QUESTION,
        "swapped": question("Mary Jane", "Émile", "km", "1,200.5", "twenty five"),
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", "\n "),
        "edited": ORIGINAL_QUESTION.replace("at the gate", "right at the big gate"),
        "short": SHORT_QUESTION,
        "sums": ARITHMETIC_QUESTION,
        "inconsistent": _QUESTION_TEMPLATE.format(*inconsistent_values),
        "phrase": "walked beyond the distance that Bob has covered",
        "other sums": ARITHMETIC_QUESTION.replace("1", "2").replace("9", "4"),
    }
    case_names = list(passages)
    rows = [
        (n, f"{generate_text(n)}. {passages[name]} {generate_text(-n)}", None)
        for n, name in enumerate(case_names)
    ]
    leaks = collect_rows(
        find_leaks(documents(spark, rows), benchmark).drop("matched_tokens")
    )
    leaks_by_case = {
        case_names[doc_id]: (item_id, coverage == 1, changed_slots)
        for doc_id, item_id, coverage, changed_slots in leaks
    }
    assert len(leaks) == len(leaks_by_case)
    assert leaks_by_case == {
        "copy": (1, True, 0),
        "swapped": (1, True, 11),
        "shouted": (1, True, 0),
        "edited": (1, False, 0),
        "short": (2, True, 0),
        "sums": (3, True, 0),
    }


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_ROW_LIMIT])
def test_detects_substitutions_in_slot_heavy_items(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    original_numbers, new_numbers = (
        ", ".join(map(str, range(start, start + 20))) for start in (10, 50)
    )
    # Synthetic questions and passages written for this test.
    items = [
        "Ann walks 5 miles and Bob walks 3 miles in 2 hours. How far?",
        "Ann: 5 miles, Bob: 3 miles, Cy: 9 miles, who won?",
        f"sort {original_numbers}",
        original_numbers,
    ]
    passages = {
        "swapped": "Tom walks 7 km and Sue walks 4 km in 6 days. How far?",
        "cut short": "Tom walks 7 km and Sue walks 4 km in 6 days.",
        "two words": "Tom: 7 km, Sue: 4 km, Al: 1 km, who won?",
        "long list": f"sort {new_numbers}",
        "inconsistent": "Tom walks 7 km and Tom walks 7 days in 7 euros. How far?",
        "inconsistent list": f"sort {new_numbers[:28]}{'1, ' * 13}",
        "other words": "Tom: 7 km, Sue: 4 km, Al: 1 km, who knew?",
        "bare list": new_numbers,
    }
    case_names = list(passages)
    rows = [
        (n, f"{generate_text(n)}. {passages[name]} {generate_text(-n)}", None)
        for n, name in enumerate(case_names)
    ]
    leaks = find_leaks(
        documents(spark, rows * 2),
        create_df(spark, ITEM_SCHEMA, list(enumerate(items))),
    )
    assert_same_rows(
        [(case_names[doc_id], *rest) for doc_id, *rest in collect_rows(leaks)],
        [
            ("swapped", 0, 14, 1.0, 8),
            ("cut short", 0, 12, 12 / 14, 8),
            ("two words", 1, 11, 1.0, 9),
            ("long list", 2, 21, 1.0, 20),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_ROW_LIMIT])
def test_excerpt_overlap_matches_brute_force_search(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rng = random.Random(4)
    items = [
        generate_text(seed, rng.randint(9, 40), "bb").split() for seed in range(12)
    ]
    texts = []
    for seed in range(80):
        start = rng.randint(0, 8)
        excerpt = rng.choice(items)[start : start + rng.randint(5, 25)]
        texts.append(
            generate_text(seed, seed % 4).split()
            + excerpt
            + generate_text(-seed, 9).split()
        )

    expected = []
    for doc_id, text in enumerate(texts):
        ngrams = [text[start : start + 8] for start in range(len(text) - 7)]
        for item_id, item in enumerate(items):
            match_starts = [
                start
                for start in range(len(item) - 7)
                if item[start : start + 8] in ngrams
            ]
            matched_tokens = len(
                {start + offset for start in match_starts for offset in range(8)}
            )
            if matched_tokens >= 13 or matched_tokens / len(item) >= 0.6:
                expected.append((doc_id, item_id, matched_tokens))

    docs = documents(
        spark, [(doc_id, " ".join(text), None) for doc_id, text in enumerate(texts)]
    )
    benchmark = create_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    assert 20 < len(expected) < 70
    assert_same_rows(
        find_leaks(docs, benchmark).drop("coverage", "changed_slots"), expected
    )


def test_flags_edge_case_rows_only_if_they_contain_a_benchmark_item(spark, benchmark):
    clean_rows = make_document_rows(20) + make_edge_case_rows()
    contaminated_rows = [
        (None, ORIGINAL_QUESTION, None),
        (6, SHORT_QUESTION, None),
        (30, f"{generate_text(1, 90_000)} {SHORT_QUESTION}", None),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows * 2)
    )
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.columns == docs.columns
    assert_same_rows([row[:3] for row in collect_rows(decontaminated_df)], clean_rows)
    assert_same_rows(
        contamination_report(docs, benchmark).select(
            "doc_id", "contaminated", "items", "item_id"
        ),
        [(row[0], False, 0, None) for row in clean_rows]
        + [(None, True, 1, 1), (6, True, 1, 2), (30, True, 1, 2)] * 2,
    )


def test_does_not_match_across_document_boundaries(spark, benchmark):
    docs = documents(
        spark,
        [(1, SHORT_QUESTION[:16], None), (2, SHORT_QUESTION[16:], None)],
        partitions=1,
    )
    assert find_leaks(docs, benchmark).isEmpty()


def test_report_breaks_ties_by_lowest_item_id(spark):
    duplicate_items = create_df(
        spark, ITEM_SCHEMA, [(9, SHORT_QUESTION), (8, SHORT_QUESTION)]
    )
    report = contamination_report(
        documents(spark, [(1, SHORT_QUESTION, None)]), duplicate_items
    )
    assert collect_rows(report) == [(1, True, 2, 8, 1.0, 0)]


def test_handles_empty_inputs(spark, benchmark):
    assert contamination_report(documents(spark, []), benchmark).isEmpty()
    docs = documents(spark, make_document_rows(5))
    assert_same_rows(drop_contaminated(docs, create_df(spark, ITEM_SCHEMA, [])), docs)
