"""The benchmark items in these tests are synthetic."""

import random

import pytest

from starsift.llm import decontamination
from starsift.llm.decontamination import (
    BenchmarkBlock,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm import naive
from tests.llm.samples import documents, make_document_rows, prose
from tests.samples import make_df

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def brute_force_matches(items, text, rule):
    """Return the matches found by aligning every passage of every item against the whole of ``text``."""
    text, matches = naive.normalize_text(text), []
    for item_id, item in enumerate(items):
        match_distances, num_passages = [], 0
        for length in {
            min(len(item), chars)
            for chars in (rule.passage_chars, rule.long_passage_chars)
        }:
            max_edits = length * rule.edit_percent // 100
            start = 0
            num_passages += len(item) - length + 1
            while start + length <= len(item):
                distance = naive.substring_edit_distance(
                    item[start : start + length], text
                )
                match_distances += [distance] * (distance <= max_edits)
                # Safe to skip ahead: shifting by one character lowers the edit distance by at most one.
                start += max(distance - max_edits, 1)
        if match_distances:
            matches.append(
                (item_id, min(match_distances), len(match_distances) / num_passages)
            )
    return matches


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(96), MatchRule(96, 25, 5), MatchRule(96, 0, 5)]
)
def test_candidate_filter_has_no_false_negatives(rule, monkeypatch):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    rng = random.Random(0)
    items = [
        naive.normalize_text(prose(i, 20))[: rng.randint(22, 96)].strip()
        for i in range(6)
    ] + ["ab" * 20]
    texts = [
        f"{prose(i + 0.1, i % 3)} {apply_random_edits(rng.choice(items), rng.randrange(14), rng)} {prose(i + 0.2, i % 4)}"
        for i in range(70)
    ]
    actual = BenchmarkBlock(list(enumerate(items)), rule).matches(texts)
    expected = [brute_force_matches(items, text, rule) for text in texts]
    assert [sorted(matches) for matches in actual] == expected
    assert 0 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(30, 20, 5, 50)])
def test_edited_excerpts_of_long_items_match_brute_force(rule, monkeypatch):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    monkeypatch.setattr(decontamination, "BANDS_AT_ONCE", 300)
    rng = random.Random(1)
    items = [naive.normalize_text(prose(i, 35)).strip() for i in range(3)] + [
        "abc" * 45
    ]
    excerpts = [
        rng.choice(items)[rng.randrange(70) :][: rng.randint(45, 130)]
        for _ in range(40)
    ]
    texts = [
        f"{prose(i + 0.1, i % 3)} {apply_random_edits(text, rng.randrange(16), rng)}"
        for i, text in enumerate(excerpts)
    ]
    actual = BenchmarkBlock(list(enumerate(items)), rule).matches(texts)
    assert [sorted(matches) for matches in actual] == [
        brute_force_matches(items, text, rule) for text in texts
    ]
    assert any(actual)


@pytest.mark.parametrize("length", [60, 96, 110])
def test_finds_excerpt_at_every_offset(length):
    item = naive.normalize_text(prose("quoted", 70)).strip()
    texts = [
        f"{prose(offset, 8)} {item[offset : offset + length]} {prose(-offset, 8)}"
        for offset in range(len(item) - length + 1)
    ]
    actual = BenchmarkBlock([(7, item)], MatchRule()).matches(texts)
    assert [[match[:2] for match in matches] for matches in actual] == [[(7, 0)]] * len(
        texts
    )


def test_long_passage_tolerates_more_edits_than_short_passages():
    item = naive.normalize_text(prose("bridged", 40)).replace(" ", "")[:96]
    texts = [
        item[:43] + "9" * num_edits + item[43 + num_edits :] for num_edits in (9, 10)
    ]
    actual = BenchmarkBlock([(7, item)], MatchRule()).matches(texts)
    assert [[match[:2] for match in matches] for matches in actual] == [[(7, 9)], []]


def test_matches_do_not_cross_document_boundaries():
    item = prose(0, 16)
    assert BenchmarkBlock([(0, item)], MatchRule()).matches([item[:40], item[40:]]) == [
        [],
        [],
    ]


@pytest.mark.parametrize("block_chars", [400, 10**6])
def test_detects_exact_reformatted_and_partial_copies(spread_spark, block_chars):
    short_item = prose("short", 15)
    long_item = prose("long", 150)
    items = [
        (7, short_item),
        (7, short_item),
        (8, long_item),
        (None, prose("nameless", 15)),
        (9, None),
        (10, "one"),
        (11, ""),
    ]
    benchmark_df = make_df(spread_spark, items, ITEMS_SCHEMA)
    clean_rows = make_document_rows(
        [prose(0, 80), prose(1, 60_000), f"{prose(2, 20)} {short_item[:30]}"]
    )
    contaminated = {
        (20, f"{prose(3, 60_000)} {short_item}"): [7],
        (21, short_item.upper().replace(" ", "!!\n ")): [7],
        (22, f"{long_item[200:380]} {prose(4, 20)} {short_item}"): [7, 8],
        (None, prose("nameless", 15)): [None],
    }
    docs_df = documents(spread_spark, [*clean_rows, *contaminated, *contaminated])
    result_df = find_contamination(docs_df, benchmark_df, block_chars=block_chars)
    expected = [
        (row[0], row in contaminated, contaminated.get(row, []))
        for row in [*clean_rows, *contaminated, *contaminated]
    ]
    assert_same_rows(
        result_df.select("doc_id", "contaminated", "matches.item_id"), expected
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df, block_chars=block_chars),
        documents(spread_spark, clean_rows),
    )


def test_empty_inputs(spark):
    docs_df = documents(spark, make_document_rows(["text"]))
    assert_same_rows(
        drop_contaminated(docs_df, make_df(spark, [], ITEMS_SCHEMA)), docs_df
    )
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, [(1, prose(0, 30))], ITEMS_SCHEMA)
        ).collect()
        == []
    )
