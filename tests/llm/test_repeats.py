import os
import random

import numpy as np
import pytest

from starsift.llm import repeats
from starsift.llm.collection_bwt import SENTINEL, CollectionBwt, longest_repeats
from tests.compare import assert_same_rows
from tests.llm import naive
from tests.llm.samples import documents, make_document_rows, prose, replace_random_words


def random_strings(seed):
    rng = random.Random(seed)
    return [
        bytes(rng.choices(b"\x00ab", k=rng.randint(1, 40)))
        for _ in range(rng.randint(1, 12))
    ] * (1 + seed % 2)


@pytest.mark.parametrize("seed", range(20))
def test_insert_column_builds_bwt_and_lcp_array(seed):
    strings = random_strings(seed)
    collection = CollectionBwt(strings)
    cells = collection.empty_table()
    for column in reversed(range(collection.width)):
        cells = collection.insert_column(cells, column)

    suffixes = sorted(
        (text[offset:], i, offset)
        for i, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    assert (cells[:-1] & 0xFF).tolist() == [
        strings[i][offset - 1] if offset else SENTINEL for _, i, offset in suffixes
    ]
    expected_lcp = [
        len(os.path.commonprefix([a[0], b[0]]))
        for a, b in zip([(b"",), *suffixes], suffixes, strict=False)
    ]
    assert (cells[:-1] >> 8).tolist() == expected_lcp


def test_longest_repeats_handles_multiple_collections_and_removes_temp_files(tmp_path):
    groups = [random_strings(seed) for seed in range(5)]
    results = list(
        longest_repeats(
            [CollectionBwt(strings) for strings in groups], tmp_path.as_uri()
        )
    )
    for strings, repeat_lengths in zip(groups, results, strict=True):
        suffixes = {
            (i, offset): text[offset:]
            for i, text in enumerate(strings)
            for offset in range(len(text))
        }
        expected = np.zeros_like(repeat_lengths)
        for pos, suffix in suffixes.items():
            others = (
                other for other_pos, other in suffixes.items() if other_pos != pos
            )
            expected[pos] = max(
                (len(os.path.commonprefix([suffix, other])) for other in others),
                default=0,
            )
        assert np.array_equal(repeat_lengths, expected)
    assert list(tmp_path.iterdir()) == []


def corpus():
    """Return rows with exact and near duplicates, 399- and 400-byte passages, self-repeating text, and a high-frequency line."""
    passage, line = (
        prose(seed, 200).encode("ascii", "ignore").decode()
        for seed in ("passage", "line")
    )
    return make_document_rows(
        [
            *(
                replace_random_words(prose(0, 600), num_edits, num_edits)
                for num_edits in (0, 0, 1, 3, 9)
            ),
            *(
                f"<{passage[:400]}>",
                f"[{passage[:400]}]",
                f"({passage[300:699]})",
                f"/{passage[300:699]}/",
            ),
            *(
                f"é{passage[450:860]}é",
                f"ĩ{passage[450:860]}è",
                passage[:200],
                passage[200:400],
            ),
            *(
                f"{prose(i + 0.1, 30)}{i % 7 * 'ab'}{line[:392]}{i % 3}.....{prose(i + 0.2, 30)}"
                for i in range(40)
            ),
            *(
                "y" * 400,
                "z" * 401,
                "abc" * 300,
                prose(1, 90) + " - " + prose(1, 90),
                prose(2, 60_000) + line,
            ),
        ]
    )


def check(spark, rows, min_bytes):
    results = repeats.remove_repeats(documents(spark, rows), min_bytes).collect()
    expected = zip(
        rows,
        naive.find_repeated_spans([text for _, text in rows], min_bytes),
        strict=True,
    )
    assert_same_rows(
        [
            (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
            for row in results
        ],
        [
            (doc_id, len((text or "").encode()), *removal)
            for (doc_id, text), removal in expected
        ],
    )


@pytest.mark.parametrize(
    ("count", "min_bytes"), [(None, 400), (20, 50), (20, 1000), (3, 3), (0, 400)]
)
def test_remove_repeats_matches_brute_force(
    count, min_bytes, request, side_by_side, spark
):
    side_by_side(
        request, lambda count, min_bytes: check(spark, corpus()[:count], min_bytes)
    )


def test_oversized_buckets_are_repartitioned(spread_spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BUCKET", 20)
    check(spread_spark, corpus(), 400)


def test_anchor_hash_collisions_are_not_reported_as_repeats(spark, monkeypatch):
    original_cut = repeats._cut

    def cut_with_hash_collisions(batches, min_bytes, flank):
        for batch in original_cut(batches, min_bytes, flank):
            yield batch.set_column(
                batch.schema.get_field_index("anchor"),
                "anchor",
                np.zeros(len(batch), np.int64),
            )

    monkeypatch.setattr(repeats, "_cut", cut_with_hash_collisions)
    text = prose("collision", 200).encode("ascii", "ignore").decode()[:400]
    check(
        spark,
        list(enumerate(text[:200] + middle + text[201:] for middle in "1233")),
        400,
    )
