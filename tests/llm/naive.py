"""Brute-force reference implementations of the corpus operators, in plain Python."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(
                assignment_pattern, text.translate(ASCII_LOWERCASE_TABLE)
            )
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(" ".join(tokens[start : start + width]) for start in starts)


def links(
    shingle_sets: list[frozenset], percent: int = 80
) -> dict[tuple[int, int], float]:
    """Map each index pair in ``shingle_sets`` that is at least ``percent`` percent similar to its Jaccard similarity."""
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    }


def component_min_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def find_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return, for each text, the repeated byte spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    occurrences = defaultdict(list)
    for doc_index, data in enumerate(encoded):
        for start in range(len(data) - min_length + 1):
            occurrences[data[start : start + min_length]].append((doc_index, start))
    masks = [bytearray(len(data)) for data in encoded]
    for doc_index, start in (
        position
        for positions in occurrences.values()
        if len(positions) > 1
        for position in positions
    ):
        masks[doc_index][start : start + min_length] = b"x" * min_length
    return [
        (
            [run.span() for run in re.finditer(b"x+", mask)],
            bytes(b for b, masked in zip(data, mask, strict=True) if not masked),
        )
        for data, mask in zip(encoded, masks, strict=True)
    ]


def normalize_text(text: str | None) -> str:
    runs = groupby(text or "", str.isalnum)
    return "".join(
        "".join(char.lower()[0] for char in run) if is_word else " "
        for is_word, run in runs
    ).lstrip(" ")


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
