"""Random name generation and a naive Jaro-Winkler reference implementation for fuzzy matching tests."""

import itertools
import random


def random_names(count: int, alphabet: str, max_length: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def reference_jaro_winkler(a: str, b: str) -> float:
    match_window, matched_indices = max(max(len(a), len(b)) // 2 - 1, 0), []
    for pos, char in enumerate(a):
        matched_indices += [
            j
            for j in range(len(b))
            if abs(j - pos) <= match_window
            and b[j] == char
            and j not in matched_indices
        ][:1]
    if not matched_indices:
        return 0.0
    matches = len(matched_indices)
    transpositions = (
        sum(b[i] != b[j] for i, j in zip(matched_indices, sorted(matched_indices))) // 2
    )
    jaro = (
        matches / len(a) + matches / len(b) + (matches - transpositions) / matches
    ) / 3
    prefix_length = len(
        list(itertools.takewhile(lambda pair: pair[0] == pair[1], zip(a[:4], b[:4])))
    )
    return jaro + prefix_length * 0.1 * (1 - jaro) if jaro > 0.7 else jaro
