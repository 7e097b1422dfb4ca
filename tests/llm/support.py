"""Synthetic text generators and brute-force reference implementations of the operators."""

import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from random import Random

DOC_SCHEMA = "doc_id bigint, text string"


def generate_text(random: Random, n_words: int) -> str:
    return " ".join(f"w{random.randrange(50_000)}" for _ in range(n_words))


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = random.randrange(len(words))
        words[i : i + 1] = random.choice(
            [[generate_text(random, 1)], [], [words[i], generate_text(random, 1)]]
        )
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to its connected component using an all-pairs search."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
