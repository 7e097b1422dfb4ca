"""Compute MinHash signatures of word shingles and verify candidate pairs within each tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from reelgauge.llm.hashing import chain_hashes, hash_words, lengths_to_offsets
from reelgauge.llm.workers import as_tuples

SKETCH_SCHEMA = (
    "n_shingles bigint, set_digest binary, signature array<bigint>, marks binary"
)
_SHINGLE_BATCH_SIZE = 2048
_COORDINATE_BATCH_SIZE = 64


@dataclass(frozen=True)
class MinHash:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Each shingle has ``shingle_words`` words. The false negative rate is at most ``miss_rate`` at the
    threshold, and much lower for more similar pairs. There are no false positives.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def min_matches(self) -> int:
        """The most matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.n_coordinates, self.similarity
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return max(sum(probability <= self.miss_rate for probability in cdf), 1)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes; a short text is one shingle."""
        hashes, counts = hash_words(pc.ascii_lower(texts))
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            width = min(self.shingle_words, end - start)
            shingles = np.zeros(end - start - width + 1 if width else 0, np.uint64)
            for offset in range(start, start + width):
                shingles = chain_hashes(
                    shingles, hashes[offset : offset + len(shingles)]
                )
            shingles.sort()
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``SKETCH_SCHEMA`` fields for each text.

        Each signature coordinate holds the shingle with the minimum hash. ``marks`` keeps one byte
        per coordinate, which may overcount collisions but never undercounts them.
        """
        rng = np.random.RandomState(0)
        multipliers = (
            rng.randint(2**32, size=(self.n_coordinates, 1), dtype=np.uint32) | 1
        )
        sizes, digests, signatures = [], [], []
        for shingles in self.shingle_sets(texts):
            min_shingles = shingles[:0]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                candidates = np.concatenate(
                    [min_shingles, shingles[start : start + _SHINGLE_BATCH_SIZE]]
                )
                min_shingles = candidates[
                    (multipliers * candidates.astype(np.uint32)).argmin(axis=1)
                ]
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()))
            signatures.append(min_shingles.view(np.int64))
        fingerprints = [
            (signature >> 32).astype(np.uint8).tobytes() for signature in signatures
        ]
        columns = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_digest": pa.array(digests, pa.binary()),
            "signature": pa.array(signatures, pa.list_(pa.int64())),
            "marks": pa.array(fingerprints, pa.binary()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def count_collisions(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each tile's nodes that are in a pair reaching ``min_matches``, with their candidates.

        A pair is pruned as soon as too many coordinates differ, or if its set sizes alone rule it
        out. Candidates are ordered by descending collision count.
        """
        max_mismatches = self.n_coordinates - self.min_matches
        threshold = Fraction(str(self.similarity))
        for tile, members in groupby(rows, itemgetter(0)):
            _, nodes, components, doc_keys, fingerprints, *numeric_cols = zip(*members)
            is_probe, ranks, sizes = map(np.array, numeric_cols)
            fingerprints = np.frombuffer(b"".join(fingerprints), np.uint8).reshape(
                len(nodes), -1
            )
            size_mask = (
                sizes[:, None] * threshold.denominator >= sizes * threshold.numerator
            )
            left, right = np.nonzero(
                is_probe[:, None] & ~is_probe & (ranks[:, None] < ranks)
            )
            mismatches = np.where(
                size_mask[left, right] & size_mask[right, left], 0, self.n_coordinates
            )
            for start in range(0, self.n_coordinates, _COORDINATE_BATCH_SIZE):
                block = fingerprints[:, start : start + _COORDINATE_BATCH_SIZE]
                mismatches += (block[left] != block[right]).sum(axis=1)
                is_candidate = mismatches <= max_mismatches
                left, right, mismatches = (
                    left[is_candidate],
                    right[is_candidate],
                    mismatches[is_candidate],
                )

            # A node may appear in a tile as both a probe and a target, but is emitted only once.
            candidates = {nodes[member]: [] for member in (*left, *right)}
            for pair in mismatches.argsort().tolist():
                candidates[nodes[left[pair]]].append(nodes[right[pair]])
            for node, component, doc_key in zip(nodes, components, doc_keys):
                if node in candidates:
                    yield tile, node, component, candidates.pop(node), doc_key

    def with_sets(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Return the batch's rows with the trailing ``text`` column replaced by its shingle set."""
        sets = self.shingle_sets(batch["text"])
        return (
            (*row, shingles)
            for row, shingles in zip(as_tuples(batch.drop_columns("text")), sets)
        )

    def confirm(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Verify candidates by exact Jaccard similarity, skipping pairs already connected in the tile."""
        threshold = Fraction(str(self.similarity))
        for _, members in groupby(rows, itemgetter(0)):
            members = {node: rest for _, node, *rest in members}
            parents = {}
            for node, (component, candidates, shingles) in members.items():
                for candidate in candidates:
                    other_component, _, other_shingles = members[candidate]
                    root = _find_root(parents, component)
                    other_root = _find_root(parents, other_component)
                    if root != other_root and _are_similar(
                        shingles, other_shingles, threshold
                    ):
                        parents[other_root] = root
                        yield node, candidate


def _find_root(parents: dict[int, int], component: int) -> int:
    while component in parents:
        component = parents[component]
    return component


def _are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    n_shared = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return (
        n_shared * threshold.denominator
        >= (len(left) + len(right) - n_shared) * threshold.numerator
    )
