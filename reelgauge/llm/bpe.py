"""Byte-level BPE encoding and decoding with a given vocabulary.

Each batch of texts is pre-tokenized into words, and each distinct word is encoded once. Symbols for
all words are stored in one flat array. Each vectorized pass merges the lowest-ranked pair in every
word; ranks are looked up by binary search over the sorted keys of the mergeable pairs.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from reelgauge.llm.corpus import or_empty
from reelgauge.llm.hashing import lengths_to_offsets
from reelgauge.llm.workers import apply_batch_udf, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Byte-level pre-tokenization pattern; merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLITTER = regex.compile(SPLIT_PATTERN)
_NO_MERGE = np.iinfo(np.int32).max


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes: printable bytes appear as is, the rest from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }


def _check_supported(spec: dict, path: Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json`` file, by default from the ``TOKENIZER_DIR`` directory."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        spec = json.loads(path.read_bytes())
        _check_supported(spec, path)
        vocab = spec["model"]["vocab"]
        decoder = _build_byte_decoder()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            idx: bytes(map(decoder.get, token)) for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: token.encode() for token, idx in special_ids.items()}

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        # Append a sentinel larger than any pair key so binary search always returns a valid index.
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs] + [2**63 - 1]
        )
        sort_order = np.argsort(keys)
        return cls(
            token_bytes=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(decoder, key=decoder.get)], np.int32
            ),
            pair_keys=keys[sort_order],
            pair_ranks=sort_order.astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in pairs], np.int32
            ),
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        words, word_offsets = self._split(texts)
        word_dict = words.dictionary_encode()
        word_tokens = self._merge(*self._symbols(word_dict.dictionary)).take(
            word_dict.indices
        )
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_offsets), word_tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = token_ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(is_known, ids, None)).fill_null(b"")
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        text_tokens = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), tokens)
        joined = pc.binary_join(text_tokens, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize a batch into words and per-text offsets, keeping special tokens whole."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_re = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        words, offsets = [], [0]
        for text in texts.to_pylist():
            for segment in special_re.split(text):
                is_special = segment in self.special_ids
                words += (
                    [segment]
                    if is_special
                    else _SPLITTER.findall(segment, concurrent=False)
                )
            offsets.append(len(words))
        return pa.array(words, pa.string()), np.array(offsets)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte or special token) and their word IDs."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        symbols = self.byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        keep_mask = np.ones(len(symbols), bool)
        for token, token_id in self.special_ids.items():
            if (word_id := pc.index(words, token).as_py()) >= 0:
                symbols[offsets[word_id]] = token_id
                keep_mask[offsets[word_id] + 1 : offsets[word_id + 1]] = False
        return symbols[keep_mask], word_ids[keep_mask]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in ``left``."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        idx = np.searchsorted(self.pair_keys, keys)
        valid = (
            (self.pair_keys[idx] == keys)
            & (word_ids[left] == word_ids[right])
            & (left < right)
        )
        return np.where(valid, self.pair_ranks[idx], _NO_MERGE)

    def _merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> pa.ListArray:
        """Apply BPE merges until none remain, excluding finished words from later passes."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        tokens = [symbols[:0]]
        token_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=np.int32(-1)))
            lengths = np.diff(starts, append=len(symbols))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            keep_mask = min_ranks != _NO_MERGE
            tokens.append(symbols[~keep_mask])
            token_word_ids.append(word_ids[~keep_mask])

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            # Recompute ranks only for the pairs on either side of a newly merged symbol.
            ranks[merge_idx] = -1
            symbols = symbols[keep_mask]
            word_ids = word_ids[keep_mask]
            ranks = ranks[keep_mask]
            new_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_idx, np.maximum(new_idx - 1, 0)])
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)
        word_ids = np.concatenate(token_word_ids)
        ordered_tokens = np.concatenate(tokens)[np.argsort(word_ids, kind="stable")]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_ids)), ordered_tokens
        )


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (e.g. ``aaaa``)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    **derived: tuple[str, Callable[[pa.ListArray], pa.Array]],
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    No extra tokens, padding or truncation are applied; special tokens in the text map to their own
    IDs. Null and empty texts yield no tokens. Rows are encoded independently; duplicates are kept.

    Each ``derived`` column is a data type and a function over a batch of token ID lists. These run
    in the encoding UDF, because a second Python step would double the workers per executor.
    """
    types = {"token_ids": "array<int>"} | {
        name: dtype for name, (dtype, _) in derived.items()
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())

    def encode(texts: pa.Array) -> pa.StructArray:
        token_ids = vocabulary.encode(texts)
        columns = [token_ids, *(derive(token_ids) for _, derive in derived.values())]
        return pa.StructArray.from_arrays(columns, list(types))

    return with_struct_fields(
        df, apply_batch_udf(df, encode, schema, or_empty("text")), schema
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    Special tokens decode to their literal text. Null and unknown IDs are skipped, a null list
    decodes to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded", apply_batch_udf(df, vocabulary.decode, "string", "token_ids")
    )
