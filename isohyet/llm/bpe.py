"""Byte-level BPE encoding and decoding that reads the tokenizers library's vocabulary files and matches its output.

Short words are merged in contiguous arrays holding their tokens and the merge rank of each adjacent pair. Each step
scans for the lowest rank, merges that pair and updates the two neighbouring ranks. Words with the same token count are
processed together as rows of one matrix. The scan is quadratic in word length, so long words, which are rare, use a
heap to apply the same merges.
"""

import heapq
import json
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from isohyet.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    merge_lists,
    sizes_to_offsets,
)
from isohyet.llm.texts import map_texts, clean_text
from isohyet.llm.word_cache import SPLIT_CHARACTERS, WordCache

# Byte-level pre-tokenization pattern, which splits text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SHORT_WORD_BYTES = 64
NO_MERGE = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest use code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    for token in spec["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            set(token["content"]) & set(SPLIT_CHARACTERS),
        ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")


class BytePairCodec:
    """A BPE codec whose vocabulary and merges are read once from a tokenizer file and serialized with task closures."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._word_pattern = regex.compile(WORD_PATTERN)
        id_to_bytes = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).astype(np.int32)
        return np.where(ranks < 0, NO_MERGE, ranks).reshape(left.shape)

    def _merge_least(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``merge_pos`` in each row. ``ranks[:, i]`` is the rank of tokens ``i`` and ``i + 1``."""
        rows = np.arange(len(tokens))
        width = tokens.shape[1] - 1
        tokens[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        shift_mask = np.arange(width) > merge_pos[:, None]
        tokens, ranks = (
            np.where(shift_mask, values[:, 1:], values[:, :-1])
            for values in (tokens, ranks)
        )
        for pos in (np.maximum(merge_pos - 1, 0), merge_pos):
            ranks[rows, pos] = self._ranks(
                tokens[rows, pos], tokens[rows, np.minimum(pos + 1, width - 1)]
            )
        ranks[:, -1] = NO_MERGE
        return tokens, ranks

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        tokens, end = ids.tolist(), len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), NO_MERGE]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._merged[rank]),
                None,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in {max(prev_pos[pos], 0), pos}:
                pair_key = (
                    tokens[left] << 32 | tokens[next_pos[left]]
                    if next_pos[left] < end
                    else -1
                )
                ranks[left] = (
                    self._pairs.get_loc(pair_key)
                    if pair_key in self._pairs
                    else NO_MERGE
                )
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        byte_ids = self._byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        # The buffer has one slot per input byte. Each word's tokens are written starting at its byte offset.
        output = np.full(len(data), -1, np.int32)
        for token, token_id in self._added.items():
            is_added = pc.equal(words, token).to_numpy(zero_copy_only=False)
            output[starts[is_added]], sizes[is_added] = token_id, 0
        for word_idx in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            word_tokens = self._merge_long(
                byte_ids[offsets[word_idx] : offsets[word_idx + 1]]
            )
            output[starts[word_idx] : starts[word_idx] + len(word_tokens)] = word_tokens

        max_width = sizes[sizes <= SHORT_WORD_BYTES].max(initial=0)
        active_starts = starts[:0]
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[sizes == width]
            new_tokens = byte_ids[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            active_starts, tokens, ranks = map(
                np.concatenate,
                [(active_starts, new_starts), (tokens, new_tokens), (ranks, new_ranks)],
            )
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), merge_pos] == NO_MERGE
            output[active_starts[done, None] + np.arange(width)] = tokens[done]
            if width > 1:
                active_starts, (tokens, ranks) = active_starts[
                    ~done
                ], self._merge_least(tokens[~done], ranks[~done], merge_pos[~done])
        return list_array(output[output >= 0], sizes_to_offsets(output >= 0)[offsets])

    def _split(self, text: str) -> list[str]:
        segments = self._added_pattern.split(text)
        words = (
            [segment] if i % 2 else self._word_pattern.findall(segment)
            for i, segment in enumerate(segments)
        )
        return list(chain.from_iterable(words))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids. Added tokens, such as end-of-text, are matched anywhere in the text."""
        pre_tokenize = (
            self._split
            if self._added_pattern.search(" ".join(texts))
            else self._word_pattern.findall
        )
        words = list(map(pre_tokenize, texts))
        dict_array = pa.array(
            list(chain.from_iterable(words)), pa.string()
        ).dictionary_encode()
        return merge_lists(
            self._merge_words(dict_array.dictionary).take(dict_array.indices),
            sizes_to_offsets(list(map(len, words))),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists, null ids and unknown ids produce no bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids
        )
        data, offsets = flatten_to_bytes(self._spellings.take(lookup_ids))
        return binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )


def _decode_utf8(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))


def encode_text(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode a text column as arrays of token ids. Null or empty text produces an empty array."""
    return map_texts(text, WordCache(codec.encode), "array<int>")


def decoded(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode arrays of token ids to text. A truncated UTF-8 sequence becomes a replacement character."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return _decode_utf8(arrow_udf(decode_batch, "binary")(ids))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``decoded`` text and a ``round_trips`` flag.

    Null or empty text produces no ids and an empty string. Duplicate rows and null document ids are preserved.
    """
    encode = WordCache(codec.encode)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "spelled"])

    encoded = docs.select(
        "doc_id",
        "text",
        map_texts("text", round_trip_batch, "ids array<int>, spelled binary").alias(
            "coded"
        ),
    )
    decoded_text = _decode_utf8(col("coded.spelled"))
    return encoded.select(
        "doc_id",
        "coded.ids",
        decoded_text.alias("decoded"),
        (decoded_text == clean_text()).alias("round_trips"),
    )
