"""BPE and token shard tests, checked against the tokenizers library and with exact round trips."""

import hashlib
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from isohyet.llm import bpe, queries, simple8b
from isohyet.llm.inputs import get_tokenizer_path
from isohyet.llm.token_shards import ShardReader, read_token_shards, write_token_shards
from isohyet.llm.tokenizing import TextEncoder
from isohyet.llm.word_cache import WordCache
from tests.llm.support import make_corpus_df, generate_text, read_rows
from tests.support import collect_rows

BYTES = get_tokenizer_path("byte_bpe_50k.json")
WORDS = get_tokenizer_path("word_bpe_49k.json")
FRAGMENTS = [
    *"aAeZ09 .,\n\t\r'!é×÷",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
]
FRAGMENTS += ["　", "́", "İ", "Σ", "ß", "ǅ", "Жук", "漢字", "🙂", "aaaaaaa", "ᄀ", "ᅡ"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)
quick_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(BYTES)


@pytest.fixture(scope="module")
def library():
    return {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}


@pytest.fixture(scope="module")
def encoders():
    return {path: TextEncoder(Path(path).read_text()) for path in (BYTES, WORDS)}


def encode_texts(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@quick_settings
@given(texts=edge_case_texts)
def test_bpe_codec_matches_library(codec, library, texts):
    ids = WordCache(codec.encode)(pa.array(texts))
    assert ids.to_pylist() == encode_texts(library[BYTES], texts)
    assert codec.decode(ids).cast("string").to_pylist() == texts


def test_encodes_words_below_and_above_short_word_limit(codec, library):
    rng = random.Random(1)
    sizes = [*range(bpe.SHORT_WORD_BYTES - 2, bpe.SHORT_WORD_BYTES + 3), 500, 30_000]
    texts = [
        "".join(rng.choices(letters, k=size))
        for size in sizes
        for letters in ("a", "theran", "-=", "漢字é")
    ]
    assert codec.encode(texts).to_pylist() == encode_texts(library[BYTES], texts)


def test_encodes_correctly_after_full_cache_resets(codec, library):
    cache = WordCache(codec.encode, max_bytes=100)
    rng = random.Random(2)
    for texts in ([generate_text(rng), "", generate_text(rng)] for _ in range(3)):
        assert cache(pa.array(texts)).to_pylist() == encode_texts(library[BYTES], texts)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.BytePairCodec(WORDS)


@quick_settings
@given(texts=edge_case_texts, path=st.sampled_from([BYTES, WORDS]))
def test_per_word_encoding_matches_whole_text_encoding(encoders, library, texts, path):
    assert isinstance(encoders[path].encode, WordCache)
    assert encoders[path].encode(pa.array(texts)).to_pylist() == encode_texts(
        library[path], texts
    )


def test_falls_back_to_whole_texts_when_tokenizer_does_not_split_on_words():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["One, two.\nThree"]
    assert TextEncoder(tokenizer.to_str()).encode(
        pa.array(texts)
    ).to_pylist() == encode_texts(tokenizer, texts)


def test_edge_case_rows_round_trip_and_invalid_id_decoding_matches_library(
    spark, codec, library
):
    rows = [
        (1, None),
        (2, ""),
        (None, "x y"),
        (3, "é🙂"),
        (3, "é🙂"),
        (4, "word " * 600_000),
    ]
    actual = collect_rows(
        bpe.encode_and_decode(make_corpus_df(spark, rows), codec),
        "doc_id",
        "decoded",
        "round_trips",
    )
    assert sorted(actual, key=str) == sorted(
        ((doc_id, text or "", True) for doc_id, text in rows), key=str
    )
    emoji_ids = encode_texts(library[BYTES], ["🙂"])[0]
    id_lists = [emoji_ids[:1], emoji_ids[1:] + [64], [50256, 64], [99_999], []]
    rows = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None]], "ids array<int>"
    )
    decoded_df = rows.select(bpe.decoded("ids", codec))
    assert [row[0] for row in decoded_df.collect()] == [
        *library[BYTES].decode_batch(id_lists, skip_special_tokens=False),
        "",
    ]


@quick_settings
@given(
    runs=st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=6),
    seed=st.integers(0, 99),
)
def test_simple8b_round_trips_from_every_block(runs, seed):
    rng = random.Random(seed)
    values = [
        rng.choice([2**bits - 1, rng.getrandbits(bits)])
        for bits, count in runs
        for _ in range(count)
    ]
    words, block_offsets = simple8b.pack(np.array(values, np.uint64))
    assert simple8b.unpack(words).tolist() == values
    for block, offset in enumerate(block_offsets):
        assert (
            simple8b.unpack(words[offset:]).tolist()
            == values[block * simple8b.BLOCK_VALUES :]
        )


def test_simple8b_uses_one_word_per_selector_and_two_per_escape():
    for selector in range(1, 16):
        words, _ = simple8b.pack(
            np.full(
                simple8b.COUNTS[selector],
                2 ** int(simple8b.WIDTHS[selector]) - 1,
                np.uint64,
            )
        )
        assert [word >> 60 for word in words.tolist()] == [selector]
    assert simple8b.pack(np.array([2**63 + 5], np.uint64))[0].tolist() == [
        8,
        15 << 60 | 5,
    ]


@pytest.mark.side_by_side
def test_shards_store_edge_case_rows_in_id_order_and_ignore_orphan_files(
    spark, tmp_path
):
    long_text = generate_text(random.Random(3), 50) * 700
    rows = [
        (-(2**63), "least"),
        (1, None),
        (2, ""),
        (5, long_text),
        (6, "twice"),
        (6, "twice"),
        (2**62, "b"),
        (None, "c"),
    ]
    output_dir = tmp_path / "token shards"
    write_token_shards(
        make_corpus_df(spark, rows[::-1]),
        str(output_dir),
        WORDS,
        end_id=1,
        shard_tokens=3,
    )
    files = list((output_dir / "shards").glob("*.s8b"))
    (output_dir / "shards" / "000000-0000-lost.s8b").write_bytes(
        files[0].read_bytes()[:-8]
    )

    id_lists = [
        [*encoded, 1]
        for encoded in encode_texts(
            Tokenizer.from_file(WORDS), [text for _, text in rows]
        )
    ]
    starts = [0, *accumulate(map(len, id_lists))]
    expected = [
        (start, doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for start, (doc_id, _), ids in zip(starts, rows, id_lists)
    ]
    assert (
        collect_rows(
            read_token_shards(spark, str(output_dir)),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        == expected
    )
    assert (
        len(files) > 1 and sum(file.stat().st_size for file in files) < 2.5 * starts[-1]
    )
    with pytest.raises(ValueError, match="Not a complete"):
        ShardReader(pa.OSFile(str(output_dir / "shards" / "000000-0000-lost.s8b")))


@pytest.mark.side_by_side
def test_token_queries_match_library_on_sample_corpus(spark, data_dirs):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *sorted(read_rows(data_dirs["sf0.01"], "documents", "doc_id", "text"))
    )
    id_lists = encode_texts(Tokenizer.from_file(BYTES), texts)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in zip(doc_ids, id_lists, texts)
    ]
    assert collect_rows(queries.bpe_round_trip(spark, data_dirs["sf0.01"])) == expected

    id_lists = [
        np.array([*ids, 1], "<u4")
        for ids in encode_texts(Tokenizer.from_file(WORDS), texts)
    ]
    starts = [0, *accumulate(map(len, id_lists))]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        for doc_id, start, ids in zip(doc_ids, starts, id_lists)
    ]
    assert (
        collect_rows(queries.packed_token_ids(spark, data_dirs["sf0.01"])) == expected
    )
