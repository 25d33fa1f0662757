"""Fast text encoding that produces the same token IDs as running the tokenizers library on full texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from isohyet.llm.arrays import list_array, sizes_to_offsets
from isohyet.llm.word_cache import WordCache

_WORDS_PER_CALL = 512
_PROBE_TEXT = (
    "It's one word, or two.\nThree  words,\n\nin 2024. Café camelCase ... the end\n"
)
# Latin, Greek and Cyrillic letters, which Unicode normalisation never combines with one another.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


def _letter_spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each mid-word letter, and a word's leading space, to its normalised and pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    added_tokens = [
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(map(str.isalpha, added_tokens)):
        return {}
    if pre_tokenize("a") != ["a"] or len(pre_tokenize(" a")) != 1:
        return {}
    pieces_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    return {" ": pre_tokenize(" a")[0][:-1]} | {
        letter: pieces[0][1:-1]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding.

    With ``by_word``, each distinct word is encoded once and cached, and words made of plain letters are passed
    directly to the tokenizer's model. This requires a tokenizer that splits on word boundaries. If a probe text shows
    that it does not, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = True):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spellings = _letter_spellings(self._tokenizer)
        self._plain_word = f"^ ?[{''.join(spellings).strip()}]+$" if spellings else "^$"
        self._spellings = [
            spellings.get(chr(code), chr(code)) for code in range(ord(_LETTERS[-1]) + 1)
        ]
        cache = WordCache(self._encode_words)
        probe = pa.array([_PROBE_TEXT])
        self.encode = (
            cache
            if by_word and cache(probe).equals(self._encode_texts(probe))
            else self._encode_texts
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        is_plain = pc.match_substring_regex(pa.array(words), self._plain_word).to_numpy(
            zero_copy_only=False
        )
        words = np.array(words, object)
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        token_counts = []
        non_plain_words = words[~is_plain].tolist()
        for start in range(0, len(non_plain_words), _WORDS_PER_CALL):
            batch = non_plain_words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            token_counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        for tokens in map(
            tokenize,
            "\0".join([*words[is_plain], ""])
            .translate(self._spellings)
            .split("\0")[:-1],
        ):
            token_ids += [token.id for token in tokens]
            token_counts.append(len(tokens))
        encoded = list_array(
            np.array(token_ids, np.int32), sizes_to_offsets(token_counts)
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))
