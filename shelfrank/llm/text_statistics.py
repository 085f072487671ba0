"""Model-free text statistics: word, symbol and repetition counts, and script detection."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    list_parent_indices,
    sums,
)
from shelfrank.llm.texts import NOT_WHITESPACE, Texts

# Maps the first word of a letter's Unicode name to its script.
_UNICODE_NAME_TO_SCRIPT = {
    "LATIN": "latin",
    "GREEK": "greek",
    "CYRILLIC": "cyrillic",
    "HEBREW": "hebrew",
    "ARABIC": "arabic",
    "DEVANAGARI": "devanagari",
    "THAI": "thai",
    "HANGUL": "hangul",
    "HIRAGANA": "cjk",
    "KATAKANA": "cjk",
    "CJK": "cjk",
}
SCRIPTS = ("none", *dict.fromkeys(_UNICODE_NAME_TO_SCRIPT.values()), "other")

_SYMBOLS = b"#*$%&|<>"
_STARTS_WORD_CHARACTER = bytes(
    NOT_WHITESPACE[byte] and byte >> 6 != 0b10 for byte in range(256)
)
_WINDOW_WORDS = 3


def dictionary_encode_words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the distinct words, each word's id and per-text offsets."""
    words = texts.words()
    column = to_binary_array(
        texts.raw.translate(None, b" \t\n\v\f\r"), lengths_to_offsets(words.lengths)
    )
    encoded = column.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        words.offsets,
    )


def compute_text_counts(
    texts: Texts, word_ids: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count words, word code points, symbols, duplicate lines and words in repeated trigrams."""
    per_text = [
        (
            text.translate(_STARTS_WORD_CHARACTER).count(1),
            len(text) - len(text.translate(None, _SYMBOLS)),
            _count_duplicate_lines(text),
        )
        for text in texts
    ]
    word_chars, n_symbols, n_dup_lines = np.array(per_text, np.int64).reshape(-1, 3).T
    return {
        "n_words": np.diff(offsets),
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_words_in_repeated_ngrams(word_ids, offsets),
    }


def main_script(text: bytes) -> str:
    """Return the script with the most letters in the text, breaking ties by ``SCRIPTS`` order."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    letter_counts = np.bincount(
        _build_script_lookup().take(code_points, mode="clip"), minlength=1
    )
    letter_counts[0] = 0
    return SCRIPTS[letter_counts.argmax()]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_ngrams(
    word_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    text_idx = list_parent_indices(offsets)
    n_distinct = int(word_ids.max(initial=0)) + 1
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + _WINDOW_WORDS <= offsets[1:][text_idx]
    )
    ngram_keys = text_idx[starts]
    for step in range(_WINDOW_WORDS):
        if (int(ngram_keys.max(initial=0)) + 1) * n_distinct >= 1 << 63:
            ngram_keys = np.unique_inverse(ngram_keys).inverse_indices
        ngram_keys = ngram_keys * n_distinct + word_ids[starts + step]
    _, inverse, counts = np.unique(ngram_keys, return_inverse=True, return_counts=True)
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[starts[counts[inverse] > 1, None] + np.arange(_WINDOW_WORDS)] = (
        True
    )
    return sums(in_repeated_ngram, offsets)


@cache
def _build_script_lookup() -> np.ndarray:
    """Map code points to ``SCRIPTS`` indices for the Unicode planes that contain letters."""
    script_ids = np.zeros(0x40000, np.uint8)
    for letter in filter(str.isalpha, map(chr, range(len(script_ids)))):
        name = unicodedata.name(letter, "").partition(" ")[0]
        script_ids[ord(letter)] = SCRIPTS.index(
            _UNICODE_NAME_TO_SCRIPT.get(name, "other")
        )
    return script_ids
