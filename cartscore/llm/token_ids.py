"""Tokenize documents into a binary column of packed little-endian unsigned 32-bit token ids.

Spark copies and hashes a binary column as one value, whereas arrays are processed per element.
"""

import json
import os
import re
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, lit
from tokenizers import Tokenizer, pre_tokenizers

from cartscore.llm.frames import sanitise_text, with_kernel_columns
from cartscore.llm.ragged import (
    to_list_array,
    concat_rows,
    lengths_to_offsets,
    pack,
    unpack,
)
from cartscore.llm.words import MEMO_CHUNK_BYTES, WordMemo, Words, byte_class

TOKEN_ID_DTYPE = np.dtype("<u4")

# Batching calls to the tokenizers library halves the time per word.
_WORDS_PER_CALL = 200

# Common preprocessing for word-level models, as serialised in tokenizer files: apply NFC, lowercase,
# drop whitespace, and split into contractions, letters, single digits and other symbols.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Letters that the preprocessing above neither modifies nor splits.
_PLAIN_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)
_TRAILING_PUNCTUATION = byte_class(rb"[.,;:!?]")
_SPECIAL_TOKEN = re.compile(r"<\|[a-z]+\|>")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def id_count(ids_col: str) -> Column:
    """Return the number of token ids in each row of a packed column."""
    return (length(ids_col) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


def unpack_token_ids(documents: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Convert a packed column to integer arrays; null becomes an empty array."""

    def kernel(packed: pa.Array) -> list[pa.Array]:
        return [to_list_array(*unpack(packed, "<i4"))]

    return with_kernel_columns(
        documents, coalesce(ids_col, lit(b"")), kernel, f"`{ids_col}` array<int>"
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )


class _WordTokenizer:
    """Caches token ids per distinct word, for tokenizers known to support per-word encoding.

    To improve the cache hit rate, some of the tokenizer's preprocessing is applied up front:
    trailing punctuation is split off, and ASCII letters are lowercased unless that could affect a
    combining mark or special token. Words made of plain letters need no further preprocessing and
    are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self._tokenizer = tokenizer
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        self._memo = WordMemo(self._encode)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS
        }
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def _encode(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$"))
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        parts = self._by_model(words.take(plain_idx)), self._by_all_steps(
            words.take(other_idx)
        )
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([plain_idx, other_idx]))
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        model = Tokenizer(self._tokenizer.model)
        model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        lines = (
            " ".join(batch) for batch in batched(np.asarray(words), _WORDS_PER_CALL)
        )
        encodings = (
            model.encode_batch_fast([line.translate(self._spellings)]) for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(enc.ids for [enc] in encodings), TOKEN_ID_DTYPE
        )
        return pack(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))

    def _by_all_steps(self, words: pa.Array) -> pa.Array:
        ids, counts = [], []
        for batch in batched(np.asarray(words), _WORDS_PER_CALL):
            enc = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += enc.ids
            counts += np.bincount(
                np.array(enc.word_ids, np.intp), minlength=len(batch)
            ).tolist()
        return pack(
            np.array(ids, TOKEN_ID_DTYPE),
            lengths_to_offsets(np.array(counts, np.int64)),
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        is_case_sensitive = pc.match_substring_regex(texts, r"\pM|<\|")
        texts = pc.if_else(is_case_sensitive, texts, pc.ascii_lower(texts))
        content, _ = unpack(texts)
        punct_idx = np.flatnonzero(
            np.frombuffer(content.tobytes().translate(_TRAILING_PUNCTUATION), bool)
        )
        prev_bytes = content[punct_idx - 1]
        words = Words.of(
            texts, cuts=punct_idx[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
        )
        ids = concat_rows(self._memo.look_up(words.strings()), words.offsets)
        return [pc.binary_join_element_wise(ids, self._end, b"")]


def tokenize(
    documents: DataFrame, path: str, end_id: int, text_col: str = "text"
) -> DataFrame:
    """Add `ids`: each full text encoded with the `tokenizers` file at `path`, followed by `end_id`.

    No special tokens, truncation or padding are applied. Null text is treated as empty. All rows
    are kept, and an existing `ids` column is overwritten.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> list[list[bytes]]:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [
            [
                np.array([*enc.ids, end_id], TOKEN_ID_DTYPE).tobytes()
                for enc in encodings
            ]
        ]

    kernel = (
        _WordTokenizer(tokenizer, end_id)
        if _supports_per_word_encoding(tokenizer)
        else encode_texts
    )
    return with_kernel_columns(
        documents,
        sanitise_text(text_col),
        kernel,
        "ids binary",
        MEMO_CHUNK_BYTES,
        lasting=True,
    )
