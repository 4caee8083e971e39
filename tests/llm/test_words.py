"""Test word splitting, hashing and memoisation against plain Python."""

import pyarrow as pa
import pyarrow.compute as pc

from cartscore.llm.words import WordMemo, Words
from tests.llm.samples import random_texts


def test_words_respect_text_boundaries_and_hash_without_collisions():
    texts = random_texts("aaaaaab\0é \n", 500, 60)
    words = Words.of(pa.array(texts)[3:])
    expected = [text.split() for text in texts[3:]]
    assert (
        pa.ListArray.from_arrays(words.offsets, words.strings()).to_pylist() == expected
    )
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_memo_computes_each_word_once_until_cache_is_full():
    cache_misses = []

    def tracked_upper(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.ascii_upper(words)

    memo = WordMemo(tracked_upper, most_bytes=100)
    for words in (["a", "b", "a"], [], ["b", "c" * 50, "a"], ["a"]):
        actual = memo.look_up(pa.array(words, pa.string())).to_pylist()
        assert actual == [word.upper().encode() for word in words]
    assert cache_misses == ["a", "b", "c" * 50, "a"]
