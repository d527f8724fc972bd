from itertools import product

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from catalog_press.llm import word_memory
from catalog_press.llm.arrays import slice_by_size, window_hashes, word_hashes

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\0",
    b"\xff",
    b"a" * 7,
    b" ",
    b"\t",
    b"\r",
    b"\x08",
    b"\x0e",
    b"\x1f",
]


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join),
        max_size=8,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [(text or b"").split() for text in texts]
    hashes, counts = word_hashes(texts)
    words = [word for text_words in words_per_text for word in text_words]
    assert counts.tolist() == [len(text_words) for text_words in words_per_text]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_similar_words_and_windows_have_no_hash_collisions():
    words = [
        bytes(word)
        for length in range(1, 19)
        for word in product(b"\0\x80", repeat=length)
    ]
    assert len(set(word_hashes(words)[0].tolist())) == len(words)
    windows = [b" ".join(window) for window in product([b"a", b"b"], repeat=14)]
    assert len(set(window_hashes(word_hashes(windows)[0], 14)[::14].tolist())) == len(
        windows
    )


@given(st.lists(st.none() | st.text("ab", max_size=9), max_size=20))
def test_slices_cover_batch_and_exceed_size_limit_by_at_most_one_text(texts):
    chunks = [
        texts[row_slice] for row_slice in slice_by_size(pa.array(texts, pa.string()), 6)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 6 for chunk in chunks)


def test_word_cache_evicts_least_recently_used(monkeypatch):
    monkeypatch.setattr(word_memory, "_MEMORY_BYTES", 45)
    cache_misses = []

    def encode(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([[ord(word)] for word in words.to_pylist()])

    cache = word_memory.WordCache(encode, pa.int64())
    assert [cache.recall(pa.array([word])).to_pylist() for word in "abacab"] == [
        [[ord(word)]] for word in "abacab"
    ]
    assert cache_misses == list("abcb")
