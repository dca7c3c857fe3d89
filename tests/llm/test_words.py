"""Tests the vectorised word tokeniser against a reference regular expression."""

import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from roadtick.llm.words import WordTokeniser


@pytest.fixture(scope="module")
def splitter() -> WordTokeniser:
    return WordTokeniser()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=st.lists(st.text("abAB1éÉяЯ _.\n\0😀", max_size=30), max_size=5))
@example(texts=["ab " * 100_000 + "b" * 300_000 + " ab", "AB"])
def test_hashes_are_equal_iff_normalised_words_are_equal(splitter, texts):
    words = splitter.split([text.encode() for text in texts])
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in re.findall(r"[^\W_]+", text)
    ]
    assert words.text.tolist() == [text_index for text_index, _ in expected]
    assert words.initial.tolist() == [word[0] for _, word in expected]
    for hashes, length in ((words.hash, None), (words.stem, 5)):
        normalised = [word.lower()[:length] for _, word in expected]
        assert (
            len(set(zip(normalised, hashes)))
            == len(set(normalised))
            == len(set(hashes))
        )


def test_joiner_is_set_only_for_single_character_separators(splitter):
    # The 0xff byte is deliberately invalid UTF-8.
    words = splitter.split([b"1,000 Ann. Lee-x\xffy"])
    assert words.joiner.tolist() == ["", ",", " ", "", "-", "�"]
