import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import plain_words, spaced_words
from tillwatch.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    hash_words,
    iter_text_chunks,
)

TEXT_FRAGMENTS = ["a", "A", "é", "É", " ", "\n", "-", "\0", "abcdefgh", "12345678"]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    for split_table, tokenize in (
        (WHITESPACE_SPLIT_TABLE, spaced_words),
        (PUNCTUATION_SPLIT_TABLE, plain_words),
    ):
        hashed = hash_words([text.encode() for text in texts], split_table)
        words = [word for text in texts for word in tokenize(text)]
        assert hashed.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(words, hashed.hashes)))
            == len(set(words))
            == len(set(hashed.hashes))
        )


def test_chunks_cover_batch_in_order():
    texts = [b"", b"x" * 2_000_000, *[b"y" * 1000] * 1500]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 3 and [text for _, chunk in chunks for text in chunk] == texts
    assert all(texts[row_slice] == chunk for row_slice, chunk in chunks)
    assert not list(iter_text_chunks(pa.array([], pa.binary())))
