from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from spark_digest.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    make_token_counter,
)
from spark_digest.llm.vocabularies import read_tokenizer_file
from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
)

# A few integer scores produce many tied paths, and 0.1 + 0.2 differs from 0.3 only by rounding.
SCORES = st.sampled_from([-1.0, -2.0, -3.0, -0.1, -0.2, -0.3])


def make_reference_counter(vocabulary: UnigramVocabulary):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Split("▁", "merged_with_next")
    return lambda text: len(tokenizer.encode(vocabulary.normalize(text)).ids)


@cache
def load_large_vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(
        read_tokenizer_file("piece_bpe_32k.model")
    )


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), SCORES, min_size=1, max_size=25
    ),
    st.booleans(),
    st.lists(st.text("aabbé 😀", max_size=14), max_size=8),
)
def test_counts_match_reference_tokenizer_including_ties(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    counter = make_token_counter(vocabulary)
    reference_counter = make_reference_counter(vocabulary)
    assert list(map(counter, texts)) == list(map(reference_counter, texts))


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert make_token_counter(UnigramVocabulary(scores))("abc") == 3


def test_handles_edge_case_rows_with_large_vocabulary(spark):
    counter = make_reference_counter(load_large_vocabulary())
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text.encode()), counter(text)) for doc_id, text in texts]
    actual = collect_sorted_rows(
        count_tokens(make_edge_case_documents(spark), load_large_vocabulary())
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_empty_documents(spark), UnigramVocabulary({"a": -1.0})
        ).collect()
        == []
    )
