from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_digest.llm.arrays import counts_to_offsets
from spark_digest.llm.prefix_free import PrefixFreeParser, suffix_order
from spark_digest.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    replace_random_words,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

MOTIFS = [b"a", b"ab", b"\0", b"abracadabra", b"\xff\0z"]
REPEATED_MOTIFS = st.lists(st.sampled_from(MOTIFS), max_size=30)


def brute_force_substring_dedup(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple]:
    """Return each text's byte size, removed spans and remaining bytes, using a set of seen substrings."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        is_duplicate = np.zeros(len(content), bool)
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                is_duplicate[start : start + min_length] = True
            seen.add(content[start : start + min_length])
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(content, np.uint8)[~is_duplicate].tobytes()
        result[doc_id] = (
            len(content),
            list(zip(boundaries[0::2], boundaries[1::2])),
            kept_bytes,
        )
    return result


@given(REPEATED_MOTIFS.map(b"".join) | st.binary(max_size=200), st.integers(8, 40))
def test_every_full_depth_substring_contains_a_trigger(content, depth):
    parser = PrefixFreeParser(depth)
    triggers = parser.triggers(np.frombuffer(content, np.uint8))
    for start in range(len(content) - depth + 1):
        assert ((start <= triggers) & (triggers + parser.width <= start + depth)).any()


@settings(deadline=None)
@given(
    st.lists(REPEATED_MOTIFS.map(b"".join), max_size=5).filter(any), st.integers(8, 24)
)
def test_prefix_free_parsing_produces_suffix_array(texts, depth):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = counts_to_offsets(list(map(len, texts)))
    order = suffix_order(PrefixFreeParser(depth), data, offsets, np.arange(len(data)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


@pytest.mark.parametrize(("length", "hot_records"), [(100, 1024), (100, 100), (21, 1)])
def test_removed_bytes_match_brute_force(spark, length, hot_records):
    rng = Random(length)
    source, footer = prose(rng, 300), prose(rng, 25)
    texts = [source, source, "x" * 99, "x" * 100, "x" * 350, "ab€" * 90]
    texts += [source[:50], source[50:100]]
    texts += [replace_random_words(rng, source, 10) for _ in range(20)]
    texts += [f"{n}{'0123456789'.join('abcdefghijk')[:n]}!" for n in range(97, 104)]
    for _ in range(300):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(60, 140)]
        texts.append(prose(rng, 8) + rng.choice([excerpt, footer]) + prose(rng, 3))
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_duplicate_substrings(corpus(spark, texts), length, hot_records)
    assert collect_by_doc_id(
        result_df, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(texts, length)


def test_edge_case_documents(spark):
    result_df = remove_duplicate_substrings(make_edge_case_documents(spark))
    assert collect_by_doc_id(
        result_df, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(EDGE_CASE_TEXTS, 100)


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_empty_documents(spark)).collect() == []
