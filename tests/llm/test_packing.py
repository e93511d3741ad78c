import math
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spark_digest.llm.packing import (
    PackingOptions,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from spark_digest.llm.tokenizing import make_text_encoder
from spark_digest.llm.vocabularies import read_tokenizer_file
from tests.building import collect_sorted_rows, make_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_empty_documents,
    make_edge_case_documents,
)

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

EDGE_CASE_FRAGMENTS = [
    *"aZÉßÿİΣé̸'sd1.,!<>-/?😀 \t\n\x0b\x1c\x85  \0",
    "<|endoftext|>",
]


@cache
def load_encoders(name: str):
    tokenizer_json = read_tokenizer_file(name)
    reference = Tokenizer.from_buffer(tokenizer_json)
    return (
        make_text_encoder(tokenizer_json),
        lambda text: reference.encode(text, add_special_tokens=False).ids,
    )


def make_pieces(spark, lengths: list[int]):
    rows = [(doc_id, 0, length, "old") for doc_id, length in enumerate(lengths)]
    return make_dataframe(
        spark, "doc_id bigint, piece int, length bigint, offset string", rows
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encode, reference_encode = load_encoders(name)
    encoded = encode(pa.chunked_array([[text] for text in texts]))
    assert [np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded] == list(
        map(reference_encode, texts)
    )


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_best_fit_picks_tightest_open_bin_and_evicts_fullest(lengths, max_open_bins):
    open_loads, load_by_bin = [], {}
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, 20, max_open_bins), strict=True
    ):
        assert offset == max(
            (load for load in open_loads if load + length <= 20), default=0
        )
        assert offset == load_by_bin.get(bin_id, 0)
        if offset or len(open_loads) == max_open_bins:
            open_loads.remove(offset or max(open_loads))
        load_by_bin[bin_id] = offset + length
        open_loads.append(offset + length)


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = Random(7)
    lengths = [min(512, math.ceil(rng.lognormvariate(4, 1))) for _ in range(6000)]
    pieces_df = make_pieces(spark, lengths)
    options = PackingOptions(512, 512, lane_pieces=2500)
    packed_df = pack_pieces(pieces_df, options)
    sequences = packed_df.toPandas().sort_values("offset").groupby("sequence_id")
    assert (
        sequences.length.cumsum() == sequences.obj.offset + sequences.obj.length
    ).all()
    assert (
        sequences.length.sum().max() <= 512
        and len(sequences) < 1.01 * sum(lengths) / 512
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), options)
    ) == collect_sorted_rows(packed_df)


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(make_pieces(spark, [9]), PackingOptions(8))


def test_edge_case_documents_round_trip_through_packing(spark):
    packed_df = pack_documents(
        make_edge_case_documents(spark), read_tokenizer_file(WORD_TOKENIZER), END_ID
    )
    actual = {}
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == sequence.length <= 4096
        chunks = np.split(token_ids, [piece.offset for piece in sequence.pieces[1:]])
        actual |= {
            (p.doc_id, p.piece): chunk.tolist()
            for p, chunk in zip(sequence.pieces, chunks)
        }
    expected = {}
    for doc_id, text in EDGE_CASE_TEXTS.items():
        token_ids = [*load_encoders(WORD_TOKENIZER)[1](text or ""), END_ID]
        expected |= {
            (doc_id, i // 4096): token_ids[i : i + 4096]
            for i in range(0, len(token_ids), 4096)
        }
    assert actual == expected


def test_empty_input(spark):
    tokenizer_json = read_tokenizer_file(WORD_TOKENIZER)
    assert (
        pack_documents(make_empty_documents(spark), tokenizer_json, END_ID).collect()
        == []
    )
