"""Test the inference pipeline with stub models. Model quality is not evaluated."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from spark_digest.abstractive import inference
from spark_digest.abstractive.generators import (
    InputLimit,
    LeadingWordsGenerator,
    OnnxTextToText,
)
from spark_digest.queries import abstractive
from tests.building import collect_column, make_documents, collect_sorted_rows


def make_word_limit(max_words: int) -> InputLimit:
    return InputLimit(max_words, lambda: lambda prompt: len(prompt.split()))


def test_responses_stay_aligned_with_documents(spark):
    def load_model():
        return lambda prompts, limit: [
            f"{limit} {len(prompts) <= 3} {p}" for p in prompts
        ]

    texts = [None if i % 4 == 0 else f" <b>text</b>\n{i} " for i in range(60)]
    documents = make_documents(spark, *texts)
    result_df = inference.batch_inference(
        documents, load_model, "shorten:", 5, batch_size=3
    )
    expected = [
        text and f"5 True shorten: <b>text</b> {i}" for i, text in enumerate(texts)
    ]
    assert collect_column(result_df, "summary") == expected


def test_model_is_not_loaded_for_blank_texts(spark):
    def load_model():
        raise AssertionError("loaded")

    result_df = inference.batch_inference(
        make_documents(spark, None, " \n"), load_model
    )
    assert collect_sorted_rows(result_df) == [(0, None, None), (1, None, None)]


def test_raises_when_model_skips_a_prompt(spark):
    result_df = inference.batch_inference(
        make_documents(spark, "Ice."), lambda: lambda prompts, _: []
    )
    with pytest.raises(PySparkException, match="exactly one answer"):
        result_df.collect()


def test_summarizes_every_chunk_of_long_document(spark):
    def load_summing_model():
        return lambda prompts, limit: [
            str(sum(map(int, p.split()[1:]))) for p in prompts
        ]

    documents = make_documents(spark, " ".join(map(str, range(1, 101))), "1 2", None)
    result_df = inference.summarize_abstractive(
        documents, load_summing_model, make_word_limit(7)
    )
    assert collect_sorted_rows(result_df) == [(0, 3, "5050"), (1, 1, "3"), (2, 0, None)]


def test_splits_oversized_word_to_fit_token_limit(spark):
    def load_model():
        def count_markers(prompt: str) -> str:
            truncated = prompt[:20]
            return str(
                truncated.count("x")
                + sum(map(int, filter(str.isdigit, truncated.split())))
            )

        return lambda prompts, _: list(map(count_markers, prompts))

    documents = make_documents(spark, "x" * 40 + " x x x")
    result_df = inference.summarize_abstractive(
        documents, load_model, InputLimit(20, lambda: len), "go"
    )
    assert collect_column(result_df, "summary") == ["43"]


def test_raises_when_model_never_shortens_input(spark):
    documents = make_documents(spark, "word " * 20)
    with pytest.raises(ValueError, match="never shrink"):
        inference.summarize_abstractive(
            documents, lambda: lambda prompts, _: prompts, make_word_limit(4)
        )


def test_extractive_and_abstractive_agreement_metrics(spark, model):
    documents = make_documents(
        spark, "Comet comet dust. Gas.", "Moon. Gas.", "Moon. Gas.", None
    )
    abstracts = make_documents(spark, "The comets", "moon", "ice", None).toDF(
        "doc_id", "summary"
    )
    result_df = inference.compare_with_abstractive(documents, model, abstracts)
    assert collect_sorted_rows(
        result_df, "doc_id", "precision", "recall", "f1", "cosine"
    ) == [
        pytest.approx((0, 1 / 3, 1, 0.5, 0.963277), abs=1e-6),
        pytest.approx((1, 1, 1, 1, 1)),
        (2, 0, 0, 0, 0),
        (3, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "query", [abstractive.summarize_abstractive, abstractive.compare_with_abstractive]
)
def test_raises_when_model_is_missing(spark, folder, query):
    with pytest.raises(FileNotFoundError, match=abstractive.MODEL_SETTING):
        query(spark, folder)


def test_stub_generator_returns_leading_words():
    assert LeadingWordsGenerator()(["summarize: a b c", "summarize: a"], 2) == [
        "a b",
        "a",
    ]


class FakeEncoderDecoder:
    """Fake ONNX Runtime session that echoes its input as both encoder and decoder."""

    def run(self, output_names, inputs):
        if output_names == ["last_hidden_state"]:
            return [inputs["input_ids"]]
        decoded_length = inputs["input_ids"].shape[1]
        return [np.eye(5)[inputs["encoder_hidden_states"][:, :decoded_length]]]


@pytest.mark.parametrize(
    ("limit", "expected"), [(9, ["ice gas ice", "gas"]), (2, ["ice gas", "gas"])]
)
@pytest.mark.parametrize("batch_tokens", [1, 100])
def test_greedy_decoding_stops_at_eos_or_token_limit(limit, expected, batch_tokens):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {"<pad>": 0, "</s>": 1, "<unk>": 2, "ice": 3, "gas": 4}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "<unk>"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.add_special_tokens(["<pad>", "</s>"])
    session = FakeEncoderDecoder()
    generator = OnnxTextToText(tokenizer, session, session, batch_tokens=batch_tokens)
    assert generator(["ice gas ice </s>", "gas </s> ice"], limit) == expected
