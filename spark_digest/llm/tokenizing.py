"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from spark_digest.llm.arrays import counts_to_offsets
from spark_digest.llm.blocks import text_blocks
from spark_digest.llm.documents import deduplicate_by_id, select_texts

ID_BYTES = 4

Encoder = Callable[[pa.ChunkedArray], Iterator[bytes]]

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Preprocessing config of a lowercasing tokenizer whose tokens never span whitespace.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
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
        ],
    },
}

# Latin-1 letters (which preprocessing only lowercases and byte-encodes) and ASCII punctuation.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION = "!\"#$%&'()*+,-./:;?"

# Each task deduplicates words across this many bytes of text at a time.
_GROUP_BYTES = 16 * 1024 * 1024


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_json: bytes, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_tokens`` ids.

    ``tokenizer_json`` is a serialized ``tokenizers`` tokenizer; its truncation and padding settings
    are ignored. Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start``
    offset and ``length`` in tokens, and its ``ids`` packed as little-endian uint32.

    Null, empty or blank text produces one chunk containing only ``end_id``. Long text is never
    truncated. Rows with a null id are dropped, the rest are deduplicated by id, and other columns
    are ignored. Empty input returns no rows.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenize_partition = partial(
        _tokenize_and_chunk_batches, tokenizer_json, max_tokens, end_id
    )
    return select_texts(deduplicate_by_id(documents)).mapInArrow(
        tokenize_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def make_text_encoder(tokenizer_json: bytes) -> Encoder:
    """Return a function that encodes each text as packed ids matching the tokenizer's output.

    If the tokenizer is known to process words independently, each distinct word is encoded once.
    """
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_word_level = all(
        config[step] == expected for step, expected in _WORD_LEVEL_PIPELINE.items()
    )
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if is_word_level and all(re.fullmatch(r"<\S+", token) for token in added_tokens):
        return partial(_encode_by_word, tokenizer)
    return partial(_encode_by_text, tokenizer)


def _encode_by_text(
    tokenizer: Tokenizer, texts: pa.ChunkedArray | pa.Array
) -> Iterator[bytes]:
    for text in texts.cast(pa.large_binary()):
        decoded = text.as_py().decode(errors="replace")
        yield _pack_ids(tokenizer.encode(decoded, add_special_tokens=False).ids)


def _encode_by_word(tokenizer: Tokenizer, texts: pa.ChunkedArray) -> Iterator[bytes]:
    words, offsets = _dictionary_encode_words(texts)
    encoded_words = _tokenize_words(tokenizer, words.dictionary)
    for start, end in pairwise(offsets):
        encoded_text = encoded_words.take(words.indices[start:end])
        yield encoded_text.buffers()[2][: encoded_text.total_values_length].to_pybytes()


def _dictionary_encode_words(
    texts: pa.ChunkedArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(word_lists).dictionary_encode().combine_chunks()
    return words, counts_to_offsets(pc.list_value_length(word_lists).to_numpy())


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words as packed ids. Simple words skip preprocessing, which dominates the cost."""
    byte_level_map = {
        ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS
    }
    tokenize = tokenizer.model.tokenize

    def encode_stems(stems: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(stems), 4096):
            for stem in stems[start : start + 4096].to_numpy(zero_copy_only=False):
                tokens = tokenize(
                    stem if stem.isascii() else stem.translate(byte_level_map)
                )
                yield _pack_ids([token.id for token in tokens])

    def encode_distinct(
        encode: Callable[[pa.Array], Iterator[bytes]], values: pa.Array
    ) -> pa.Array:
        dict_array = values.dictionary_encode()
        size = len(dict_array.dictionary)
        return pa.array(encode(dict_array.dictionary), pa.binary(), size=size).take(
            dict_array.indices
        )

    is_simple = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
    )
    simple_words = pc.if_else(is_simple, words, "")
    stems = encode_distinct(
        encode_stems, pc.utf8_lower(pc.ascii_rtrim(simple_words, _PUNCTUATION))
    )
    remainders = pc.if_else(is_simple, pc.utf8_ltrim(simple_words, _LETTERS), words)
    remainders = encode_distinct(partial(_encode_by_text, tokenizer), remainders)
    return pc.binary_join_element_wise(stems, remainders, b"")


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _tokenize_and_chunk_batches(
    tokenizer_json: bytes,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = make_text_encoder(tokenizer_json)
    packed_end_id = _pack_ids([end_id])
    chunk_bytes = max_tokens * ID_BYTES
    for group in _group_batches(batches):
        encoded = encode(pa.chunked_array([batch["text"] for batch in group]))
        for batch in group:
            chunks = []
            for doc_id in batch["doc_id"].to_pylist():
                ids = next(encoded) + packed_end_id
                for index, start in enumerate(range(0, len(ids), chunk_bytes)):
                    chunk = ids[start : start + chunk_bytes]
                    chunks.append(
                        (
                            doc_id,
                            index,
                            index * max_tokens,
                            len(chunk) // ID_BYTES,
                            chunk,
                        )
                    )
            yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, n_bytes = [], 0
    for block in text_blocks(batches):
        group.append(block.rows)
        n_bytes += len(block.data) + block.rows["doc_id"].nbytes
        if n_bytes >= _GROUP_BYTES:
            yield group
            group, n_bytes = [], 0
    if group:
        yield group
