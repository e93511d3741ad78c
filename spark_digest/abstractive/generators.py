"""Text-to-text models for batch inference.

A *generator* takes prompts and a maximum output length, and returns one output per prompt. Jobs
take a loader function and call it on the executors, so weights are never serialized with a task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

from spark_digest.plans.workers import register_module_by_value

register_module_by_value(__name__)

Generator = Callable[[Sequence[str], int], Sequence[str]]

DEFAULT_TASK = "summarize:"


@dataclass(frozen=True)
class InputLimit:
    """A model's maximum input length in tokens, and a loader for its token counter."""

    max_tokens: int
    load_counter: Callable[[], Callable[[str], int]]


def load_token_counter(folder: str) -> Callable[[str], int]:
    """Return a function that counts a prompt's tokens using the folder's ``tokenizer.json``."""
    tokenizer = _load_tokenizer(folder)
    return lambda prompt: len(tokenizer.encode(prompt))


def _load_tokenizer(folder: str) -> Any:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class LeadingWordsGenerator:
    """Stub generator that returns the first words after the task prefix.

    Use it to test batch inference without model weights. It does not produce real summaries.
    """

    task: str = DEFAULT_TASK

    def __call__(self, prompts: Sequence[str], max_output_length: int) -> list[str]:
        texts = (prompt.removeprefix(f"{self.task} ") for prompt in prompts)
        return [
            " ".join(text.split(" ", max_output_length)[:max_output_length])
            for text in texts
        ]


@dataclass(frozen=True)
class OnnxTextToText:
    """Greedy decoding with an encoder-decoder model, such as T5, exported to ONNX.

    Prompts are never truncated. They are grouped by length into batches of about ``batch_tokens``.
    """

    tokenizer: Any
    encoder: Any
    decoder: Any
    pad_token: str = "<pad>"
    end_token: str = "</s>"
    batch_tokens: int = 4096

    @classmethod
    def load(cls, folder: str, threads: int = 1) -> "OnnxTextToText":
        """Load ``tokenizer.json``, ``encoder_model.onnx`` and ``decoder_model.onnx``.

        The folder must exist on every executor; distribute it with ``spark-submit --archives``.
        Set ``threads`` to the number of cores per task.
        """
        from onnxruntime import InferenceSession, SessionOptions

        options = SessionOptions()
        options.intra_op_num_threads = threads
        return cls(
            _load_tokenizer(folder),
            InferenceSession(f"{folder}/encoder_model.onnx", options),
            InferenceSession(f"{folder}/decoder_model.onnx", options),
        )

    def __call__(self, prompts: Sequence[str], max_output_length: int) -> list[str]:
        encoded = [
            encoding.ids for encoding in self.tokenizer.encode_batch(list(prompts))
        ]
        pending, outputs = (
            sorted(range(len(prompts)), key=lambda i: -len(encoded[i])),
            {},
        )
        while pending:
            batch_size = max(1, self.batch_tokens // len(encoded[pending[0]]))
            batch, pending = pending[:batch_size], pending[batch_size:]
            outputs |= zip(
                batch, self._answer([encoded[i] for i in batch], max_output_length)
            )
        return [outputs[i] for i in range(len(prompts))]

    def _answer(self, prompts: list[list[int]], max_output_length: int) -> list[str]:
        """Decode a batch, skipping finished sequences. The longest prompt must come first."""
        pad_id, eos_id = (
            self.tokenizer.token_to_id(token)
            for token in (self.pad_token, self.end_token)
        )
        max_len = len(prompts[0])
        input_ids = np.array(
            [prompt + [pad_id] * (max_len - len(prompt)) for prompt in prompts],
            np.int64,
        )
        mask = np.array(
            [np.arange(max_len) < len(prompt) for prompt in prompts], np.int64
        )
        inputs = {"input_ids": input_ids, "attention_mask": mask}
        [states] = self.encoder.run(["last_hidden_state"], inputs)

        output_ids = np.full((len(prompts), max_output_length + 1), pad_id, np.int64)
        active, length = np.arange(len(prompts)), 1
        while length <= max_output_length and len(active):
            context = {
                "encoder_hidden_states": states[active],
                "encoder_attention_mask": mask[active],
            }
            [logits] = self.decoder.run(
                ["logits"], context | {"input_ids": output_ids[active, :length]}
            )
            output_ids[active, length] = logits[:, -1].argmax(axis=1)
            active = active[output_ids[active, length] != eos_id]
            length = length + 1
        return self.tokenizer.decode_batch(
            output_ids.tolist(), skip_special_tokens=True
        )
