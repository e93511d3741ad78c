"""Load tokenizer files for the tokenization operators."""

import os
from pathlib import Path


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the driver, since its contents are serialized with the tasks.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
