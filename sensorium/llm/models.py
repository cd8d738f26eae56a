"""Finding the files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of tokenizer file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or name it in TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_model(path: str) -> bytes:
    """The bytes of a tokenizer file. Jobs read it once and send it along, so executors need no copy of the folder."""
    return Path(path).read_bytes()
