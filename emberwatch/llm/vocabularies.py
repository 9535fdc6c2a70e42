"""Helpers for locating and reading the vocabulary files of public tokenizers."""

import os

MAX_VOCABULARY_BYTES = 64 * 2**20


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` env var."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver, checking it is small enough to send to executors."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as file:
        return file.read()
