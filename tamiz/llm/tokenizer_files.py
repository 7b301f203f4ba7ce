"""Locate the vocabulary files of public tokenizers. A job reads its file once and sends the tables to its tasks."""

import os

from tamiz.errors import MissingArtifact

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the local path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(
        directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename
    )
    if not os.path.isfile(path):
        raise MissingArtifact(
            f"there is no tokenizer file {path}; pass its folder or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return path
