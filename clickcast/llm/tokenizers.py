"""Loading of tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` under ``$TOKENIZER_DIR``.

    Only the driver reads the file; its contents are serialized with the tasks sent to executors.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the tokenizer's path, or set TOKENIZER_DIR to hold {default_name}"
        )
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()
