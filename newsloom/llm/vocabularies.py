"""Where the files of public tokenizer vocabularies lie."""

from __future__ import annotations

import os

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def vocabulary_file(path: str | None, name: str) -> str:
    """``path`` if given, else the file ``name`` in the folder that TOKENIZER_DIR names.

    Every machine that runs Python workers needs the file under the same path.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
