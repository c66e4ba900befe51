"""Corpus input tables, their declared schemas, and path resolution for vocabulary files."""

import os

from dimhistory.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
EMBEDDINGS = InputTable("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})
LABELS = InputTable("labels", {"doc_id": "bigint", "quality": "int"})


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
