"""Configuration for the corpus queries and the corpus pipeline."""

import os

# Number of folds; one is held out when training the language model.
LANGUAGE_FOLDS = 5

DEDUP_KEEP_STRATEGY = "largest"

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

PASSAGE_WORDS = 35
REPEAT_BYTES = 400

VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
