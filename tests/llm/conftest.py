import os

import pytest
from pyspark.sql import DataFrame, SparkSession

# Texts that are unlike ordinary ones: missing, empty, blank, very long, and with characters that look like others.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t",
    "a",
    "word " * 20_000,
    "x" * 30_000,
    "two  spaces   three\n\nlines \n end ",
    "<|endoftext|> <|startoftext|>x<|end|>",
    "\x1c\x1f\x85\xa0　​\x00",
    "Éléphant ÉCOLE 漢字かな ½ ² 😀 é ſ K",
    "it's we'LL they've 123456 3.14",
    "same text",
    "same text",
]


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    """Documents with odd texts, a repeated row, and columns whose names operators might use themselves."""
    rows = [(n, t, None if n % 3 else "en", n) for n, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id bigint, text string, lang string, component_id bigint")


@pytest.fixture(scope="session")
def no_documents(odd_documents: DataFrame) -> DataFrame:
    return odd_documents.limit(0)
