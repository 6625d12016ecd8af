from __future__ import annotations

import os

import pytest

from shelfline.sources.tables import read_table

#: Made-up texts: null, empty, blank, one word, ties, repeats, odd white space, and one of 60,000 words.
ODD_TEXTS = [None, "", " \n ", "one", "same text here", "same text here", "A\tb  c\n\nd\n", "é ß Ünï ½ 漢字 🙂", "word " * 60_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls in every column and an extra column whose name the operators use themselves."""
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "web", i * 10) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def docs(spark, small_dir):
    return read_table(spark, small_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
