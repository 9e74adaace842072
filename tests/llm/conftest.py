import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Small odd texts, all made up for the tests."""
    return [None, "", " \n\t ", "a", "a" * 3000, "x y " * 700, "Ñandú  der Straße\x1c…", "<|endoftext|>a <|endoftext|>",
            "it's 12,345\n\n  don't!", "\U0001f600́ 中文 字", "the cat sat on the mat and the cat sat on the mat"]


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """Every odd text, some twice, with null and repeated ids."""
    rows = [*enumerate(texts), (3, "a"), (3, "b c"), (None, None), (None, "the end")]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
