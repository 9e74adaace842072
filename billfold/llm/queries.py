"""Jobs over a folder of tables, with the parameters used in production.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from billfold.llm import bpe, packed_ids, token_counts
from billfold.llm.collocations import document_collocations
from billfold.llm.decontamination import document_contamination
from billfold.llm.near_copies import document_groups
from billfold.llm.ordinal import document_grades
from billfold.llm.repetition import document_repetition
from billfold.llm.secrets import document_secrets
from billfold.llm.substrings import document_repeats
from billfold.llm.url_filter import page_verdicts

__all__ = ["document_collocations", "document_contamination", "document_grades", "document_groups", "document_repeats",
           "document_repetition", "document_round_trip", "document_secrets", "document_token_counts", "packed_documents",
           "page_verdicts"]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the 50k byte-level vocabulary, and whether they exceed 1,024."""
    return token_counts.document_token_counts(spark, folder, _tokenizer("byte_bpe_50k.json"))


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids under the 50k byte-level vocabulary and of the text they decode to."""
    return bpe.document_round_trip(spark, folder, _tokenizer("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents' ids under the 49k word vocabulary at 16 bits each, and read them back."""
    return packed_ids.packed_documents(spark, folder, _tokenizer("word_bpe_49k.json"))
