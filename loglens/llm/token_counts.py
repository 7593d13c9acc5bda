"""Exact token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import bpe, ragged, resources


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` in UTF-8 and ``n_tokens``.

    Counts equal those of the tokenizer library, without begin or end tokens.
    Marker strings inside a text count as one token each.  Words are encoded
    by rank-synchronous merging (``loglens.llm.bpe``).

    A null text counts as empty: no bytes, no tokens.  Repeated rows give
    repeated results, other columns are left out, and an empty table gives an
    empty result.
    """
    name = resources.ship(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = bpe.encoder(resources.shipped(name))
        for batch in batches:
            texts = ragged.as_text(batch)
            counts = [encoder.count(texts[part]) for part in ragged.slices(texts)]
            yield pd.Series(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
