"""SentencePiece encoding and decoding of documents. No shuffle is required; only the vocabulary is broadcast."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.piece_model import PieceModel
from gridframe.llm.tasks import add_columns, share
from gridframe.llm.text import TextBlock, sizes_to_bounds


def _encode(model: PieceModel, block: TextBlock) -> list[np.ndarray]:
    return [model.encode(text.decode(errors="replace")) for text in block.texts]


def _to_list_array(token_ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_bounds([len(row) for row in token_ids]), np.concatenate(token_ids)
    )


def encode(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids`, encoding the full text without BOS or EOS tokens. Null or empty text yields an empty array."""
    model_bc = share(docs_df.sparkSession, model)
    return add_columns(
        docs_df,
        lambda block: [_to_list_array(_encode(model_bc.value, block))],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    A null or empty array yields an empty string. Null and out-of-vocabulary ids are decoded as the unknown token.
    """
    model_bc = share(encoded_df.sparkSession, model)

    @F.arrow_udf("string")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        token_ids = np.split(
            id_lists.flatten().fill_null(-1).to_numpy(),
            np.cumsum(id_lists.value_lengths().fill_null(0)),
        )
        return pa.array(map(model_bc.value.decode, token_ids[:-1]), pa.string())

    return encoded_df.withColumn("decoded", decode_tokens("token_ids"))


def round_trip(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids` and `decoded` in a single Python pass. Equivalent to `encode` followed by `decode`."""
    model_bc = share(docs_df.sparkSession, model)

    def encode_and_decode(block: TextBlock) -> list:
        token_ids = _encode(model_bc.value, block)
        return [
            _to_list_array(token_ids),
            [model_bc.value.decode(row) for row in token_ids],
        ]

    return add_columns(
        docs_df, encode_and_decode, "token_ids array<int>, decoded string"
    )
