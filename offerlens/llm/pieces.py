"""SentencePiece encoding (with BPE-dropout) and decoding for DataFrame columns."""

import os
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.draws import random_bits
from offerlens.llm import corpus
from offerlens.llm.arrays import to_list_array, from_list_array
from offerlens.llm.merge_dropout import PieceModel
from offerlens.llm.tasks import Columns, row_function

_BATCH_BYTES = 2**19


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add sampled token ``ids`` and a ``round_trip`` flag for whether they decode to the input text.

    Each candidate merge is skipped with probability ``dropout``. Sampling depends only on the seed,
    the ``doc_id`` and the position in the text, so task retries are deterministic and a new seed
    gives a new epoch. Without dropout the ids match SentencePiece's, except that a literal U+2581
    is encoded as bytes so that it does not decode to a space.

    Every row is encoded. A null or empty text produces no tokens. Rows with the same ``doc_id``,
    including null, use the same random draws.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    encode = partial(_encode_batch, _broadcast_model(docs, model_path), dropout)
    encode_udf = row_function(
        docs.sparkSession, encode, "ids array<int>, round_trip boolean", _BATCH_BYTES
    )
    dropout_key = random_bits("merge dropout", seed, F.col("doc_id").cast("bigint"))
    return corpus.expand_struct(
        corpus.ensure_min_partitions(docs),
        encode_udf(corpus.text_column(), dropout_key),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Control pieces and null lists produce no text."""
    decode = partial(_decode_batch, _broadcast_model(df, model_path))
    return corpus.expand_struct(
        df, row_function(df.sparkSession, decode, "text string")("ids")
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    serialised = Path(model_path).read_bytes()
    _load_model(serialised)
    return df.sparkSession.sparkContext.broadcast(serialised)


@lru_cache(maxsize=2)
def _load_model(serialised: bytes) -> PieceModel:
    return PieceModel(serialised)


def _encode_batch(
    shared: Broadcast, dropout: float, column: pa.Array, keys: pa.Array
) -> Columns:
    model = _load_model(shared.value)
    texts = column.fill_null("").to_pylist()
    ids, offsets = model.encode(texts, keys.to_numpy(), dropout)
    decoded_texts = model.decode(ids, offsets)
    return to_list_array(ids, offsets), [
        text == decoded for text, decoded in zip(texts, decoded_texts)
    ]


def _decode_batch(shared: Broadcast, ids: pa.Array) -> Columns:
    return [_load_model(shared.value).decode(*from_list_array(ids))]
