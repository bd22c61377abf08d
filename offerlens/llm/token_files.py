"""Read and write a tokenised corpus as Simple-8b encoded shards, sorted by ascending ``doc_id``.

A folder contains ``shards/*.s8b`` and a Parquet ``manifest`` that lists them in order. Each shard
is an array file with the fields of :class:`simple8b.PackedBlocks`, plus ``doc_ids`` and their
``doc_offsets`` into the shard's token ids. The manifest is written last, so a folder without one
is incomplete.
"""

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerlens.llm import corpus, simple8b
from offerlens.llm.array_files import read_arrays, write_arrays
from offerlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    chunk_slices,
    from_binary_array,
    sizes_to_offsets,
    concat_ranges,
)
from offerlens.llm.tasks import Columns, map_partitions, releasing_shuffles
from offerlens.operators.windows import SLICED_WINDOWS
from offerlens.session import get_num_tasks
from offerlens.sources import filesystem
from offerlens.sources.scratch import Workspace
from offerlens.sources.stages import read_stage, write_stage

_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, n_docs bigint, n_ids bigint, n_bytes bigint"
)
_BATCH_BYTES = 2**22
_IDS_PER_BATCH = 2**19
_MAX_CACHE_BYTES = 2**23
_WORDS_PER_BATCH = 1024
_NONSTANDARD_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 2**25,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, write the shards and return the manifest.

    The tokenizer adds no special tokens. Null or empty text encodes to just ``end_id``. Rows are
    deduplicated by ``doc_id``, keeping the longest text. Rows with a null ``doc_id`` cannot be
    ordered and are dropped. Other columns are ignored.

    Raises:
        FileExistsError: The folder already contains a manifest.
    """
    spark = docs.sparkSession
    manifest_path = filesystem.join(folder, "manifest")
    if filesystem.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = corpus.deduplicate_by_id(corpus.select_texts_with_id(docs))
    sorted_df = texts_df.repartitionByRange(
        get_num_tasks(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    write_partition = partial(
        _write_shards, _shard_folder(spark, folder), tokenizer, end_id, shard_bytes
    )
    with Workspace(spark, "token-files") as workspace:
        with releasing_shuffles(spark):
            shards_df = workspace.store(
                map_partitions(
                    sorted_df, write_partition, _MANIFEST_SCHEMA, _BATCH_BYTES
                )
            )
        cumulative_df = SLICED_WINDOWS.running_sums(
            shards_df, [], ["first_doc_id"], start=F.col("n_ids")
        )
        manifest_df = cumulative_df.withColumn("start", F.col("start") - F.col("n_ids"))
        return write_stage(manifest_df, manifest_path, replace=False)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and token ``ids``.

    ``ids_crc32`` is the checksum of the decoded ids as little-endian 32-bit integers.
    """
    shards_df = read_stage(spark, filesystem.join(folder, "manifest")).select(
        "file", "start"
    )
    return map_partitions(
        shards_df.repartition(get_num_tasks(spark)),
        partial(_read_shards, _shard_folder(spark, folder)),
        "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint",
    )


class WordCachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Standard byte-level pre-tokenisation never merges a word with the whitespace, comma or period
    that follows it and uses no lookbehind, so texts can safely be split at those boundaries. Token
    ids are cached for the first 8 MiB of distinct words. Other tokenizers fall back to encoding
    whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _has_standard_split(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        if not self._splits_at_words:
            encoded = [self._ids_of(text, False) for text in texts.to_pylist()]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )
        text_bytes, text_offsets = from_binary_array(texts)
        boundaries = _word_boundaries(text_bytes, text_offsets)
        words = to_binary_array(text_bytes, boundaries).dictionary_encode()
        ids, offsets, cache_indices = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        sizes = (offsets[cache_indices + 1] - offsets[cache_indices])[codes]
        token_ids = ids[concat_ranges(offsets[cache_indices][codes], sizes)]
        return (
            token_ids,
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up distinct words in the cache and tokenise any misses.

        Returns the token ids and offsets of all cached and new words, and each input word's index
        into those offsets.
        """
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_strings = new_words.cast(pa.large_string()).to_pylist()
        batch_starts = range(0, len(word_strings) + 1, _WORDS_PER_BATCH)
        new_ids = np.concatenate(
            [
                self._ids_of(word_strings[i : i + batch_starts.step], True)
                for i in batch_starts
            ]
        )
        # Each byte belongs to exactly one token, so cumulative token lengths locate the word ends.
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[new_ids]),
            from_binary_array(new_words)[1][1:],
        )
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        if self._words.nbytes - 8 * len(self._words) < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._offsets = ids, offsets
        return ids, offsets, cache_indices

    def _ids_of(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def _word_boundaries(text_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where the standard pre-tokenizer is guaranteed to split."""
    prev_bytes = text_bytes[1:-1]
    next_bytes = text_bytes[2:]
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F) | (
        text_bytes[:-2] >= 0xC3
    ) & (text_bytes[:-2] < 0xE0)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[2:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[2:-1] |= is_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _has_standard_split(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(map(model.get, _NONSTANDARD_OPTIONS))
        and all(
            all("!" <= char <= "~" and char not in ",." for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCachingEncoder:
    return WordCachingEncoder(definition)


def _shard_folder(spark: SparkSession, folder: str) -> str:
    return filesystem.qualify_path(spark, filesystem.join(folder, "shards"))


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder, encoded_batches = _get_encoder(tokenizer.value), []
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"].fill_null(""))
        packed = simple8b.encode(np.insert(ids, offsets[1:], end_id))
        encoded_batches.append(
            (batch["doc_id"].to_numpy().copy(), np.diff(offsets) + 1, packed)
        )
        if sum(packed.words.nbytes for *_, packed in encoded_batches) >= shard_bytes:
            yield _write_shard(folder, encoded_batches)
            encoded_batches = []
    if encoded_batches:
        yield _write_shard(folder, encoded_batches)


def _write_shard(folder: str, encoded_batches: list[tuple]) -> Columns:
    doc_ids, sizes, packed = zip(*encoded_batches)
    doc_ids = np.concatenate(doc_ids)
    offsets = sizes_to_offsets(np.concatenate(sizes))
    arrays = {"doc_ids": doc_ids, "doc_offsets": offsets} | simple8b.concatenate(
        packed
    )._asdict()
    filename = write_arrays(folder, f"from{doc_ids[0]:020d}", ".s8b", arrays)
    n_bytes = sum(array.nbytes for array in arrays.values())
    return [filename], doc_ids[:1], [len(doc_ids)], offsets[-1:], [n_bytes]


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        arrays = read_arrays(folder, shard["file"])
        doc_ids = arrays.pop("doc_ids")
        offsets = arrays.pop("doc_offsets")
        for chunk in chunk_slices(np.diff(offsets), _IDS_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            ids = simple8b.decode(
                simple8b.PackedBlocks(**arrays), bounds[0], bounds[-1]
            ).astype("<i4")
            local_offsets = bounds - bounds[0]
            checksums = [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(ids, local_offsets[1:-1])
            ]
            yield doc_ids[chunk], shard["start"] + bounds[:-1], to_list_array(
                ids, local_offsets
            ), checksums
