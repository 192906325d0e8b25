"""Read and write compact files of token ids, in document order, for model training.

Ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte, and encoded
with :mod:`linkloom.llm.stream_vbyte`. Parquet is only the container: it provides atomic commits on
any file system and lets readers seek by ``doc_id`` or ``start``. The directory layout is:

* ``ranks/`` holds the ``token_id`` and ``frequency`` of every ``rank``.
* ``tokens/shard=N/`` holds ``doc_id``, ``start``, ``n_tokens``, ``control`` and ``data``. Shards,
  and the rows within each file, are sorted by ascending ``doc_id``.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from linkloom.llm import stream_vbyte, words
from linkloom.llm.corpus import valid_utf8_text, releasing_shuffles
from linkloom.llm.words import Batches
from linkloom.sources import files
from linkloom.sources.scratch import snapshot

_TOKEN_SCHEMA = (
    "doc_id BIGINT, start BIGINT, n_tokens BIGINT, control BINARY, data BINARY"
)
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 200
_PROBE_TEXT = "It's  a Café, isn't it?\n\n  New York:\t12.50$ (a&b)!\r\nİ. Done "


def _encode_words(tokenizer: Tokenizer, new_words: list[str]) -> pa.ListArray:
    """Encode words in batches, using token offsets to split the result into one id list per word."""
    ids, counts = [], [np.zeros(0, np.int64)]
    for batch_start in range(0, len(new_words), _WORDS_PER_CALL):
        batch = new_words[batch_start : batch_start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        bounds = words.lengths_to_offsets([len(word) + 1 for word in batch])
        counts.append(
            np.diff(np.searchsorted([start for start, _ in encoding.offsets], bounds))
        )
        ids.append(encoding.ids)
    values = np.fromiter(chain.from_iterable(ids), np.uint32)
    return words.list_array(values, words.lengths_to_offsets(np.concatenate(counts)))


def _encode_with_word_cache(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict
) -> pa.ListArray:
    """Encode texts, tokenising only uncached words and adding them to ``cache`` if they fit."""
    split_texts = words.cut(texts)
    cached_words, ids = cache.get("words") or (
        pa.array([], pa.binary()),
        pa.array([], _ID_LIST_TYPE),
    )
    indices = words.find_dictionary_indices(cached_words, split_texts.distinct)
    new_words = split_texts.distinct.filter(indices < 0)
    indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
    ids = pa.concat_arrays(
        [ids, _encode_words(tokenizer, words.decode_strings(new_words))]
    )
    if cached_words.nbytes + new_words.nbytes + ids.nbytes <= _CACHE_BYTES:
        cache["words"] = pa.concat_arrays([cached_words, new_words]), ids
    return split_texts.spell(ids.take(indices))


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return pa.array([encode(text).ids for text in texts.to_pylist()], _ID_LIST_TYPE)


def _tokenize(shared: Broadcast, id_type: np.dtype, batches: Batches) -> Batches:
    """Tokenise one shard. The word cache is stored on the broadcast value for reuse across tasks."""
    tokenizer = Tokenizer.from_str(shared.value["tokenizer"])
    probe = pa.array([_PROBE_TEXT])
    can_cache_words = _encode_with_word_cache(
        tokenizer, probe, {}
    ) == _encode_full_texts(tokenizer, probe)
    encode = (
        partial(_encode_with_word_cache, cache=shared.value)
        if can_cache_words
        else _encode_full_texts
    )
    tokens_written = 0
    for block in words.blocks(batches):
        id_lists = encode(tokenizer, block["text"])
        ends = id_lists.offsets.to_numpy()[1:]
        ids = np.insert(
            id_lists.values.to_numpy(), ends, shared.value["end_id"]
        ).astype(id_type)
        offsets = words.lengths_to_offsets(id_lists.value_lengths().to_numpy() + 1)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": words.binary_array(ids, offsets * ids.itemsize),
            }
        )
        tokens_written += len(ids)


def _count_ids(n_ids: int, id_type: np.dtype, batches: Batches) -> Batches:
    counts = np.zeros(n_ids, np.int64)
    for block in words.blocks(batches, "ids"):
        counts += np.bincount(
            words.get_binary_buffers(block["ids"])[0].view(id_type), minlength=n_ids
        )
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _compress(shared: Broadcast, id_type: np.dtype, batches: Batches) -> Batches:
    id_to_rank, shard_starts = shared.value
    for block in words.blocks(batches, "ids"):
        ranks = id_to_rank[words.get_binary_buffers(block["ids"])[0].view(id_type)]
        control, data = stream_vbyte.encode(ranks, block["n_tokens"].to_numpy())
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "start": shard_starts[block["shard"].to_numpy()]
                + block["offset"].to_numpy(),
                "n_tokens": block["n_tokens"],
                "control": control,
                "data": data,
                "shard": block["shard"],
            }
        )


def _decompress(shared: Broadcast, packed: bool, batches: Batches) -> Batches:
    for block in words.blocks(batches, "data"):
        counts = block["n_tokens"].to_numpy()
        ids = shared.value[stream_vbyte.decode(block["control"], block["data"], counts)]
        offsets = words.lengths_to_offsets(counts)
        if packed:
            column = words.binary_array(ids, 4 * offsets)
        else:
            column = words.list_array(ids.view(np.int32), offsets)
        yield block.select(["doc_id", "start", "n_tokens"]).append_column("ids", column)


def _sum_by_index(
    df: DataFrame, index_col: str, value_col: str, size: int
) -> np.ndarray:
    sums = df.groupBy(index_col).agg(F.sum(value_col).alias(value_col)).toArrow()
    dense = np.zeros(size, np.int64)
    dense[sums[index_col].to_numpy()] = sums[value_col].to_numpy()
    return dense


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id`` and write to a new directory.

    Every row is written without truncation, and other columns are dropped. Null or empty text is
    written as just ``end_id``. Null ids sort first, and rows with duplicate ids are ordered by a
    hash of the text. Empty input produces files with no rows. Only one count per token id and one
    per shard are collected to the driver.
    """
    spark = docs.sparkSession
    files.require_paths_absent(spark, path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_ids - 1)
    shared = spark.sparkContext.broadcast(
        {"tokenizer": tokenizer.to_str(), "end_id": end_id}
    )

    sort_keys = "doc_id", xxhash64("text")
    with releasing_shuffles(spark):
        encoded = snapshot(
            docs.select(col("doc_id").cast("bigint"), valid_utf8_text())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_tokenize, shared, id_type),
                "doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids BINARY",
            )
            .withColumn("shard", spark_partition_id()),
            shards=expr("nvl(max(shard) + 1, 0)"),
        )
    shared.destroy()

    counts = encoded.frame.select("ids").mapInArrow(
        partial(_count_ids, n_ids, id_type), "token_id BIGINT, count BIGINT"
    )
    frequency = _sum_by_index(counts, "token_id", "count", n_ids)
    rank_to_id = np.argsort(-frequency, kind="stable")
    ranks = pa.table(
        {
            "rank": np.arange(n_ids),
            "token_id": rank_to_id,
            "frequency": frequency[rank_to_id],
        }
    )
    files.write_table(spark.createDataFrame(ranks).coalesce(1), f"{path}/ranks")

    shard_sizes = _sum_by_index(
        encoded.frame, "shard", "n_tokens", encoded.metrics["shards"]
    )
    lookup_tables = np.argsort(rank_to_id).astype(np.uint32), words.lengths_to_offsets(
        shard_sizes
    )
    compressed = encoded.frame.mapInArrow(
        partial(_compress, spark.sparkContext.broadcast(lookup_tables), id_type),
        f"{_TOKEN_SCHEMA}, shard INT",
    ).sortWithinPartitions("shard", "start")
    files.writer_with_success_marker(compressed).parquet(
        f"{path}/tokens", partitionBy="shard", compression="uncompressed"
    )
    encoded.discard()


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Args:
        packed: Return ``ids`` as little-endian uint32 bytes instead of an array.
    """
    if not files.is_committed(spark, f"{path}/tokens"):
        raise FileNotFoundError(f"no finished token files in {path}")
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = spark.sparkContext.broadcast(
        ranks["token_id"].to_numpy().astype("<u4")
    )
    compressed = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/tokens")
    return compressed.mapInArrow(
        partial(_decompress, rank_to_id, packed),
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}",
    )
