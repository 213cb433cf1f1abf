"""Token ids stored in raw binary shards, with constant-time lookup by document key.

A store is a folder with the following layout:

* ``shards/NAME.ids`` contains only the token ids of consecutive documents, as little-endian integers.
  ``shards/NAME.ends`` contains the end offset of each of those documents, as 64-bit integers.
* ``shard_list`` is a Parquet manifest with each shard's ``name`` and ``start`` (its global token offset).
  Only the listed shards are valid, since failed tasks may leave orphaned files.
* ``index/N.npz`` indexes the keys that hash to bucket N. A minimal perfect hash function maps a key to its
  ``_INDEX_ENTRY_DTYPE`` entries, and a fingerprint check rejects keys that were never stored.
* ``store.json`` is written last and marks the store as complete.
"""

from __future__ import annotations

import io
import math
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    format_string,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsloom.llm.batches import (
    expand_ranges,
    offsets_from_lengths,
    run_bounds,
    text_batches,
)
from newsloom.llm.documents import utf8
from newsloom.llm.perfect_hash import PerfectHash
from newsloom.llm.shared_files import (
    create_file,
    open_file,
    write_file_atomically,
    qualify_path,
    read_ranges,
)
from newsloom.llm.sharing import CachedBroadcast
from newsloom.llm.tokenizer import ENCODE_BYTES, Encoder, split_bytes
from newsloom.llm.workspace import Workspace
from newsloom.operators.ordering import running_totals
from newsloom.session import extend_schema, get_shuffle_partitions
from newsloom.sources import files

# An entry covers one key's documents in one shard. ``offset`` is the shard-local token offset, ``start`` the global one.
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in (
            "fingerprint",
            "shard",
            "attempt",
            "offset",
            "n_tokens",
            "n_documents",
            "start",
        )
    ]
)
_SHARD_NAME = "%016x-%016x"
_KEYS_PER_BUCKET = 500_000
# Averaging at least this many keys per bucket avoids empty buckets.
_MIN_KEYS_PER_BUCKET = 128
_IDS_PER_READ = 2**19


@dataclass(frozen=True)
class TokenStore:
    """A fully written store. ``key_type`` is the keys' SQL type and ``id_type`` is the token ids' NumPy dtype."""

    folder: str
    key_type: str
    id_type: str
    n_buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open a store written by ``write_token_store``."""
        return cls(
            qualify_path(spark, folder),
            **files.read_json(spark, f"{folder}/store.json"),
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Read the stored documents for each distinct ``doc_id`` in ``keys``. Unknown keys are skipped.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers. Only the required byte ranges of the shards are fetched.
        """
        keys = keys.select(col("doc_id").cast(self.key_type)).where(
            lit(self.n_buckets > 0)
        )
        lookup_keys = keys.withColumns(_key_hashes()).withColumn(
            "bucket", _bucket(self.n_buckets)
        )
        lookup_keys = (
            lookup_keys.distinct().repartition("bucket").sortWithinPartitions("bucket")
        )
        entries = lookup_keys.mapInArrow(
            partial(_lookup_entries, self.folder),
            _with_long_fields(keys.schema, *_INDEX_ENTRY_DTYPE.names),
        )
        entries = entries.repartition("shard", expr(f"offset div {_IDS_PER_READ}"))
        schema = extend_schema(keys.schema, "start long, n_tokens long, ids binary")
        fetch_tokens = partial(_fetch_tokens, self.folder, np.dtype(self.id_type))
        return entries.sortWithinPartitions("start").mapInArrow(fetch_tokens, schema)


def write_token_store(
    documents: DataFrame, folder: str, encoder: Encoder, shard_tokens: int = 2**27
) -> TokenStore:
    """Tokenize the ``text`` column and write the token ids to a new folder, in ascending ``doc_id`` order.

    Keys may be integers or strings. A shard rolls over once it reaches ``shard_tokens`` tokens, but documents are never
    split across shards. A null or empty text is stored as just the end id. Null is a valid key and sorts first.
    Rows that share a key, including exact duplicates, are all stored under that key, ordered by text hash.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if files.list_dir(spark, folder):
        raise FileExistsError(folder)
    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select("doc_id", utf8("text").alias("text")).repartitionByRange(
        *sort_keys
    )
    texts = texts.sortWithinPartitions(*sort_keys).withColumns(_key_hashes())
    write_shards = partial(
        _write_shards, folder, CachedBroadcast(encoder), shard_tokens
    )
    with Workspace(spark, "token-store") as workspace:
        entries = workspace.table(
            texts.mapInArrow(
                write_shards,
                _with_long_fields(
                    StructType(), "key_hash", *_INDEX_ENTRY_DTYPE.names[:-1]
                ),
            )
        )
        sizes = entries.groupBy("shard", "attempt").agg(F.sum("n_tokens").alias("size"))
        shards = workspace.table(
            sizes.join(
                running_totals(sizes, [], "shard", ["size"]).drop("size"), "shard"
            )
        )
        shards = shards.withColumn("base", col("running_size") - col("size"))
        shard_name = format_string(_SHARD_NAME, "shard", "attempt").alias("name")
        manifest = shards.select(
            shard_name, col("base").alias("start"), col("size").alias("n_tokens")
        )
        manifest.write.parquet(f"{folder}/shard_list")

        n_keys = entries.agg(approx_count_distinct("key_hash")).first()[0]
        n_buckets = min(get_shuffle_partitions(spark), n_keys // _MIN_KEYS_PER_BUCKET)
        n_buckets = max(n_buckets, math.ceil(n_keys / _KEYS_PER_BUCKET))
        entries = entries.join(shards.select("shard", "base"), "shard")
        entries = entries.withColumns(
            {"start": col("base") + col("offset"), "bucket": _bucket(n_buckets)}
        )

        def write_index(bucket: pa.Table) -> pa.Table:
            write_file_atomically(
                _index_path(folder, bucket["bucket"][0].as_py()),
                _build_bucket_index(bucket),
            )
            return bucket.select(["bucket"])[:1]

        entries.groupBy("bucket").applyInArrow(write_index, "bucket long").agg(
            F.max("bucket")
        ).first()
    key_type = documents.schema["doc_id"].dataType.simpleString()
    metadata = {
        "key_type": key_type,
        "id_type": encoder.id_type.str,
        "n_buckets": n_buckets,
    }
    files.write_json(spark, f"{folder}/store.json", metadata)
    return TokenStore(folder, **metadata)


def _shard_path(folder: str, shard: int, attempt: int) -> str:
    return f"{folder}/shards/{_SHARD_NAME % (shard, attempt)}"


def _index_path(folder: str, bucket: int) -> str:
    return f"{folder}/index/{bucket}.npz"


def _key_hashes() -> dict[str, Column]:
    return {name: xxhash64(lit(name), "doc_id") for name in ("key_hash", "fingerprint")}


def _bucket(n_buckets: int) -> Column:
    return pmod("key_hash", lit(max(n_buckets, 1)))


def _with_long_fields(schema: StructType, *names: str) -> StructType:
    return extend_schema(schema, ", ".join(f"{name} long" for name in names))


def _write_shards(
    folder: str,
    encoder: CachedBroadcast[Encoder],
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one range partition to shards. File names are unique per task attempt to avoid write conflicts."""
    attempt = secrets.randbits(63)
    remaining_batches = text_batches(batches, min(ENCODE_BYTES, shard_tokens))
    for shard, first_batch in zip(
        count(TaskContext.get().partitionId() << 24), remaining_batches
    ):
        path = _shard_path(folder, shard, attempt)
        tokens_written = 0
        with create_file(f"{path}.ids") as ids_file, create_file(
            f"{path}.ends"
        ) as ends_file:
            for batch in chain([first_batch], remaining_batches):
                ids, bounds = encoder.value.encode(batch["text"])
                ids_file.write(ids)
                ends_file.write((tokens_written + bounds[1:]).astype("<i8"))
                key_runs = run_bounds(
                    np.asarray(batch["key_hash"]), np.asarray(batch["fingerprint"])
                )
                yield pa.record_batch(
                    {
                        "key_hash": batch["key_hash"].take(key_runs[:-1]),
                        "fingerprint": batch["fingerprint"].take(key_runs[:-1]),
                        "shard": np.full(len(key_runs) - 1, shard),
                        "attempt": np.full(len(key_runs) - 1, attempt),
                        "offset": tokens_written + bounds[key_runs[:-1]],
                        "n_tokens": np.diff(bounds[key_runs]),
                        "n_documents": np.diff(key_runs),
                    }
                )
                tokens_written += len(ids)
                if tokens_written >= shard_tokens:
                    break


def _build_bucket_index(bucket: pa.Table) -> bytes:
    keys = np.asarray(bucket["key_hash"])
    perfect_hash = PerfectHash.of(keys)
    slots = perfect_hash.slots(keys)
    entries = np.rec.fromarrays(
        [np.asarray(bucket[name]) for name in _INDEX_ENTRY_DTYPE.names],
        _INDEX_ENTRY_DTYPE,
    )
    entries = entries[np.lexsort((entries["start"], slots))]
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **vars(perfect_hash),
        slot_bounds=offsets_from_lengths(np.bincount(slots)),
        entries=entries,
    )
    return buffer.getvalue()


def _lookup_entries(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    loaded_bucket = None
    for batch in batches:
        for start, stop in pairwise(run_bounds(np.asarray(batch["bucket"]))):
            keys = batch[start:stop]
            if loaded_bucket != (bucket := keys["bucket"][0].as_py()):
                with open_file(_index_path(folder, bucket)) as file:
                    arrays = dict(np.load(io.BytesIO(file.read())))
                slot_bounds, entries = arrays.pop("slot_bounds"), arrays.pop("entries")
                perfect_hash = PerfectHash(**arrays)
                loaded_bucket = bucket
            slots = perfect_hash.slots(np.asarray(keys["key_hash"]))
            n_entries = np.where(
                slots < 0, 0, slot_bounds[slots + 1] - slot_bounds[slots]
            )
            key_idx, entry_idx = expand_ranges(slot_bounds[slots], n_entries)
            is_match = (
                entries["fingerprint"][entry_idx]
                == np.asarray(keys["fingerprint"])[key_idx]
            )
            matches = {
                name: entries[name][entry_idx[is_match]]
                for name in _INDEX_ENTRY_DTYPE.names
            }
            yield pa.record_batch(
                {"doc_id": keys["doc_id"].take(key_idx[is_match])} | matches
            )


def _fetch_tokens(
    folder: str, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop in pairwise(run_bounds(np.asarray(batch["shard"]))):
            path = _shard_path(
                folder, batch["shard"][first].as_py(), batch["attempt"][first].as_py()
            )
            byte_starts = np.asarray(batch["offset"][first:stop]) * id_type.itemsize
            byte_ends = (
                byte_starts
                + np.asarray(batch["n_tokens"][first:stop]) * id_type.itemsize
            )
            with open_file(f"{path}.ids") as file:
                for payloads in read_ranges(
                    file, byte_starts.tolist(), byte_ends.tolist()
                ):
                    ids = np.frombuffer(b"".join(payloads), id_type).astype("<u4")
                    yield _build_document_batch(
                        batch[first : first + len(payloads)], ids, path
                    )
                    first += len(payloads)


def _build_document_batch(
    entries: pa.RecordBatch, ids: np.ndarray, path: str
) -> pa.RecordBatch:
    offsets, lengths, n_documents = (
        np.asarray(entries[name]) for name in ("offset", "n_tokens", "n_documents")
    )
    entry_idx = np.arange(len(offsets))
    starts = np.asarray(entries["start"])
    if (n_documents > 1).any():
        with open_file(f"{path}.ends") as file:
            bounds = np.concatenate([[0], np.frombuffer(file.read(), "<i8")])
        entry_idx, doc_idx = expand_ranges(bounds.searchsorted(offsets), n_documents)
        starts = (starts - offsets)[entry_idx] + bounds[doc_idx]
        lengths = bounds[doc_idx + 1] - bounds[doc_idx]
    columns = {
        "start": starts,
        "n_tokens": lengths,
        "ids": split_bytes(ids, offsets_from_lengths(lengths)),
    }
    return pa.record_batch({"doc_id": entries["doc_id"].take(entry_idx)} | columns)
