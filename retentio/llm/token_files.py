"""Token ids of documents in ORC files that can be pruned by document id.

Files are cut by ranges of doc_id and sorted by it. ORC stores the ids as
run-length encoded integers in stripes, with row indexes and a Bloom filter on
doc_id, so a look-up reads only the stripes that can hold the document and
stripes are read in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.graphs import shared_folder, stored
from retentio.llm.words import ragged, slices, words_of

END_ID = 1
CACHE_IDS = 4_000_000
CHUNKS_AT_ONCE = 4_000
SLICE = 1 << 19
ROWS_PER_FILE = 8_000
STRIPE_BYTES = 16 << 20

# Texts are cut at ASCII white space and between ASCII letters and signs, which no token of a word tokenizer
# crosses. Signs of contractions and special tokens (' < | >) stay with their neighbours.
_CHUNK_BYTES = np.arange(256, dtype=np.uint8)
_CHUNK_BYTES[0] = 255
_CHUNK_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_CHUNK_KINDS = np.zeros(256, np.uint8)
_CHUNK_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_CHUNK_KINDS[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = 2


class Encoder:
    """Encode texts with a tokenizer that drops white space and never merges across it.

    Each distinct stretch without white space is encoded once by the tokenizer
    and remembered in flat arrays sorted by its hash; the memory is emptied when
    it holds CACHE_IDS ids.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 65536 else np.int32
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)

    def learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        """Encode the chunks of new keys, in ascending order of key."""
        sizes, ids = [], [self.ids]
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            codes = [x.ids for x in self.tokenizer.encode_batch_fast(chunks[at:at + CHUNKS_AT_ONCE], add_special_tokens=False)]
            sizes += map(len, codes)
            ids.append(np.fromiter((i for c in codes for i in c), self.kind))
        sizes = np.array(sizes, np.int32)
        starts = (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32)
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts, self.sizes = np.insert(self.starts, place, starts), np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate(ids)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """Yield (first row, ids of each text and END_ID) for runs of texts; null counts as empty."""
        for row, data, rows in slices(column, SLICE):
            if len(self.ids) > CACHE_IDS:
                self.clear()
            found = words_of(data, rows, _CHUNK_BYTES, _CHUNK_KINDS)
            keys, sample, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
            if len(keys):
                place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
                new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
                if new.any():
                    raw, at = data.tobytes(), sample[new]
                    self.learn(keys[new], [raw[s:e].decode("utf-8") for s, e in
                                           zip(found.starts[at].tolist(), found.ends[at].tolist())])
            slot = np.searchsorted(self.keys, keys)[inverse]
            sizes = self.sizes[slot].astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes)))[found.first]
            ids = self.ids[ragged(self.starts[slot].astype(np.int64), sizes)].astype(np.int32)
            offsets = (ends + np.arange(len(ends))).astype(np.int32)
            yield row, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.insert(ids, ends[1:], END_ID)))


_encoders: dict[str, Encoder] = {}


def encoder(file: str) -> Encoder:
    """The encoder of this Python process; what it has learnt serves all later tasks of the process."""
    if file not in _encoders:
        _encoders[file] = Encoder(file)
    return _encoders[file]


def write_tokens(documents: DataFrame, path: str, tokenizer: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write doc_id and token_ids as ORC files in ascending order of doc_id.

    Null texts are empty, and each document ends with END_ID. Rows with equal
    ids are all kept, next to each other in the order of their text's hash; a
    null id comes first. `tokenizer` is the path of a file that every executor
    can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Results leave in small runs, so a task never holds the ids of a whole batch.
            for row, ids in encoder(tokenizer).encode(batch["text"]):
                keys = batch.slice(row, len(ids))
                yield pa.RecordBatch.from_arrays([keys["doc_id"], keys["text_key"], ids], ["doc_id", "text_key", "token_ids"])

    files = max(1, -(-documents.count() // rows_per_file), documents.sparkSession.sparkContext.defaultParallelism)
    # The texts are dealt before they are encoded: the search for range bounds reads its input once more.
    dealt = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").repartitionByRange(
        files, "doc_id", "text_key")
    encoded_rows = dealt.mapInArrow(encode, f"doc_id {dict(dealt.dtypes)['doc_id']}, text_key long, token_ids array<int>")
    (encoded_rows.sortWithinPartitions("doc_id", "text_key")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000")
     .option("orc.stripe.size", str(STRIPE_BYTES)).option("orc.compress", "ZSTD").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, text_key, token_ids. Filters on doc_id skip files and stripes."""
    return spark.read.schema("doc_id long, text_key long, token_ids array<int>").orc(path)


def checksum(column: pa.Array) -> pa.Array:
    offsets, ids = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())


def token_positions(tokens: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids before it in id order), n_tokens and the checksum of its ids.

    Files hold consecutive ranges of the order. The running count is taken
    within each file and shifted by the totals of the files before it, so no
    task holds the whole order.
    """
    crc = F.arrow_udf(checksum, "long")
    rows = stored(tokens.select("doc_id", "text_key", F.size("token_ids").cast("long").alias("n_tokens"),
                                crc("token_ids").alias("ids_crc32"), F.col("_metadata.file_path").alias("_file")), "index")
    files = rows.groupBy("_file").agg(F.min(F.struct("doc_id", "text_key")).alias("_low"), F.sum("n_tokens").alias("_all"))
    before = files.select("_file", F.coalesce(F.sum("_all").over(
        Window.orderBy("_low").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    order = Window.partitionBy("_file").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_end", F.sum("n_tokens").over(order)).join(before, "_file").select(
        "doc_id", (F.col("_before") + F.col("_end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def encoded(spark: SparkSession, documents: DataFrame, path: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' tokens to `path` and return where they lie, read back from the files.

    By default `path` is a new folder beside the checkpoints, and `tokenizer` is
    word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = path or shared_folder(spark, "tokens")
    write_tokens(documents, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_positions(read_tokens(spark, path))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write them as ORC, and read back where each one's ids lie, with a checksum."""
    return encoded(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
