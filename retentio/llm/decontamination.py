"""Find benchmark passages in training documents by their word windows.

The windows of the test items are hashed and broadcast in blocks of bounded
size. Every document's windows are looked up in the block, and each hit is
confirmed word by word before it counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.graphs import stored
from retentio.llm.words import WORD_BYTES, slices, words_of

WINDOW = 13
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 22
FOUND = "n_words long, spans array<struct<first:long,last:long,low:long,high:long>>, items array<string>"


class WindowIndex:
    """The windows of some items: hashes by window length, and the words behind each hash."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.windows: dict[tuple[int, int], list[tuple[tuple[bytes, ...], set[str]]]] = {}
        if items:
            texts = pa.array([text for _, text in items], pa.string())
            for at, data, rows in slices(texts):
                found = words_of(data, rows)
                low = WORD_BYTES[data]
                sizes = np.diff(found.first)
                row_of = found.row_of
                for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
                    for k, h in zip(*(x.tolist() for x in found.runs(length))):
                        row = int(row_of[k])
                        if length == min(int(sizes[row]), window):
                            words = tuple(low[s:e].tobytes() for s, e in
                                          zip(found.starts[k:k + length], found.ends[k:k + length]))
                            entries = self.windows.setdefault((length, h), [])
                            for known, owners in entries:
                                if known == words:
                                    owners.add(items[at + row][0])
                                    break
                            else:
                                entries.append((words, {items[at + row][0]}))
        self.hashes, self.filters = {}, {}
        for length in sorted({n for n, _ in self.windows}):
            hashes = np.sort(np.array([h for n, h in self.windows if n == length], np.uint64))
            self.hashes[length] = hashes
            self.filters[length] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[length][hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, column: pa.Array) -> pa.Array:
        """Per text: its word count, the hit stretches (word and byte ranges) and the items found."""
        out = []
        for _, data, rows in slices(column):
            found = words_of(data, rows)
            low = WORD_BYTES[data]
            hits: dict[int, list[tuple[int, int, set[str]]]] = {}
            for length, hashes in self.hashes.items():
                at, h = found.runs(length)
                maybe = np.flatnonzero(self.filters[length][h >> np.uint64(64 - _FILTER_BITS)])
                place = np.minimum(np.searchsorted(hashes, h[maybe]), len(hashes) - 1)
                maybe = maybe[hashes[place] == h[maybe]]
                starts = at[maybe]
                for k, value, row in zip(starts.tolist(), h[maybe].tolist(),
                                         (np.searchsorted(found.first, starts, side="right") - 1).tolist()):
                    words = tuple(low[s:e].tobytes() for s, e in
                                  zip(found.starts[k:k + length], found.ends[k:k + length]))
                    for known, owners in self.windows[length, value]:
                        if known == words:
                            hits.setdefault(row, []).append((k, k + length, owners))
            for row in range(len(rows) - 1):
                spans, items = [], set()
                for first, last, owners in sorted(hits.get(row, []), key=lambda x: x[:2]):
                    items |= owners
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(last, spans[-1][1])
                    else:
                        spans.append([first, last])
                base = int(found.first[row])
                out.append({"n_words": int(found.first[row + 1]) - base, "items": sorted(items), "spans": [
                    {"first": a - base, "last": b - base, "low": int(found.starts[a] - rows[row]),
                     "high": int(found.ends[b - 1] - rows[row])} for a, b in spans]})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "low", "high")]))),
            ("items", pa.list_(pa.string()))]))


def _merged(spans: Column) -> Column:
    """Overlapping or touching spans of several blocks as one."""
    empty = F.array().cast("array<struct<first:long,last:long,low:long,high:long>>")

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        join = F.coalesce(last["last"] >= span["first"], F.lit(False))
        wider = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"),
                         last["low"].alias("low"), F.greatest(last["high"], span["high"]).alias("high"))
        return F.when(join, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(wider))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def _searcher(index):
    def search(column: pa.Array) -> pa.Array:
        return index.value.search(column)

    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                  block_chars: int = BLOCK_CHARS, out: str = "_found") -> DataFrame:
    """Add a struct column with n_words, spans and items (ids as text) to every document.

    A window is `window` consecutive words of an item, or all its words if it
    has fewer; items without words have none. Null texts have no words. Spans
    give the hit words [first, last) and their bytes [low, high). The benchmark
    is broadcast whole only up to `block_chars` characters; a larger one is
    searched block by block, each pass adding its hits.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-int(total) // block_chars))
    result = documents
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        index = WindowIndex([(r["item"] or "", r["text"]) for r in rows], window)
        found = F.arrow_udf(_searcher(spark.sparkContext.broadcast(index)), FOUND).asNondeterministic()
        if not k:
            result = result.withColumn(out, found(F.col(text)))
            continue
        result = stored(result, "passages").withColumn("_more", found(F.col(text)))
        result = result.withColumn(out, F.struct(
            F.col(f"{out}.n_words").alias("n_words"),
            _merged(F.concat(f"{out}.spans", "_more.spans")).alias("spans"),
            F.array_union(f"{out}.items", "_more.items").alias("items"))).drop("_more")
    return result


def hit_words(found: str = "_found") -> Column:
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def contaminated(found: str = "_found", least_share: int = 20) -> Column:
    """Hit at all, and at least one word in `least_share` is hit."""
    return (hit_words(found) > 0) & (least_share * hit_words(found) >= F.col(f"{found}.n_words"))


def clean_documents(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Documents that are not contaminated, with their columns unchanged."""
    return find_passages(documents, benchmark, **settings).where(~contaminated()).select(*documents.columns)


def cut_passages(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """All documents, with the hit stretches removed from the text."""
    spans = F.col("_found.spans")
    raw = F.encode("text", "UTF-8")
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.decode(F.substring(
        raw, (F.coalesce(F.get(spans, i - 1)["high"], F.lit(0)) + 1).cast("int"),
        (F.coalesce(F.get(spans, i)["low"], F.octet_length("text").cast("long"))
         - F.coalesce(F.get(spans, i - 1)["high"], F.lit(0))).cast("int")), "UTF-8"))
    return find_passages(documents, benchmark, **settings).withColumn(
        "text", F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(F.col("text"))).select(*documents.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, the items found and the verdict."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_passages(documents, benchmark).select(
        "doc_id", F.col("_found.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("_found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("_found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
