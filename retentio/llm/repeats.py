"""Byte strings that occur more than once in a collection, found by prefix-free parsing and suffix sorting.

A rolling hash picks a trigger from every string of the wanted length: its part
of TRIGGER bytes with the smallest hash. Neighbouring strings with the same
trigger make a phrase, so each text is a row of phrases, and equal strings lie
in phrases with equal triggers wherever they occur. Highly repetitive text has
few different phrases. A phrase that occurs twice is repeated as a whole, and
one whose trigger is unique is not repeated at all. Only the others, at the
edges of repeats, are kept as a dictionary of texts, dealt by trigger; each task
sorts the suffixes of its part and finds equal strings next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.graphs import rekey, stored
from retentio.llm.words import mix, powers, ragged, slices

LENGTH = 200
TRIGGER = 80
PIECE_BYTES = 1 << 20
#: Phrases that one task sorts together.
BLOCK = 2_000
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_PHRASES = "uid long, at int, size int, times int, key long, phrase long"
_FOUND = "uid long, at int, size int, key long, name long"


class Hashes:
    """Hashes of any parts of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(_BASE, len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:len(data)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _phrases(data: np.ndarray, rows: np.ndarray, length: int, trigger: int) -> list[np.ndarray]:
    """Row, place, strings, repeats, trigger hash and phrase hash of each phrase; repeats in a row are one entry."""
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 6
    hashes = Hashes(data)
    places = np.arange(len(data) - trigger + 1)
    codes = hashes(places, places + trigger)
    # The place is the lower half: of equal hashes the first one counts.
    least = _least_of((codes >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64), length - trigger + 1)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[:len(least)]
    at = np.flatnonzero(np.arange(length, len(data) + 1) <= rows[1:][row])
    row, chosen = row[at], (least[at] & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (np.diff(chosen) != 0) | (np.diff(row) != 0)))[:len(at)])
    size = np.diff(np.append(first, len(at)))
    start, row, key = at[first], row[first], codes[chosen[first]]
    phrase = hashes(start, start + size + length - 1)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (key[1:] != key[:-1]) | (phrase[1:] != phrase[:-1])))[:len(row)])
    times = np.diff(np.append(new, len(row)))
    return [row[new], (start - rows[row])[new], size[new], times, key[new].view(np.int64), phrase[new].view(np.int64)]


def _parse(length: int, trigger: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uids = batch["uid"].to_numpy()
            for first, data, rows in slices(batch["text"]):
                # A long text is cut into pieces that share length - 1 bytes, so no string is lost or counted twice.
                for cut in range(0, max(len(data) - length + 1, 1), PIECE_BYTES) if len(rows) == 2 else (0,):
                    piece = data[cut:cut + PIECE_BYTES + length - 1] if len(rows) == 2 else data
                    row, at, *rest = _phrases(piece, rows if len(rows) > 2 else np.array([0, len(piece)]), length, trigger)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(uids[first + row]), *(pa.array(x.astype(np.int32)) for x in (at + cut, *rest[:2])),
                         *(pa.array(x) for x in rest[2:])], ["uid", "at", "size", "times", "key", "phrase"])

    return parse


def _cut_out(parts: str):
    """Texts of the phrases listed per document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in slices(batch["text"]):
                wanted = batch[parts].slice(first, len(rows) - 1)
                items = wanted.flatten()
                row = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
                starts = rows[row] + items.field("at").to_numpy()
                sizes = items.field("bytes").to_numpy().astype(np.int64)
                text = pa.Array.from_buffers(pa.binary(), len(items), [None, pa.py_buffer(
                    np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(data[ragged(starts, sizes)])])
                yield pa.RecordBatch.from_arrays(
                    [batch["uid"].slice(first, len(wanted)).take(pa.array(row)), *(items.field(k) for k in ("at", "size", "times", "key", "part", "parts")), text],
                    ["uid", "at", "size", "times", "key", "part", "parts", "text"])

    return cut


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Place of each byte's suffix in the sorted order of suffixes cut to `length` bytes; equal ones share a place.

    Ranks of short strings are joined in pairs into ranks of strings twice as long.
    """
    wide = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(7, np.uint8)), 8)
    rank, have = np.unique(np.ascontiguousarray(wide).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1], 8
    while have < length:
        step = min(have, length - have)
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank, have = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1], have + step
    return rank


def _sort_suffixes(length: int):
    """Find the repeated strings among some phrases; `name` is null where that is settled.

    The phrases of a very frequent trigger are dealt to several tasks. A string
    that is single in one of them may occur in another, so it leaves under a
    name, and each repeated one sends one row without a document.
    """
    def find(rows: pa.Table) -> pa.Table:
        text = rows["text"].combine_chunks()
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        offsets -= offsets[0]
        size, times, parts = (rows[k].to_numpy().astype(np.int64) for k in ("size", "times", "parts"))
        uid, at, key = (rows[k].to_numpy() for k in ("uid", "at", "key"))
        own = np.repeat(np.arange(len(size)), size)
        place = ragged(offsets[:-1], size)
        rank = suffix_ranks(data, length)[place]
        _, first, inverse, counts = np.unique(rank, return_index=True, return_inverse=True, return_counts=True)
        again = (counts[inverse] > 1) | (times[own] > 1)
        once = times[own] == 1  # phrases that occur twice are known to be repeated
        hit = np.flatnonzero(again & once)
        runs = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(own[hit]) > 0))[:len(hit)])
        start = hit[runs]
        found = [uid[own[start]], (at[own] + place - offsets[own])[start], np.diff(np.append(runs, len(hit))), key[own[start]]]
        left = np.flatnonzero(parts[own] > 1)
        shown = np.zeros(len(rank), bool)
        shown[first] = True
        left = left[shown[left] | ~again[left]]
        names = Hashes(data)(place[left], place[left] + length).view(np.int64)
        known = again[left]
        both = [np.concatenate(x) for x in zip(found, (uid[own[left]], (at[own] + place - offsets[own])[left], np.ones(len(left)), key[own[left]]))]
        unsettled = np.arange(len(both[0])) >= len(start)
        return pa.table({
            "uid": pa.array(both[0], mask=np.append(np.zeros(len(start), bool), known)), "at": both[1].astype(np.int32),
            "size": both[2].astype(np.int32), "key": both[3],
            "name": pa.array(np.append(np.zeros(len(start), np.int64), names), mask=~unsettled)})

    return find


def repeated_places(texts: DataFrame, length: int = LENGTH, trigger: int = TRIGGER, block: int = BLOCK) -> DataFrame:
    """Where repeated strings start: uid, at, size, for `size` consecutive bytes from `at` on.

    `texts` has the columns uid and text. Ranges may touch or overlap.
    """
    phrases = stored(texts.mapInArrow(_parse(length, trigger), _PHRASES), "phrases")
    keys = phrases.groupBy("key").agg(F.sum("times").alias("n"), (F.min("phrase") != F.max("phrase")).alias("mixed"))
    keys = keys.where("n > 1").select(rekey("key").alias("_key"), "mixed")
    shared = stored(phrases.join(keys, F.col("key") == F.col("_key")).drop("_key"), "shared")
    # The dictionary: one place of each different phrase whose trigger also occurs in other phrases.
    entries = shared.where("mixed").groupBy("key", "phrase").agg(
        F.sum("times").cast("int").alias("times"), F.min(F.struct("uid", "at", "size")).alias("first"))
    entries = stored(entries.select("key", "phrase", "times", "first.*"), "entries")
    whole = shared.join(entries.where("times > 1").select(rekey("phrase").alias("_phrase"), F.col("key").alias("_key")),
                        (F.col("phrase") == F.col("_phrase")) & (F.col("key") == F.col("_key")), "left").where(
        "not mixed or _key is not null").select("uid", "at", (F.col("size") * F.col("times")).alias("size"))

    parts = entries.groupBy("key").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")).select(
        rekey("key").alias("_key"), "parts")
    groups = -(-entries.count() // block)
    dealt = entries.join(parts, F.col("key") == F.col("_key")).withColumn("part", F.when(
        F.col("parts") == 1, F.pmod("key", F.lit(max(groups, 1)))).otherwise(
        F.xxhash64("key", F.pmod("phrase", "parts"))))
    listed = dealt.groupBy("uid").agg(F.collect_list(F.struct(
        "at", "size", "times", "key", "part", "parts", (F.col("size") + length - 1).alias("bytes"))).alias("wanted")).select(
        F.col("uid").alias("_uid"), "wanted")
    pieces = texts.join(listed, F.col("uid") == F.col("_uid")).select("uid", "text", "wanted").mapInArrow(
        _cut_out("wanted"), "uid long, at int, size int, times int, key long, part long, parts int, text binary")
    found = stored(pieces.groupBy("part").applyInArrow(_sort_suffixes(length), _FOUND), "found")
    named = found.where("name is not null")
    names = named.groupBy("key", "name").agg(F.count("*").alias("n")).where("n > 1").select(
        F.col("key").alias("_key"), rekey("name").alias("_name"))
    late = named.where("uid is not null").join(
        names, (F.col("name") == F.col("_name")) & (F.col("key") == F.col("_key")), "left_semi")
    return whole.unionByName(found.where("name is null").select("uid", "at", "size")).unionByName(late.select("uid", "at", "size"))


def _cut(texts: pa.Array, places: pa.Array, length: int) -> pa.Array:
    """Removed byte ranges and remaining bytes of each text."""
    kept, starts, ends, offsets = [], [], [], [0]
    for first, data, rows in slices(texts):
        ranges = places.slice(first, len(rows) - 1)
        row = np.repeat(np.arange(len(ranges)), np.diff(ranges.offsets.to_numpy()))
        at, size = (ranges.flatten().field(k).to_numpy().astype(np.int64) for k in ("at", "size"))
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, rows[row] + at, 1)
        np.add.at(cover, rows[row] + at + size + length - 1, -1)
        gone = np.cumsum(cover)[:-1] > 0
        for low, high in zip(rows[:-1].tolist(), rows[1:].tolist()):
            part = gone[low:high]
            if part.any():
                edges = np.flatnonzero(np.diff(np.concatenate(([False], part, [False]))))
                starts.append(edges[::2]), ends.append(edges[1::2])
                kept.append(data[low:high][~part].tobytes())
            else:
                starts.append(edges := np.zeros(0, np.int64)), ends.append(edges)
                kept.append(data[low:high].tobytes())
            offsets.append(offsets[-1] + len(starts[-1]))
    spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x or [np.zeros(0, np.int64)])) for x in (starts, ends)], names=["start", "end"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                                       pa.array(kept, pa.large_binary()).cast(pa.binary())], names=["removed", "kept"])


def cut_repeats(documents: DataFrame, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (byte ranges) and kept (the other bytes).

    Texts count as UTF-8 bytes. A byte goes if a string of `length` bytes covers
    it that also starts elsewhere, in the same document or another one; what is
    repeated is judged before anything is removed, so no copy stays. Cuts may
    fall within a character. Null texts are empty; rows that are equal repeat
    each other. Needs the columns doc_id and text and ignores others.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("uid"), "doc_id", "text")
    found = repeated_places(texts.select("uid", "text"), length, min(TRIGGER, length // 2), block).groupBy("uid").agg(
        F.collect_list(F.struct("at", "size")).alias("places")).select(F.col("uid").alias("_uid"), "places")
    places = F.coalesce("places", F.array().cast("array<struct<at: int, size: int>>"))
    cut = F.arrow_udf(lambda t, p: _cut(t, p, length), "removed array<struct<start: long, end: long>>, kept binary")
    return texts.join(found, F.col("uid") == F.col("_uid"), "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut("text", places).alias("cut")).select(
        "doc_id", "n_bytes", "cut.*")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of the rest."""
    cut = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select(
        "doc_id", "n_bytes", F.reduce("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
