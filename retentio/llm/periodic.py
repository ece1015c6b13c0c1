"""Stretches of text in which the same words come round again and again.

A word of a run that repeats its period at least three times occurs at least
three times in it. So a text is cut at every word that is rarer than that, and
each piece again by the counts within the piece, until nothing changes; almost
no ordinary text is left. Only the pieces that survive are compared with
themselves, shifted by every possible period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.words import Words, mix, slices, words_of

LEAST_WORDS = 24
LEAST_ROUNDS = 3
PAIRS_AT_ONCE = 1 << 20
_PROBES = 8
_RUNS = "array<struct<start: long, length: long, period: long>>"

# Words are what ASCII white space separates.
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[0] = 255
_SPACED[[9, 10, 11, 12, 13, 32]] = 0


def _segments(words: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of each piece whose words all occur often enough in it."""
    at, piece = np.arange(len(words)), rows
    while len(at):
        # Should two words of a piece share a key, the piece is cut less; the comparison decides anyway.
        _, inverse, counts = np.unique(mix(words[at] + mix(piece + 1)), return_inverse=True, return_counts=True)
        often = counts[inverse] >= LEAST_ROUNDS
        whole = often.all()
        at, piece = at[often], piece[often]
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(piece) != 0)))[:len(at)])
        sizes = np.diff(np.append(starts, len(at)))
        long = np.repeat(sizes >= LEAST_WORDS, sizes)
        if whole and long.all():
            yield from np.split(at, starts[1:])
            return
        piece = np.repeat(np.arange(len(sizes)), sizes)[long]
        at = at[long]


def _shifts(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Periods, rising, and the places at which a stretch with that period may lie.

    With a period q, a run equals itself shifted by q over 2 * max(q, 8) words or
    more, so it covers a whole block of max(q, 8) words, counted from the start
    of the piece. A few words of each block are compared, which makes n * log(n)
    comparisons for all periods together.
    """
    n = len(words)
    periods = np.arange(1, n // LEAST_ROUNDS + 1)
    sizes = np.maximum(periods, _PROBES)
    blocks = (n - periods) // sizes
    before = np.cumsum(blocks) - blocks
    cuts = np.flatnonzero(np.diff(before // PAIRS_AT_ONCE)) + 1
    for part in np.split(np.arange(len(periods)), cuts):
        period = np.repeat(periods[part], blocks[part])
        size = np.maximum(period, _PROBES)
        place = (np.arange(len(period)) - np.repeat(before[part] - before[part[0]], blocks[part])) * size
        for k in range(_PROBES):
            probe = place + k * size // _PROBES
            same = words[probe] == words[probe + period]
            period, size, place = period[same], size[same], place[same]
        yield period, place


def _runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, smallest period) of one piece."""
    found: list[tuple[int, int, int]] = []
    for periods, places in _shifts(words):
        # A place within a run says nothing new about the multiples of its period.
        for start, end, known in found:
            new = (periods % known != 0) | (places < start) | (places + np.maximum(periods, _PROBES) + periods > end)
            periods, places = periods[new], places[new]
        while len(periods):
            q = int(periods[0])
            breaks = np.flatnonzero(np.concatenate(([True], words[:-q] != words[q:], [True])))
            starts, ends = breaks[:-1], breaks[1:] - 1 + q
            periods, places = periods[periods > q], places[periods > q]
            for i in np.flatnonzero(ends - starts >= max(LEAST_WORDS, LEAST_ROUNDS * q)).tolist():
                start, end = int(starts[i]), int(ends[i])
                if any(q % p == 0 and s <= start and end <= e for s, e, p in found):
                    continue
                found.append((start, end, q))
                new = (periods % q != 0) | (places < start) | (places + np.maximum(periods, _PROBES) + periods > end)
                periods, places = periods[new], places[new]
    return found


def _collapsed(text: Words, dropped: np.ndarray) -> Iterator[bytes]:
    """Each row's kept words, joined by one space."""
    data, keep = text.data.copy(), np.zeros(len(text.data) + 1, np.int8)
    kept = ~dropped
    np.add.at(keep, text.starts[kept], 1)
    np.add.at(keep, text.ends[kept], -1)
    keep = np.cumsum(keep[:-1]).astype(bool)
    joined = kept.copy()
    joined[text.first[:-1][np.diff(text.first) > 0]] = False  # a row's first word is always kept
    spaces = text.starts[joined] - 1
    data[spaces], keep[spaces] = 32, True
    for start, end in zip(text.rows[:-1].tolist(), text.rows[1:].tolist()):
        yield data[start:end][keep[start:end]].tobytes()


def _find(column: pa.Array) -> pa.Array:
    offsets, runs, texts = [0], [], []
    for _, data, rows in slices(column):
        text = words_of(data, rows, _SPACED)
        row_of = text.row_of
        found = []
        for piece in _segments(text.hashes, row_of):
            row = int(row_of[piece[0]])
            found += [(row, int(piece[0]) + s, int(piece[0]) + e, q) for s, e, q in _runs(text.hashes[piece])]
        found.sort(key=lambda r: (r[0], r[1], r[3]))
        dropped = np.zeros(len(row_of), bool)
        for _, start, end, q in found:
            dropped[start + q:end] = True
        first = text.first.tolist()
        runs += [(s - first[row], e - s, q) for row, s, e, q in found]
        offsets += (offsets[-1] + np.cumsum(np.bincount([r[0] for r in found], minlength=len(rows) - 1))).tolist()
        texts += _collapsed(text, dropped)
    parts = np.array(runs, np.int64).reshape(-1, 3).T
    items = pa.StructArray.from_arrays([pa.array(p) for p in parts], names=["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), pa.array(texts, pa.binary()).cast(pa.string())],
        names=["runs", "collapsed"])


def periodic_text(text: Column | str) -> Column:
    """Struct of a text's runs and the text without their repeats.

    A run is a stretch of consecutive words that repeats its smallest period at
    least three times, over 24 words or more, and cannot be extended. `runs`
    holds start, length and period in words, sorted by start and period;
    `collapsed` has every run cut to its first period and words joined by one
    space. Null texts count as empty.
    """
    return F.arrow_udf(_find, f"runs {_RUNS}, collapsed string")(text)


def collapsed_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns with every periodic run in `text` cut to its first period."""
    return documents.withColumn("text", periodic_text("text")["collapsed"])


def strongest(runs: Column) -> Column:
    """The run with most repeats of its period; of equal ones the first, then the one with the shortest period."""
    return F.reduce(runs, F.lit(None).cast(_RUNS[6:-1]), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the strongest one, and checksums of all runs and of the collapsed text.

    Needs the columns doc_id and text; others are ignored. Repeated rows give
    repeated results, an empty table gives none.
    """
    found = documents.select("doc_id", periodic_text("text").alias("found")).select(
        "doc_id", "found.runs", "found.collapsed").withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
