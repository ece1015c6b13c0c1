"""Lines that repeat across documents, exactly or within a few edits.

Every distinct line is cut into one more segment than edits are allowed, so two
similar lines share at least one segment. Segments are looked up by number,
length and content at the few places where an alignment within the edits can
put them. Pairs that meet are confirmed by the banded edit distance. Everything
is plain DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.graphs import rekey, stored

EDITS = 2
LEAST_CHARS = 20   # shorter lines repeat only if they are equal
BROADCAST_KEYS = 1_000_000  # most line keys that are broadcast; more are joined by a shuffle


def _size(length: Column, edits: int) -> Column:
    """Length of a segment: an even share of the line, rounded down to steps of about a tenth.

    Lines within a few characters of each other then mostly have segments of
    the same length.
    """
    share = F.floor(length / (edits + 1))
    step = F.greatest(F.lit(edits + 1), F.floor(F.pow(F.lit(2.0), F.floor(F.log2(share)) - 3)))
    return F.greatest(F.lit(1), share - F.pmod(share, step)).cast("int")


def _segments(line: Column, length: Column, size: Column, edits: int, shifted: bool) -> list[Column]:
    """Hashes of the segments of a line, at their own places or at all places that edits can shift them to.

    The first half of the segments is placed from the start of the line, the
    rest from its end. If no segment before this one matches, each holds an
    edit, so this one is shifted by at most as many; the same holds from the end.
    """
    out = []
    for i in range(edits + 1):
        reach = min(i, edits - i) if shifted else 0
        start = F.lit(1) + i * size if i <= edits // 2 else length - (edits + 1 - i) * size + 1
        out += [F.xxhash64(F.lit(i), size, F.substring(line, start + shift, size)) for shift in range(-reach, reach + 1)]
    return out


def near_earlier_lines(lines: DataFrame, places: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Keys of the lines that have a different line within `edits` edits at an earlier place: column near.

    `lines` has the columns key and line and may repeat rows; `places` has the
    first place of each key. Lines are read twice, the second time only those
    that share a segment with another. Whether an earlier line is near is a semi
    join, so a group of similar lines never turns into all its pairs.
    """
    line, n = F.col("line"), F.col("n")
    shifted = F.array(*_segments(line, n, F.col("size"), edits, True))
    others = F.array(*_segments(line, n, F.col("smaller"), edits, True))
    cut = stored(lines.where(F.length("line") >= least_chars).distinct().withColumn("n", F.length("line"))
                 .withColumns({"size": _size(n, edits), "smaller": _size(n - edits, edits)}).select(
        "key", F.array(*_segments(line, n, F.col("size"), edits, False)).alias("segments"),
        F.when(F.col("size") == F.col("smaller"), shifted).otherwise(F.concat(shifted, others)).alias("probes")), "segments")
    entries = cut.select("key", F.explode("segments").alias("segment"))
    probes = cut.select("key", F.explode("probes").alias("segment"))
    owners = entries.groupBy("segment").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        rekey("segment").alias("_segment"), "low", "high")
    probes = stored(probes.join(owners, F.col("segment") == F.col("_segment")).where(
        (F.col("key") != F.col("low")) | (F.col("key") != F.col("high"))).select("key", "segment"), "probes")
    met = probes.select("segment").distinct().select(rekey("segment").alias("_segment"))
    entries = stored(entries.join(met, F.col("segment") == F.col("_segment"), "left_semi"), "entries")

    wanted = stored(probes.select("key").union(entries.select("key")).distinct().select(F.col("key").alias("_wanted")), "wanted")
    few = wanted.count() <= BROADCAST_KEYS
    texts = lines.join(F.broadcast(wanted) if few else wanted, F.col("key") == F.col("_wanted"), "left_semi").distinct()
    texts = stored(texts.join(places.select(rekey("key").alias("_key"), "place"), F.col("key") == F.col("_key")).select(
        rekey("key").alias("_key"), "line", "place"), "texts")
    with_text = lambda rows, name: rows.join(texts, F.col("key") == F.col("_key")).select(
        F.col("key").alias(f"key_{name}"), F.col("segment").alias(f"segment_{name}"), F.col("line").alias(f"line_{name}"),
        F.col("place").alias(f"place_{name}"))
    a, b = with_text(entries, "a"), with_text(probes, "b")
    near = (F.col("segment_a") == F.col("segment_b")) & (F.abs(F.length("line_a") - F.length("line_b")) <= edits)
    close = F.levenshtein("line_a", "line_b", edits) >= 0
    later = a.join(b, near & (F.col("place_a") > F.col("place_b")) & close, "left_semi").select(F.col("key_a").alias("near"))
    return later.union(b.join(a, near & (F.col("place_b") > F.col("place_a")) & close, "left_semi").select("key_b")).distinct()


def repeated_lines(documents: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per row of `documents`: doc_id, _row, n_lines and removed, the numbers (from 0) of its repeated lines.

    A line is repeated if an equal one, or one within `edits` edits, comes
    earlier in the order of doc_id, row and line. Blank lines never count as
    repeated. Null texts have no lines.
    """
    if "_row" not in documents.columns:
        documents = documents.withColumn("_row", F.monotonically_increasing_id())
    split = documents.select("doc_id", "_row", F.posexplode_outer(F.split("text", "\n")).alias("at", "line"))
    blank = F.coalesce(F.trim("line") == "", F.lit(True))
    keyed = split.select("doc_id", "_row", "at", "line", F.when(~blank, F.xxhash64("line")).alias("key"))
    placed = stored(keyed.drop("line"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "at")
    lines = stored(placed.where("key is not null").groupBy("key").agg(F.min(place).alias("place")), "distinct")
    later = near_earlier_lines(keyed.where("key is not null").select("key", "line"), lines, edits, least_chars)
    known = stored(lines.select("key", "place").join(later, F.col("key") == F.col("near"), "left").select(
        F.col("key").alias("_key"), F.col("near").isNotNull().alias("near"), F.col("place").alias("first")), "known")
    again = F.col("near") | (F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "at") != F.col("first"))
    marked = placed.join(known, F.col("key") == F.col("_key"), "left")
    return marked.groupBy("_row", "doc_id").agg(
        F.count("at").alias("n_lines"), F.array_sort(F.collect_list(F.when(again, F.col("at")))).alias("removed"))


def without_repeats(documents: DataFrame, **settings) -> DataFrame:
    """All documents, with the repeated lines removed from their texts."""
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = repeated_lines(rows, **settings).where("size(removed) > 0").select(rekey("_row").alias("_of"), F.col("removed").alias("_removed"))
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("at")))
    kept = F.array_join(F.transform(F.filter(lines, lambda x: ~F.array_contains("_removed", x["at"])), lambda x: x["line"]), "\n")
    return rows.join(found, F.col("_row") == F.col("_of"), "left").withColumn(
        "text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)).select(*documents.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them repeat earlier ones, and which."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return repeated_lines(documents).select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")
