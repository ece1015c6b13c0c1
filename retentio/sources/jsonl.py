"""Tolerant reading of raw JSON Lines landing files.

Input rows are (line_id, file_name, line_no, line). A line is *good* when,
ignoring surrounding white space, it is exactly one JSON object. Spark's JSON
reader stops after the first value of a line, so "exactly one" is checked by
parsing the line as the first element of an array whose second element is the
line's MD5: only if the line is one value does the array end with that digest.

Bad lines get a reason: 'empty', 'not_object' (valid JSON, not an object) or
'unparsable'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.config import LOG_COLUMNS, REQUIRED_FIELDS

LINE_KEYS = ("line_id", "file_name", "line_no")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
# What comes before a bare number, whole strings included, and the number.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_AS_TEXT = ", ".join(f"`{name}` string" for name, _ in LOG_COLUMNS)


def _trimmed() -> Column:
    return F.btrim(F.col("line"), F.lit(" \t\n\x0b\f\r"))


def classify(lines: DataFrame) -> DataFrame:
    """Lines with `reason` (null for good lines) and the trimmed text `__text`."""
    def verdict(text: Column) -> Column:
        digest = F.md5(text.cast("binary"))
        parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
        # What follows the first value is the digest and nothing else.
        one_value = F.slice(parts, 2, 2) == F.array(digest)
        return (F.when(text.isNull() | (text == ""), F.lit("empty"))
                .when(~F.coalesce(one_value, F.lit(False)), F.lit("unparsable"))
                .when(~text.startswith("{"), F.lit("not_object")))

    # As the only element of an array the text is trimmed once, however often the verdict uses it.
    return lines.withColumn("__text", _trimmed()).withColumn("reason", F.transform(F.array(_trimmed()), verdict)[0])


def quarantined(lines: DataFrame) -> DataFrame:
    """Bad lines: line_id, file_name, line_no, line as stored, reason."""
    return classify(lines).filter(F.col("reason").isNotNull()).select(*LINE_KEYS, "line", "reason")


def raw_fields(lines: DataFrame) -> DataFrame:
    """Good lines with every log field as its JSON text (null when absent or JSON null)."""
    good = classify(lines).filter(F.col("reason").isNull())
    return good.select(*LINE_KEYS, F.from_json("__text", _AS_TEXT, _STRICT).alias("f")).select(
        *LINE_KEYS, "f.*")


def _typed(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "string":
        return c
    return F.expr(f"try_cast(`{name}` AS {kind})").alias(name)


def parse(lines: DataFrame) -> DataFrame:
    """Good lines as typed log rows: line keys then the 19 fields (unreadable values null)."""
    return raw_fields(lines).select(*LINE_KEYS, *[_typed(n, k).alias(n) for n, k in LOG_COLUMNS])


def line_counts(lines: DataFrame) -> DataFrame:
    """One row: lines read, good and bad."""
    c = classify(lines)
    return c.agg(F.count("*").alias("lines_read"), F.count_if(F.col("reason").isNull()).alias("good"),
                 F.count_if(F.col("reason").isNotNull()).alias("bad"))


def _missing(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == "")


def required_violations(lines: DataFrame, required=REQUIRED_FIELDS) -> DataFrame:
    """Good lines missing a required field (absent, null or ""), with the missing names in order."""
    fields = raw_fields(lines)
    missing = F.filter(F.array(*[F.when(_missing(n), F.lit(n)) for n in required]), lambda x: x.isNotNull())
    return fields.select(*LINE_KEYS, missing.alias("missing_fields")).filter(F.size("missing_fields") > 0)


def required_summary(lines: DataFrame, required=REQUIRED_FIELDS) -> DataFrame:
    """Per required field: missing records and share, with the overall validity counts."""
    c = classify(lines)
    parsed = c.select(F.col("reason").isNull().alias("good"),
                      F.when(F.col("reason").isNull(), F.from_json("__text", _AS_TEXT, _STRICT)).alias("f"))
    invalid = F.lit(False)
    for n in required:
        invalid = invalid | _missing(f"f.{n}")
    aggs = [F.count("*").alias("total_lines"), F.count_if("good").alias("good_lines"),
            F.count_if(F.col("good") & invalid).alias("invalid_records")]
    aggs += [F.count_if(F.col("good") & _missing(f"f.{n}")).alias(f"m_{n}") for n in required]
    totals = parsed.agg(*aggs)
    stacked = totals.select(
        "total_lines", "good_lines", "invalid_records",
        F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"m_{n}").alias("missing"))
                            for n in required])).alias("r"))

    def share(num, den):
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    valid = F.col("good_lines") - F.col("invalid_records")
    return stacked.select(
        F.col("r.field").alias("field"), F.col("r.missing").cast("bigint").alias("missing"),
        share(F.col("r.missing"), F.col("good_lines")).alias("missing_share"),
        F.col("total_lines").cast("bigint").alias("total_lines"), valid.cast("bigint").alias("valid_records"),
        F.col("invalid_records").cast("bigint").alias("invalid_records"),
        share(valid, F.col("total_lines")).alias("valid_share"))


def profile(lines: DataFrame, first_n: int = 25) -> DataFrame:
    """Per key of any good object: distinct texts (JSON null counts once), null flag, first values.

    Values are compared as text: decoded strings, numbers as written, true/false.
    Distinct (key, text) pairs are reduced map-side before any per-key step, and
    the first-values ranking is a window group limit, so each task forwards at
    most `first_n` texts per key.
    """
    c = classify(lines)
    # Two numbers repeated on every row: read them once and add them as literals.
    counts = c.agg(F.count("*").alias("lines_read"), F.count_if(F.col("reason").isNull()).alias("records")) \
        .collect()[0]
    good = c.filter(F.col("reason").isNull())
    quoted = F.regexp_replace("__text", _BARE_NUMBER, '$1"$2"')
    entries = good.select(F.map_entries(F.from_json(quoted, "map<string,string>", _STRICT)).alias("all"))
    # Of a repeated key the last value counts.
    last = F.filter("all", lambda e, i: ~F.exists(F.slice("all", i + 2, F.size("all")), lambda x: x["key"] == e["key"]))
    kv = entries.select(F.explode(last).alias("e")).select(F.col("e.key").alias("field"), F.col("e.value").alias("text"))
    pairs = kv.select("field", "text", F.col("text").isNull().alias("is_null")).distinct()
    ranked = pairs.filter(~F.col("is_null")).select(
        "field", "text",
        F.row_number().over(Window.partitionBy("field").orderBy("text")).alias("r"))
    firsts = ranked.filter(F.col("r") <= first_n).groupBy("field").agg(
        F.array_sort(F.collect_list("text")).alias("first_values"))
    stats = pairs.groupBy("field").agg(F.count("*").alias("n_distinct"), F.max("is_null").alias("has_null"),
                                       F.count_if(~F.col("is_null")).alias("n_texts"))
    return (stats.join(firsts, "field", "left")
            .select("field", F.col("n_distinct").cast("bigint").alias("n_distinct"), "has_null",
                    F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"),
                    (F.col("n_texts") - F.coalesce(F.size("first_values"), F.lit(0))).cast("bigint").alias("n_more"),
                    F.lit(int(counts.lines_read)).cast("bigint").alias("lines_read"),
                    F.lit(int(counts.records)).cast("bigint").alias("records")))


def write_jsonl(rows: DataFrame, path: str, order=("ts", "seq"), files: int | None = None) -> None:
    """Write rows as JSON Lines, replacing `path`; files are range-split and sorted by `order`.

    Null fields are left out of each object, as in the landing files.
    """
    n = files or rows.sparkSession.sparkContext.defaultParallelism
    (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("ignoreNullFields", "true").json(path))
