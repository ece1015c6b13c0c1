"""Mix sources to target weights by apportionment.

Every source is dealt into shards of about equal size by a seeded hash, and
each shard is a sequence of documents in seeded order, cut into blocks of equal
token count. The Sainte-Lague method (highest quotients) gives each source, and
within it each shard, a whole number of tokens, so that small sources get their
share too. A shard's quota is a cyclic run of its blocks from a seeded first
block, the last one cut, so at most a few documents per shard are cut. Everything is plain DataFrame expressions; the only unsplit windows run
over one source's shard totals and over the list of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.graphs import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK = 64
SHARD_TOKENS = 1_000_000
SEED = 17


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], key: str, votes: str, seats: str, out: str) -> DataFrame:
    """Add `out`: each party's seats by the Sainte-Lague method within its group.

    With S parties and n seats, the divisor that fills the house lies between
    total / (n + S/2) and total / (n - S/2). So all seats but about S are known
    without ranking, and only the quotients votes / (2k - 1) in between are
    ranked; ties go to the smaller key. Groups without votes get no seat.
    """
    w = Window.partitionBy(*group)
    bounds = parties.withColumns({
        "_all": F.nullif(F.sum(votes).over(w).cast("double"), F.lit(0.0)), "_n": F.count("*").over(w)
    }).withColumns({
        "_low": F.floor(F.greatest(F.lit(0.0), F.col(votes) * (F.col(seats) - F.col("_n") / 2) / F.col("_all")) + 0.5),
        "_high": F.floor(F.col(votes) * (F.col(seats) + F.col("_n") / 2) / F.col("_all") + 0.5) + 1,
    }).withColumns({
        "_low": F.when(F.col(votes) > 0, F.greatest(F.lit(0), F.col("_low") - 1)).otherwise(0).cast("long"),
        "_high": F.when(F.col(votes) > 0, F.col("_high")).otherwise(0).cast("long"),
    }).withColumn("_open", F.col(seats) - F.sum("_low").over(w))
    order = Window.partitionBy(*group).orderBy(F.col("_quotient").desc(), F.col(key), F.col("_k"))
    won = (bounds.where("_high > _low").withColumn("_k", F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))))
           .withColumn("_quotient", F.col(votes) / (2 * F.col("_k") - 1))
           .withColumn("_rank", F.row_number().over(order)).where("_rank <= _open")
           .groupBy(*group, key).agg(F.count("*").alias("_won")))
    return (bounds.join(won, [*group, key], "left")
            .withColumn(out, F.col("_low") + F.coalesce("_won", F.lit(0)))
            .drop("_all", "_n", "_low", "_high", "_open", "_won"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Target tokens per source from columns source and source_size.

    Sources in code-point order, null last, take the weights in turn and share
    `share` times all tokens. No target exceeds `most` times its source; what
    is above goes to the others by weight. The common level is found from the
    sources sorted by the level at which each one is full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = Window.orderBy("_full", F.col("source").asc_nulls_last())
    sized = sizes.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(x)) for x in weights]), (place % len(weights) + 1).cast("int")))
    levels = sized.withColumn("_full", most * F.col("source_size") / F.col("_weight")).withColumns({
        "_before": F.coalesce(F.sum(most * F.col("source_size")).over(full.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0.0)),
        "_rest": F.sum("_weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        "_total": share * F.sum("source_size").over(Window.partitionBy()),
    }).withColumn("_level", (F.col("_total") - F.col("_before")) / F.col("_rest"))
    level = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.least(
        most * F.col("source_size").cast("double"),
        F.col("_weight") * F.coalesce(level, F.lit(float("inf"))))).select("source", "source_size", "target")


def mixture(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: int = MOST_REPEATS, block: int = BLOCK, shard_tokens: int = SHARD_TOKENS,
            seed: int = SEED) -> DataFrame:
    """What the mix takes of every document: one row per row of `documents`.

    Columns: doc_id, source, size, source_size, target, taken, and the taken
    words as `rounds` whole passes and the word ranges [from_1, to_1) and
    [from_2, to_2) once more. Null texts have no words. Rows with equal ids are
    dealt apart by their text. An empty table gives an empty result.
    """
    sized = stored(documents.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                    F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    shards = F.greatest(F.ceil(F.col("source_size") / shard_tokens), F.lit(1)).cast("long")
    sources = source_targets(totals, weights, share, most).withColumns({
        "_shards": shards, "_name": F.xxhash64(F.col("source").isNull(), "source"), "_one": F.lit(1),
        "_seats": F.round(F.sum("target").over(Window.partitionBy())).cast("long")})
    sources = stored(apportion(sources, ["_one"], "_name", "target", "_seats", "_tokens"), "sources").drop("_one", "_seats")
    dealt = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"]).withColumn(
        "_shard", F.pmod("_key", "_shards"))
    dealt = stored(dealt, "dealt")
    shards = dealt.groupBy("_name", "_shard").agg(F.sum("size").alias("_shard_size"), F.first("_tokens").alias("_tokens"))
    quotas = apportion(shards, ["_name"], "_shard", "_shard_size", "_tokens", "_quota").drop("_tokens")
    order = Window.partitionBy("_name", "_shard").orderBy("_key", "doc_id", "size")
    placed = dealt.drop("_tokens").join(quotas, ["_name", "_shard"]).withColumn(
        "_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    count = F.greatest(F.ceil(F.col("_shard_size") / block), F.lit(1)).cast("long")
    placed = placed.withColumns({"_start": F.col("_end") - F.col("size"), "_count": count}).withColumns({
        "_want": F.least(F.col("_quota"), most * F.col("_shard_size")),
        "_all": F.greatest(F.col("_shard_size"), F.lit(1)),
        "_first": F.pmod(F.xxhash64(F.lit(seed), "_name", "_shard"), F.col("_count")) * block,
    }).withColumns({"rounds": F.floor(F.col("_want") / F.col("_all")), "_run": F.pmod("_want", "_all")})
    span = lambda low, high: (F.greatest(F.lit(0), F.least(low - F.col("_start"), F.col("size"))),
                              F.greatest(F.lit(0), F.least(high - F.col("_start"), F.col("size"))))
    wrapped = F.col("_first") + F.col("_run") - F.col("_all")
    from_1, to_1 = span(F.col("_first"), F.col("_first") + F.col("_run"))
    from_2, to_2 = span(F.lit(0), F.greatest(F.lit(0), wrapped))
    return placed.withColumns({"from_1": from_1, "to_1": to_1, "from_2": from_2, "to_2": to_2}).withColumn(
        "taken", F.col("rounds") * F.col("size") + F.col("to_1") - F.col("from_1") + F.col("to_2") - F.col("from_2")
    ).select("doc_id", "source", F.col("size").cast("long"), F.col("source_size").cast("long"), "target",
             F.col("taken").cast("long"), "rounds", "from_1", "to_1", "from_2", "to_2", "_key")


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixture itself: rows of `documents`, repeated, cut or left out as the mix takes them.

    A document in whole passes appears once for each; a document at the edge of
    a shard's run appears with the words of the run alone, white space kept.
    Column n_chars, if present, follows the new text.
    """
    seed = settings.get("seed", SEED)
    parts = F.filter(F.concat(
        F.array_repeat(F.struct(F.lit(0).cast("long").alias("low"), F.col("size").alias("high")), F.col("rounds").cast("int")),
        F.array(*[F.struct(F.col(f"from_{i}").cast("long").alias("low"), F.col(f"to_{i}").cast("long").alias("high"))
                  for i in (1, 2)])), lambda p: p["high"] > p["low"])
    plan = (mixture(documents, **settings).withColumn("_parts", parts)
            .groupBy(F.col("_key").alias("_plan_key"), F.col("size").alias("_size"))
            .agg(F.count("*").alias("_copies"), F.flatten(F.collect_list("_parts")).alias("_parts"))
            .where("size(_parts) > 0"))
    joined = documents.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text")).join(
        plan, F.col("_key") == F.col("_plan_key"))
    # Identical rows have one joint plan, which one of them carries out.
    joined = joined.where("_copies = 1").unionByName(joined.where("_copies > 1").dropDuplicates(["_key"]))
    joined = joined.withColumn("_part", F.explode("_parts"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    piece = F.array_join(F.slice(words, (F.col("_part.low") + 1).cast("int"),
                                 (F.col("_part.high") - F.col("_part.low")).cast("int")), "")
    whole = (F.col("_part.low") == 0) & (F.col("_part.high") == F.col("_size"))
    joined = joined.withColumn("text", F.when(whole, F.col("text")).otherwise(piece))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return joined.select(*documents.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times all documents takes of each one, by source weights 5, 2, 1 in turn."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixture(documents).select("doc_id", "size", "source_size", "target", "taken")
