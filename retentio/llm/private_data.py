"""Personal data by patterns, checksums and nearby words, in DataFrame expressions only.

Regular expressions propose spans. Card numbers must pass the Luhn check and
bank account numbers the check modulo 97; other ids have no checksum and count
only near a word that names them. Positions come from the text between the
matches, since the pieces of a split and the matches alternate.

Repeats in the patterns are possessive, and a match can only begin where a run
of its first characters begins, or where the last match ended. This changes no
match but keeps the search linear on very long runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BEFORE = 40  # code points before a span in which a context word counts


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, a character it always holds, its check and its context."""

    name: str
    pattern: str
    sign: str
    valid: callable
    score: float = 0.6
    words: str | None = None     # nearby words that raise the score
    least: float = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.split(F.reverse(number), "")
    total = F.aggregate(F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1))),
        F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 once its head is moved to the end and letters count from 10."""
    compact = F.upper(F.regexp_replace(account, " ", ""))
    moved = F.split(F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(moved, F.lit(0), step) == 1


def _between(low: int, high: int):
    return lambda text: F.length(_digits(text)).between(low, high)


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda text: F.lit(True), 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+", ".",
         lambda text: F.forall(F.split(text, r"\."), lambda part: (F.length(F.regexp_replace(part, "^0+", "")) <= 3)
                               & (F.right(part, F.lit(3)).cast("int") <= 255)), 0.7),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,}+", "",
         lambda text: F.length(_digits(text)).between(13, 19) & luhn(_digits(text)), 0.7, r"(?i)card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _between(9, 15), 0.6, r"(?i)phone|call|tel|mobile"),
)
MORE_KINDS = (
    Kind("account", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", "", mod97, 0.8, r"(?i)iban|account|bank"),
    Kind("social", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-",
         lambda text: F.lit(True), 0.3, r"(?i)ssn|social|security"),
    Kind("secret", r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}+(?![0-9A-Za-z])", "", lambda text: F.lit(True), 0.3,
         r"(?i)token|secret|key|password"),
)
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.sign)), found).otherwise(F.array().cast("array<string>"))


def _spans(text: Column, found: Column, kind: Kind) -> Column:
    """The valid matches of one kind with their places (code points, end exclusive) and scores."""
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found))
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        return F.struct(end.alias("at"), F.when(kind.valid(x["match"]), F.concat(state["all"], F.array(
            F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["all"]).alias("all"))

    def scored(span: Column) -> Column:
        score = F.lit(kind.score)
        if kind.words:
            low = F.greatest(span["start"] - BEFORE, F.lit(0))
            score = score + F.when(F.substring(text, low + 1, span["start"] - low).rlike(kind.words), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    placed = F.aggregate(F.zip_with(found, gaps, lambda match, gap: F.struct(gap.alias("gap"), match.alias("match"))),
                         F.struct(F.lit(0).alias("at"), empty.alias("all")), place)["all"]
    spans = F.filter(F.transform(placed, scored), lambda s: s["score"] >= kind.least)
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN))


def find_private(documents: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS + MORE_KINDS,
                 out: str = "private") -> DataFrame:
    """Add an array of spans (kind, start, end, score), in the order of the kinds and then of the text.

    Null texts count as empty and have no spans.
    """
    texts = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    texts = texts.withColumns({f"_found_{k.name}": _matches(F.col("_text"), k) for k in kinds})
    spans = [_spans(F.col("_text"), F.col(f"_found_{k.name}"), k) for k in kinds]
    return texts.withColumn(out, F.concat(*spans)).drop("_text", *[f"_found_{k.name}" for k in kinds])


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    def add(state: Column, s: Column) -> Column:
        return F.when(s["start"] >= state["at"], F.struct(
            F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("text"),
            s["end"].alias("at"))).otherwise(state)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(ordered, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), add)
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base = [k.name for k in KINDS]
    found = find_private(documents).withColumn("_base", F.filter("private", lambda s: s["kind"].isin(base)))
    counts = [F.size(F.filter("_base", _is(name))).cast("long").alias(f"n_{name}") for name in base]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("_base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("private")).alias("spans"))
