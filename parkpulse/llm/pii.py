"""Personal data in texts: strict forms first, then what their contexts reveal.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Together with long hexadecimal keys they are the seeds of a bootstrapped search:
the labels that stand before seeds (``token = "``, ``phone:``) become patterns,
patterns and the values behind them form a graph that is scored in turns, and
patterns that hold seeds almost only mark further values as identifiers.

Everything runs as Spark expressions; positions are counted in characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import attach, read_table
from parkpulse.session import staged

# Possessive quantifiers and look-behinds keep the search linear in long runs of
# letters or digits; they match what the plain forms do from left to right.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*FORMS, "secret"]

LABELLED = r"""(?<![A-Za-z0-9_-])[A-Za-z_-]{2,40}+ ?[=:] ?["']?(?=[A-Za-z@._+-]*[0-9])[A-Za-z0-9@._+-]{6,}+"""
"""A label, = or :, perhaps a quote, and a value with a digit in it."""
VALUE = r"[A-Za-z0-9@._+-]+$"
SECRET = r"^[0-9a-fA-F]{32,}$"

TURNS = 3
LEAST_SEEDS = 5
"""Different seeds that a pattern must have shown."""
CONFIDENCE = 0.8

SPAN = "struct<start:int,end:int,value:string>"
KIND_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_spans(text: Column, form: str) -> Column:
    """Start, end and value of every match, by the lengths of the matches and of
    what lies between them."""
    matches = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pieces = F.arrays_zip(F.split(text, form, -1).alias("gap"), matches.alias("value"))

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")).cast(SPAN)
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), found["spans"]).otherwise(
            F.concat(found["spans"], F.array(span))).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(pieces, start, add, lambda found: found["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    back = F.reverse(_digits(value))

    def worth(i: Column) -> Column:
        digit = back.substr(i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(back)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    size = F.length(_digits(value))
    if kind == "card":
        return F.when(size.between(13, 19), _passes_luhn(value)).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _is_valid(kind, span["value"])


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _with_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def base_spans(text: Column) -> list[Column]:
    """The valid spans of each base kind.  Most texts have none of the characters
    that a kind needs and skip its search."""
    may_have = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), "phone": text.contains("+")}
    return [F.when(may_have[k], F.filter(find_spans(text, form), _valid(k))).otherwise(no_spans()).alias(k) for k, form in FORMS.items()]


def with_kinds(spans: list[str]) -> Column:
    """One array of (kind, start, end) from the columns of the base kinds."""
    return F.concat(*[F.transform(k, _with_kind(k)) for k in spans]).cast(KIND_SPANS)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Find the base kinds in every whole text, and labelled values beside them.

    Input: doc_id, text (null: empty).  Output: doc_id, text_hash, a column of
    spans for each of email, ip, card and phone, and ``labelled`` spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    labelled = F.when(text.rlike(r"[=:] ?[\"']?[A-Za-z@._+-]*[0-9]"), find_spans(text, LABELLED)).otherwise(no_spans())
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), *base_spans(text), labelled.alias("labelled"))


def labelled_values(found: DataFrame) -> DataFrame:
    """A row for each labelled value: its place, its pattern (the label as it
    stands before the value, in lower case), and its kind if it is a seed."""
    rows = found.where(F.size("labelled") > 0).select("doc_id", "text_hash", *FORMS, F.explode("labelled").alias("l"))
    value = F.regexp_extract("l.value", VALUE, 0)
    start = F.col("l.end") - F.length(value)
    kind = F.coalesce(
        *[F.when(F.exists(k, lambda s: (s["start"] < F.col("l.end")) & (s["end"] > start)), k) for k in FORMS],
        F.when(value.rlike(SECRET), "secret"))
    label = F.lower(F.expr("substring(l.value, 1, length(l.value) - length(regexp_extract(l.value, '[A-Za-z0-9@._+-]+$', 0)))"))
    return rows.select("doc_id", "text_hash", F.regexp_replace(label, " ", "").alias("pattern"), value.alias("value"),
                       start.alias("start"), F.col("l.end").alias("end"), kind.alias("kind"))


def confident_patterns(values: DataFrame) -> DataFrame:
    """Score the graph of patterns and values.  Output: pattern, pattern_kind.

    Seeds score 1.  In every turn a pattern takes the mean score of its values
    (and one value of 0, so that few values convince less), and a value that is
    no seed takes the best score of its patterns.
    """
    edges = staged(values.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-values")
    scored = edges.withColumn("score", F.col("kind").isNotNull().cast("double"))
    for turn in range(TURNS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count("kind").alias("seeds"), F.mode("kind").alias("pattern_kind"))
        if turn < TURNS - 1:
            best = edges.join(patterns, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
            scored = edges.join(best, "value").withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("best")))
    return patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("confidence") >= CONFIDENCE)).select("pattern", "pattern_kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of every text.

    Input: doc_id, text; other columns are ignored.  Output: doc_id, text_hash,
    base and spans: arrays of (kind, start, end) ordered by kind, then start.
    ``base`` holds the four strict kinds; ``spans`` adds long keys and what
    confident patterns discover.  A text without any has empty arrays.
    """
    found = staged(find_identifiers(docs), "identifiers")
    values = staged(labelled_values(found), "labelled-values")
    new = values.where(F.col("kind").isNull() | (F.col("kind") == "secret")).join(confident_patterns(values), "pattern", "left").withColumn(
        "kind", F.coalesce("kind", "pattern_kind")).where(F.col("kind").isNotNull())
    added = new.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    joined = found.select("doc_id", "text_hash", with_kinds([*FORMS]).alias("base")).join(added, ["doc_id", "text_hash"], "left")
    every = F.concat("base", F.coalesce("added", F.array().cast(KIND_SPANS)))
    ordered = F.flatten(F.array(*[F.array_sort(F.filter(every, _of_kind(k))) for k in KINDS]))
    return joined.select("doc_id", "text_hash", "base", ordered.alias("spans"))


def _masked(text: str, spans: str) -> Column:
    """``text`` with its spans replaced; of spans that overlap the first is named."""

    def mask(done: Column, span: Column) -> Column:
        before = F.col(text).substr(done["at"] + 1, span["start"] - done["at"])
        out = F.concat(done["out"], before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], out).otherwise(done["out"]).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), mask,
                       lambda done: F.concat(done["out"], F.col(text).substr(done["at"] + 1, F.length(text))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in
    ``[EMAIL]``.  All columns stay; ``n_chars``, if there is one, follows the text."""
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("owner")
    known = staged(personal_data(docs).where(F.size("spans") > 0).select(owner, "text_hash", "spans").distinct(), "spans")
    # The other columns travel as one, so that none can clash with those added here.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    keyed = docs.select(others, "text", owner, F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash"))
    once = attach(keyed, known, ["owner", "text_hash"], "left", 200).withColumn("once", F.when(F.col("spans").isNotNull(), _masked("text", "spans")))
    # A number that ran into a masked one may show its own form only now.
    again = once.select("*", *[c.alias(k) for k, c in zip(FORMS, base_spans(F.col("once")), strict=True)])
    left = F.concat(*[F.transform(k, _with_kind(k)) for k in FORMS]).cast(KIND_SPANS)
    unchanged = F.col("once").isNull()
    masked = again.withColumn("left", left).withColumn("masked", F.when(unchanged, F.col("text")).otherwise(_masked("once", "left")))
    follow = {"text": F.col("masked"), "n_chars": F.when(unchanged, F.col("others")["n_chars"]).otherwise(F.length("masked"))} if (
        "n_chars" in docs.columns) else {"text": F.col("masked")}
    return masked.select(*[follow.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", _of_kind(k))).cast("long").alias(f"n_{k}") for k in FORMS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
