"""Personal data by fixed patterns, extended by contexts learnt from the corpus.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These seed a bootstrap: the two words before an identifier form a lexical
pattern; patterns and identifier-like instances form a weighted graph, and a
few rounds of scoring spread confidence from the seeds to patterns and on to
unseen instances. Patterns that almost always announce an identifier then
mark further ones, such as customer or passport numbers, that no fixed pattern
describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conntrail.llm.text_spans import find_spans, ranked
from conntrail.storage import keep_only_result, materialize

# Possessive quantifiers and lookbehinds keep long texts linear; they accept
# what the plain patterns accept.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: A word that looks like an identifier: five or more characters with two digits.
IDENTIFIER = r"(?<![^\s(\"':=])(?=[A-Za-z0-9-]*[0-9][A-Za-z-]*[0-9])[A-Za-z0-9-]{5,}+(?![^\s)\"',.;:!?])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed patterns whose matches pass their checks."""
    at, digit = text.contains("@"), text.rlike("[0-9]")
    email = find_spans(text, EMAIL, at)
    ip = F.filter(find_spans(text, IP, digit), lambda s: s["match"].rlike(rf"\A{IP_PART}(?:\.{IP_PART}){{3}}\z"))
    card = F.filter(
        find_spans(text, CARD, digit),
        lambda s: F.char_length(_digits(s["match"])).between(14, 19) & F.call_function("luhn_check", _digits(s["match"])))
    phone = F.filter(find_spans(text, PHONE, text.contains("+")), lambda s: F.char_length(_digits(s["match"])).between(10, 15))
    return F.concat(*(ranked(spans, kind, rank) for rank, (kind, spans) in enumerate(zip(KINDS, (email, ip, card, phone), strict=True))))


def _pattern(before: Column) -> Column:
    """The last two words before an instance, as a hash; NULL without two plain words."""
    words = F.regexp_extract(F.lower(before), r"(?:^|\s)(\p{L}++)[\s:#=]++(\p{L}++)[\s:#=(\"']*+$", 0)
    plain = F.split(F.trim(F.regexp_replace(words, r"[^\p{L}]+", " ")), " ")
    return F.when(words != "", F.xxhash64(plain[0], plain[1]))


def _instances(scanned: DataFrame) -> DataFrame:
    """Seeds and identifier-like words with the pattern before each."""
    text = F.col("text")
    # The context of a seed is read from the text, as its span has no context.
    seed = F.transform("fixed", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(True).alias("seed"),
        F.xxhash64(F.substring(text, s["start"] + 1, s["end"] - s["start"])).alias("instance"),
        F.substring(text, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40))).alias("before")))
    other = F.transform(
        F.filter(find_spans(text, IDENTIFIER, text.rlike("[0-9]")),
                 lambda s: ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("seed"),
                           F.xxhash64(s["match"]).alias("instance"), s["before"].alias("before")))
    return (
        scanned.select("row", F.explode(F.concat(seed, other)).alias("i"))
        .select("row", "i.start", "i.end", "i.seed", "i.instance", _pattern(F.col("i.before")).alias("pattern"))
        .filter("pattern IS NOT NULL")
    )


def _occurrences(scanned: DataFrame) -> DataFrame:
    """How often each pair of plain words occurs in texts that hold identifiers."""
    words = F.split(F.lower("text"), r"[\s:#=(\"']+")
    return (
        scanned.select(words.alias("w"))
        .select(F.explode(F.transform(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b")),
                                      lambda p: F.xxhash64(p["a"], p["b"]))).alias("pattern"))
        .groupBy("pattern").agg(F.count(F.lit(1)).alias("total"))
    )


def learn_patterns(scanned: DataFrame, instances: DataFrame, rounds: int = 3, support: int = 3,
                   confidence: float = 0.6) -> DataFrame:
    """Patterns that announce identifiers: pattern and score.

    A pattern's score is the confident share of everything that follows it;
    an instance is as likely an identifier as the patterns before it say.
    ``support`` distinct instances are needed, so that one copied line
    teaches nothing.
    """
    edges = instances.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("n"))
    known = edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds"), F.count(F.lit(1)).alias("kinds"))
    known = known.filter((F.col("seeds") > 0) & (F.col("kinds") >= support)).select("pattern")
    edges = materialize(
        edges.join(known, "pattern", "left_semi").join(_occurrences(scanned), "pattern"), "identifier-graph")
    belief = edges.select("instance", F.col("seed").cast("double").alias("belief")).groupBy("instance").agg(F.max("belief").alias("belief"))
    for _ in range(rounds):
        scores = (
            edges.join(belief, "instance").groupBy("pattern")
            .agg((F.sum(F.col("belief") * F.col("n")) / F.greatest(F.max("total"), F.sum("n"))).alias("score"))
        )
        # Noisy or: each pattern before an instance is one more witness.
        doubt = F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999)))))
        belief = edges.join(scores, "pattern").groupBy("instance").agg(
            F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("belief"))
    return scores.filter(F.col("score") >= confidence)


@keep_only_result
def contextual_spans(rows: DataFrame) -> DataFrame:
    """row and contextual: what learnt patterns announce in ``rows`` (row and text)."""
    holding = rows.filter(F.col("text").rlike(r"[0-9]|@")).dropDuplicates(["row"]).withColumn("fixed", fixed_spans(F.col("text")))
    holding = materialize(holding, "identifier-texts")
    instances = materialize(_instances(holding), "identifier-instances")
    return (
        instances.filter(~F.col("seed")).join(learn_patterns(holding, instances), "pattern", "left_semi")
        .groupBy("row").agg(F.collect_set(F.struct(
            F.col("start"), F.lit(len(KINDS)).alias("rank"), F.col("end"), F.lit("context").alias("kind"))).alias("contextual"))
    )


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's personal data: ``key``, fixed spans and contextual spans.

    Rows without identifiers, NULL and empty texts get empty arrays. Repeated
    rows and keys stay separate rows; other columns are left out.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Rows are matched by key and text digest, as keys may repeat or be NULL.
    rows = rows.withColumn("row", F.xxhash64("key", "text"))
    scanned = rows.withColumn("fixed", fixed_spans(F.col("text")))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return scanned.drop("text").join(contextual_spans(rows), "row", "left").select(
        F.col("key").alias(key), "fixed", F.coalesce("contextual", empty).alias("contextual"))
