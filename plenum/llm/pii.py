"""Find personal data by patterns, and more of it by the words around it.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These seeds show in which contexts such data stands ("call me at"), and the
contexts lead to identifiers that no pattern knows. Spark scores contexts by
the identifiers found in them, and identifiers by their contexts, in turns.
Everything on the way is a DataFrame operation without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum.llm.quality import let, running
from plenum.session import scratch_path

# Each pattern finds the leftmost matches that don't overlap. The look-behinds
# keep the search from starting again inside a run of characters that it has
# already tried, and possessive quantifiers from going back over it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Digits in groups with single spaces or brackets between them, such as "020 7946 0958" and "(555) 010-1234". A
# single digit or more than eight after a space are a number of their own.
BRACKETED, JOINED = r"\([0-9]{1,8}\)", r"(?:[._/-][0-9]{1,8}+)*+(?![A-Za-z0-9])"
GROUPED = (
    rf"(?=(?:[\x20()._/-]{{0,3}}+[0-9]){{4}})(?:{BRACKETED}|[0-9]{{1,8}}+{JOINED})"
    rf"(?:[\x20._/-]?{BRACKETED}|(?:\x20|(?<=\))[._/-]?)[0-9]{{2,8}}+{JOINED})++"
)

# What may be an identifier too: grouped digits, four or more digits among a few letters and joining marks, or a handle.
IDENTIFIER = (
    rf"(?<![A-Za-z0-9@])(?:(?:[A-Z]{{1,4}}-?)?(?:{GROUPED}|[0-9](?:[._/-]?[A-Za-z]{{0,2}}[0-9]){{3,}}+[A-Za-z0-9]*+)"
    r"|@[A-Za-z0-9_]{3,}+)"
)

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
MATCH = "array<struct<kind:string,start:int,end:int,value:string,contexts:array<string>>>"


def luhn_holds(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is a number that can exist."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) > 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)) <= 255)
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn_holds(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches as (kind, start, end, value, contexts), in code points, end exclusive.

    The text between matches is what splitting at the pattern leaves, so adding
    up lengths gives the positions. It also holds the contexts.
    """
    possible = text.contains({"email": "@", "phone": "+"}.get(kind, ""))

    def placed(gaps: Column, values: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: F.length(gap) + F.length(value))

        def match(value: Column, i: Column, ends: Column) -> Column:
            end = F.get(ends, i)
            around = F.array(words_before(F.get(gaps, i)), word_after(F.get(gaps, i + 1)))
            return F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), around.alias("contexts"))

        return let(running(lengths, lambda a, b: a + b), lambda ends: F.transform(values, lambda value, i: match(value, i, ends)))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    some = let(values, lambda v: F.when(F.size(v) > 0, let(F.split(text, pattern), lambda gaps: placed(gaps, v))))
    return F.coalesce(F.when(possible, some), F.array().cast(MATCH))


def words_before(gap: Column) -> Column:
    """The last two words in lower case, marked as such; null if there are fewer."""
    found = F.reverse(F.regexp_extract(F.reverse(gap), r"^\s*+(\S++\s++\S++)", 1))
    return F.when(found != "", F.concat(F.lit("< "), F.regexp_replace(F.lower(found), r"\s+", " ")))


def word_after(gap: Column) -> Column:
    """The first word in lower case, marked as such; null if there is none."""
    found = F.regexp_extract(gap, r"^\s*+(\S++)", 1)
    return F.when(found != "", F.concat(F.lit("> "), F.lower(found)))


def masked(text: Column, found: Column) -> Column:
    """`text` with bars in place of the spans `found`, which may overlap."""

    def covered(ordered: Column) -> Column:
        ends = F.array_prepend(running(F.transform(ordered, lambda s: s["end"]), F.greatest), F.lit(0))
        return let(ends, lambda ends: let(F.split(text, ""), lambda letters: pieces(ordered, ends, letters)))

    def pieces(ordered: Column, ends: Column, letters: Column) -> Column:
        between = lambda begin, end: F.array_join(F.slice(letters, begin + 1, F.greatest(end - begin, F.lit(0))), "")
        bars = lambda s, begin: F.repeat(F.lit("|"), F.greatest(s["end"] - F.greatest(s["start"], begin), F.lit(0)))
        each = F.transform(ordered, lambda s, i: F.concat(between(F.get(ends, i), s["start"]), bars(s, F.get(ends, i))))
        return F.concat(F.array_join(each, ""), between(F.element_at(ends, -1), F.size(letters)))

    by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.when(F.size(found) > 0, let(by_start, covered)).otherwise(text)


def valid_spans(text: Column, kind: str) -> Column:
    """The spans of a kind's pattern without numbers that can't exist."""
    return F.filter(spans(text, kind, PATTERNS[kind]), lambda s: holds(kind, s["value"]))


def discover(seen: DataFrame, fewest: int, surest: float) -> DataFrame:
    """(value, kind) of unknown identifiers that trusted contexts point to.

    `seen` has (value, kind, context), kind null for unknown identifiers. A
    context is trusted for a kind with the share of its different identifiers
    that are known to be of the kind, if these are at least `fewest`. An
    identifier is accepted when its contexts together reach `surest`, taking
    them as independent. Accepted ones count as known in the next round, until
    a round accepts no more.
    """
    spark = seen.sparkSession
    edges = seen.where("context is not null").distinct()
    sizes = edges.groupBy("context").agg(F.count_distinct("value").alias("all"))
    known = edges.where("kind is not null").select("value", "kind").distinct()
    unknown = edges.where("kind is null").select("value", "context")
    accepted, before = known.limit(0), -1
    while (size := accepted.count()) > before:
        before = size
        named = edges.select("value", "context").join(accepted, "value").union(edges.where("kind is not null").select("value", "context", "kind"))
        trust = (
            named.groupBy("context", "kind").agg(F.count_distinct("value").alias("hits")).where(F.col("hits") >= fewest)
            .join(sizes, "context").select("context", "kind", (F.col("hits") / (F.col("all") + 1)).alias("trust"))
        )
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        scored = unknown.join(trust, "context").groupBy("value", "kind").agg((1 - doubt).alias("score")).where(F.col("score") >= surest)
        path = scratch_path(spark, "identifiers")
        scored.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")).write.parquet(path)
        accepted = spark.read.parquet(path)
    return accepted


def find_personal_data(
    docs: DataFrame, fewest: int = 3, surest: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, base, more) for each row: the spans of the fixed patterns, and
    those of other identifiers found by their contexts, as arrays of (kind,
    start, end, value) ordered by start within each kind.

    Positions are code points, ends exclusive. A null or empty text has no
    spans; a very long one takes time in proportion to its length. Repeated rows
    each get the same spans.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"), F.xxhash64(body).alias("text_key"))
    checked = [valid_spans(F.col("body"), kind) for kind in PATTERNS]
    apart = lambda base: F.struct(base.alias("base"), let(masked(F.col("body"), base), lambda rest: spans(rest, "other", IDENTIFIER)).alias("other"))

    path = scratch_path(spark, "spans")
    nothing = F.array().cast(MATCH)
    found = F.when(F.col("body").rlike("[0-9@]"), let(F.concat(*checked), apart)).otherwise(F.struct(nothing.alias("base"), nothing.alias("other")))
    rows.select("doc_id", "text_key", found.alias("spans")).select("doc_id", "text_key", "spans.*").write.parquet(path)
    found = spark.read.parquet(path)

    each = found.select(F.explode(F.concat("base", "other")).alias("s")).select("s.*")
    seen = each.select("value", F.when(F.col("kind") != "other", F.col("kind")).alias("kind"), F.explode("contexts").alias("context"))
    named = discover(seen, fewest, surest)
    extra = (
        found.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.explode("other").alias("s"))
        .select("doc_id", "text_key", "s.start", "s.end", "s.value").join(named, "value")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("more"))
    )
    same = found["doc_id"].eqNullSafe(F.col("_doc")) & (found["text_key"] == F.col("_key"))
    plain = F.transform("base", lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "value"))))
    return found.join(extra, same, "left").select("doc_id", plain.alias("base"), F.coalesce("more", F.array().cast(SPAN)).alias("more"))


def span_text(found: Column) -> Column:
    """kind:start:end of each span, comma-joined, by kind in the order of `PATTERNS`, then by start."""
    rank = F.create_map(*(F.lit(x) for pair in zip(PATTERNS, range(len(PATTERNS))) for x in pair))
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
