"""Personal data in texts, found by built-in functions only.

Fixed rules find e-mail addresses, IP addresses, card and phone numbers. What
they find then teaches which words stand before such data, and contexts that
hardly occur elsewhere point to identifiers that no rule describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.columns import PART, before_each, grams, let, words_of
from eddy.session import read_table, stored

KINDS = ["email", "ip", "card", "phone"]
UNKNOWN = len(KINDS)
#: Each pattern starts only where no earlier start could match the same characters, so that a search takes linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A run without white space that holds a digit and is long enough to identify someone.
CANDIDATE = r"(?<![\p{L}\p{N}@._+-])(?=[\p{L}@._+-]*+[0-9])[\p{L}\p{N}@._+-]{4,}+"
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

CONTEXT_WORDS = 2
#: Different identifiers that must stand in a context before it counts.
SUPPORT = 3
#: The share of a context's occurrences that must be identifiers.
CONFIDENCE = 0.8
#: Trust is kept in whole numbers up to this one, so that it settles after finitely many rounds.
FULL = 1000

MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def last_part(text: Column) -> Column:
    """The end of a text that surely holds its last words whole."""
    return let(F.right(text, F.lit(80)), lambda end: F.when(F.size(words_of(end)) > CONTEXT_WORDS, end).otherwise(text))


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right, with places in characters and the text that holds the last words before."""

    def place(matches: Column, gaps: Column) -> Column:
        # One gap more than there are matches; its length is null here and counts for none.
        lengths = F.zip_with(matches, gaps, lambda m, gap: (F.length(m) + F.length(gap)).cast("long"))

        def one(before: Column, m: Column, i: Column) -> Column:
            start = (before[i] + F.length(gaps[i])).cast("int")
            # A match is a word at least, so two of them and the texts between are enough.
            back = lambda k: F.when(i >= k, F.concat(last_part(F.get(gaps, i - k)), F.get(matches, i - k)))
            words = let(last_part(gaps[i]), lambda near: F.when(F.size(words_of(near)) > CONTEXT_WORDS, near).otherwise(F.concat_ws("", back(2), back(1), near)))
            return F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"), words.alias("before"))

        return let(before_each(lengths, F.lit(0).cast("long"), lambda a, b: a + b), lambda before: F.transform(matches, lambda m, i: one(before, m, i)))

    found = lambda m: let(F.split(text, pattern, -1), lambda gaps: place(m, gaps))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, found(m)).otherwise(F.array().cast(MATCHES)))


def apart_from(matches: Column, settled: Column) -> Column:
    """The matches that overlap none of ``settled``, which are in order and do not overlap themselves."""

    def search(powers: Column) -> Column:
        # A binary search for the last settled match that starts before the end of this one.
        begun = lambda m: F.aggregate(powers, F.lit(0), lambda n, p: F.when(F.get(settled, n + p - 1)["start"] < m["end"], n + p).otherwise(n))
        return F.filter(matches, lambda m: ~F.coalesce(F.get(settled, begun(m) - 1)["end"] > m["start"], F.lit(False)))

    powers = F.transform(F.sequence(F.floor(F.log2(F.size(settled))).cast("int"), F.lit(0)), lambda i: F.pow(F.lit(2), i).cast("int"))
    return F.when(F.size(settled) == 0, matches).otherwise(let(powers, search))


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is such data."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def accepted(kind: str) -> Column:
    """The matches in the column ``kind`` that are such data."""
    return F.filter(kind, lambda m: valid(kind, m["value"]))


def spans(matches: Column, kind: int) -> Column:
    """Matches as ``(start, kind number, end)``."""
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def context(before: Column) -> Column:
    """Hash of the last words before a match; null if there are too few."""
    last = F.slice(words_of(F.concat(F.lit(" "), before)), -CONTEXT_WORDS, CONTEXT_WORDS)
    return F.get(F.when(F.size(words_of(before)) >= CONTEXT_WORDS, grams(last, CONTEXT_WORDS)), F.lit(0))


def in_context(matches: Column, kind: int) -> Column:
    """Matches with hashes of their value and of the words before them; without closing punctuation."""

    def one(m: Column) -> Column:
        value = F.rtrim(m["value"], F.lit("._+-"))
        end = m["start"] + F.length(value)
        return F.struct(F.lit(kind).alias("kind"), context(m["before"]).alias("context"), F.xxhash64(value).alias("value"), m["start"].alias("start"), end.alias("end"))

    return F.transform(matches, one)


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A hash of id and text, which tells rows apart that share an id."""
    return F.xxhash64(docs[id_col], docs[text_col])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, row_key, base, learned)`` for every row of ``docs`` (doc_id, text).

    ``base`` are the spans that the rules find, ``learned`` those that contexts
    point to; both are arrays of (start, kind number, end), in characters with
    the end exclusive. A null text counts as empty. Equal rows get equal spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "text", row_key(docs, "doc_id", "text").alias("row_key"))
    rows = rows.withColumns({kind: located(text, pattern) for kind, pattern in PATTERNS.items()}).withColumn("unknown", located(text, CANDIDATE))
    # What has the form of a rule's data is settled, whether the rule accepted it or not.
    for kind in KINDS:
        rows = rows.withColumn("unknown", apart_from(F.col("unknown"), F.col(kind)))
    rows = rows.select("doc_id", "row_key", *[accepted(kind).alias(kind) for kind in KINDS], "unknown")
    base = F.array_sort(F.concat(*[spans(F.col(kind), k) for k, kind in enumerate(KINDS)]))
    seen = F.concat(*[in_context(F.col(kind), k) for k, kind in enumerate([*KINDS, "unknown"])])
    found = stored(rows.select("doc_id", "row_key", base.alias("base"), seen.alias("seen")), "personal-data")

    places = found.select("row_key", F.inline("seen")).where("context is not null").distinct()
    learned = learned_places(places, docs.select(grams(words_of(F.col("text")), CONTEXT_WORDS).alias("contexts")))
    per_row = learned.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("learned"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.select("doc_id", "row_key", "base").join(per_row, "row_key", "left").withColumn("learned", F.coalesce("learned", none))


def learned_places(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Places of unknown identifiers that trusted contexts point to, with the kind that these stand for.

    Contexts and values form a graph. A value that a rule found is trusted
    fully. A context is trusted as far as its occurrences in all ``texts`` are
    followed by trusted values, and an unknown value as far as its best context.
    Each round works both out anew. Trust never falls from one round to the
    next, so the rounds end when its sum stays the same.
    """
    edges = stored(places.groupBy("context", "value", "kind").count(), "contexts")
    frequent = edges.groupBy("context").agg(F.count_distinct("value").alias("values")).where(F.col("values") >= SUPPORT).select("context")
    # Counted before the join, so that a common context is one row in it.
    total = texts.select(F.explode("contexts").alias("context")).groupBy("context").agg(F.count("*").alias("total"))
    edges = stored(edges.join(stored(total.join(frequent, "context"), "contexts"), "context"), "contexts")

    known = stored(edges.where(f"kind < {UNKNOWN}").select("value", "kind", F.lit(FULL).cast("long").alias("trust")).distinct(), "identifiers")
    values, before, now = known, None, 0
    while now != before:
        weighed = edges.select("context", "value", "count", "total").join(values, "value")
        trusted = weighed.groupBy("context", "kind").agg(
            F.sum(F.col("count") * F.col("trust")).alias("sum"), F.max("total").alias("total"), F.count_distinct("value").alias("values")
        )
        trusted = trusted.where((F.col("sum") >= CONFIDENCE * FULL * F.col("total")) & (F.col("values") >= SUPPORT))
        trusted = stored(trusted.select("context", "kind", F.round(F.col("sum") / F.col("total")).cast("long").alias("trust")), "contexts")
        found = edges.where(f"kind = {UNKNOWN}").select("context", "value").join(trusted, "context").groupBy("value", "kind").agg(F.max("trust").alias("trust"))
        values = known.union(found.select("value", "kind", "trust"))
        before, now = now, trusted.agg(F.coalesce(F.sum("trust"), F.lit(0))).first()[0]
    best = trusted.groupBy("context").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
    return places.where(f"kind = {UNKNOWN}").drop("kind").join(best, "context").select("row_key", "start", "kind", "end")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("base", "learned"))).alias("spans"),
    )


def named_spans(text: Column, found: Column) -> Column:
    """The text with the kinds of spans in their place. Spans are in order of their starts and may overlap."""
    names = F.array(*map(F.lit, KINDS))

    def written(part: Column) -> Column:
        """What stands before each span, and its kind. The text is cut once for all, as finding a place takes time."""
        since, until = part[0]["since"], F.element_at(part, -1)["start"]
        piece = lambda cut, s: F.concat(F.substring(cut, s["since"] - since + 1, s["start"] - s["since"]), F.lit("<"), names[s["kind"]], F.lit(">"))
        return let(F.substring(text, since + 1, until - since), lambda cut: F.array_join(F.transform(part, lambda s: piece(cut, s)), ""))

    def joined(done: Column) -> Column:
        spans = F.transform(found, lambda s, i: F.struct(done[i].cast("int").alias("since"), s["start"].alias("start"), s["kind"].alias("kind")))
        first = F.filter(spans, lambda s: s["start"] >= s["since"])  # the first of those that overlap
        parts = lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / PART).cast("int")), lambda i: let(F.slice(all_, i * PART + 1, F.lit(PART)), written))
        return let(first, lambda all_: F.array_join(parts(all_), ""))

    ends = F.transform(found, lambda s: s["end"].cast("long"))
    start = let(before_each(ends, F.lit(0).cast("long"), lambda a, b: F.greatest(a, b)), joined)
    return F.concat(start, F.substring(text, F.array_max(ends).cast("int") + 1, F.length(text)))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Replace all personal data in ``text`` by its kind in angle brackets, such as ``<email>``.

    Where spans overlap, the text is replaced from the first one's start to the
    last one's end, under the first one's kind. Other columns stay, but for
    ``n_chars``, which follows the new text where there is such a column.
    """
    found = find_personal_data(docs).select("row_key", F.array_sort(F.concat("base", "learned")).alias("found"))
    found = found.where(F.size("found") > 0).dropDuplicates(["row_key"]).withColumnRenamed("row_key", "found_key")
    joined = docs.select(F.struct("*").alias("doc"), row_key(docs, "doc_id", "text").alias("row_key")).join(found, F.col("row_key") == F.col("found_key"), "left")
    text = F.col("doc.text")
    clean = F.when(F.col("found").isNull(), text).otherwise(named_spans(text, F.col("found")))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": clean}
    out = joined.select(*[value.alias(c) for c, value in columns.items()])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
