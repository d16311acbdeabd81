"""Find personal data in texts, by form and by the words that introduce it; with Spark expressions only.

E-mail and network addresses, card and phone numbers have a known form.  Others,
like customer numbers or phone numbers written in a local way, are learned from
where the known ones stand:

1. The one or two words before a known identifier are a *pattern*, if they come
   before several different ones.
2. A pattern is trusted by the share of its occurrences that introduce an
   identifier, and by how many of those are known to be personal data.
3. An unknown string of digits, or with an ``@``, counts as personal data as far
   as the patterns before it are trusted.  That in turn raises the trust in the
   other patterns it follows, so steps 2 and 3 are repeated.

Strings found this way are reported wherever they occur.

Positions are code points, the end exclusive.  Defined results: a NULL text is
empty; every row gives one row, whatever its id; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumend.llm.storage import small, stored

#: Kinds in the order in which spans with the same start are listed; the last is learned.
KINDS = ("email", "ip", "card", "phone", "learned")
LEARNED = len(KINDS) - 1
#: Each form is read once from left to right: no sign is given back, and no start is tried twice.
PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?+[0-9]){13,}+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    # Six or more digits with a few letters or signs between them, or a name after an @.
    r"[0-9](?:(?:[A-Za-z]{1,3}+|[()./\x20_-]{1,3}+)?+[0-9]){5,}+[A-Za-z0-9]*+|@[A-Za-z0-9_]{3,}+",
)
#: What belongs to a string of the last kind although it stands before the first digit or the @.
PREFIX = r"([A-Za-z]{1,20}[_-]?|\()$"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Longer strings are tables of numbers, keys or digests.
MAX_LENGTH = 40

#: Different known identifiers that a pattern must introduce.
LEAST_KNOWN = 3
#: Trust from which on a pattern has a say, and from which on a string counts as personal data.
TRUSTED, FOUND = 0.5, 0.6
ROUNDS = 3
#: Characters before an identifier in which its pattern is looked for.
REACH = 80


def _hits(text: Column, kind: int) -> Column:
    """All leftmost non-overlapping matches, each with the length and the last characters of the text since the one before."""
    pattern = PATTERNS[kind]

    def hit(gap: Column, value: Column) -> Column:
        before = F.substring(gap, -REACH, REACH)
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), before.alias("before"), value.alias("value"))

    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), hit)
    possible = text.contains("@") & text.rlike(pattern) if kind == 0 else text.rlike(pattern)
    return F.when(possible, found).otherwise(F.array().cast("array<struct<kind:int,gap:int,before:string,value:string>>"))


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match has what its kind asks for beyond the pattern."""
    digits = F.regexp_replace(value, "[^0-9]+", "")
    n = F.length(digits)
    return (
        F.when(kind == 1, value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == 2, F.when(n.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(kind == 3, n.between(10, 15))
        .when(kind == LEARNED, F.length(value) <= MAX_LENGTH)
        .otherwise(True)
    )


def _spans(hits: DataFrame) -> DataFrame:
    """Places of the matches; strings of no known form only where they touch no known one."""
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = hits.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int"))
    prefix = F.when(F.col("kind") == LEARNED, F.regexp_extract("before", PREFIX, 1)).otherwise("")
    spans = spans.withColumn("prefix", prefix).withColumn("value", F.concat("prefix", "value"))
    spans = spans.withColumn("before", F.lower(F.expr("left(before, length(before) - length(prefix))")))
    spans = spans.withColumn("start", F.col("end") - F.length("value"))
    spans = spans.where(_holds(F.col("kind"), F.col("value"))).withColumn("known", F.col("kind") < LEARNED)
    by_start = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_end = Window.partitionBy("row").orderBy(F.desc("start"), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.max(F.when(F.col("known"), F.col("end"))).over(by_start) > F.col("start"), F.lit(False))
    after = F.coalesce(F.min(F.when(F.col("known"), F.col("start"))).over(by_end) < F.col("end"), F.lit(False))
    touched = spans.withColumns({"_before": before, "_after": after})
    return touched.where("known or not (_before or _after)").select("row", "kind", "start", "end", "value", "known", "before")


def _contexts(before: Column) -> Column:
    """The last word, and the last two, of the text before an identifier."""
    pair = F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 0)
    pair = F.regexp_replace(F.rtrim(pair), r"[\x20\x09-\x0D]+", " ")
    last = F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
    return F.array_distinct(F.filter(F.array(last, pair), lambda p: p != ""))


def _occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern occurs in all texts, whatever follows it: ``(pattern, total)``."""
    words = texts.select(F.split(F.lower("text"), r"[\x20\x09-\x0D]+").alias("words"))
    # Single words are few enough to be counted first; of the many pairs, only patterns are counted.
    ones = words.select(F.explode("words").alias("pattern")).groupBy("pattern").agg(F.count("*").alias("total"))
    # Patterns are distinct.  An inner join stays behind the count, where Spark would move a semi join before it.
    ones = ones.join(patterns.select("pattern"), "pattern")
    pairs = words.select(F.explode(F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))).alias("w"))
    two = small(patterns.where("instr(pattern, ' ') > 0").select("pattern"))
    pairs = pairs.select(F.concat_ws(" ", "w.words", "w.next").alias("pattern")).join(two, "pattern", "left_semi")
    return ones.unionByName(pairs.groupBy("pattern").agg(F.count("*").alias("total")))


def learned_values(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Strings of no known form that count as personal data, with their ``score``.

    ``spans`` are the places of known and unknown strings, with what stands before them.
    """
    links = spans.select("value", "known", F.explode(_contexts(F.col("before"))).alias("pattern"))
    links = stored(links.groupBy("pattern", "value").agg(F.max("known").alias("known"), F.count("*").alias("n")), "links")
    patterns = links.groupBy("pattern").agg(F.count_if("known").alias("known"), F.count("*").alias("values"), F.sum("n").alias("n"))
    # A pattern that only introduces known identifiers has nothing to find.
    patterns = stored(patterns.where((F.col("known") >= LEAST_KNOWN) & (F.col("values") > F.col("known"))), "patterns")
    total = _occurrences(texts, patterns)
    share = F.least(F.lit(1.0), F.col("n") / F.coalesce("total", "n"))
    patterns = patterns.join(total, "pattern", "left").select("pattern", "values", share.alias("share")).where(F.col("share") >= TRUSTED)
    links = stored(links.join(patterns, "pattern").select("pattern", "value", "known", "values", "share"), "links")
    scored = links.withColumn("score", F.col("known").cast("double"))
    for _ in range(ROUNDS):
        trust = F.first("share") * F.sum("score") / (F.first("values") + 1)
        trusted = scored.groupBy("pattern").agg(trust.alias("trust")).where(F.col("trust") >= TRUSTED)
        doubt = F.sum(F.log(1 - F.least("trust", F.lit(0.999))))
        values = links.where("not known").join(trusted, "pattern").groupBy("value").agg((1 - F.exp(doubt)).alias("found"))
        score = F.when(F.col("known"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
        scored = links.join(values, "value", "left").withColumn("score", score).drop("found")
    return values.where(F.col("found") >= FOUND).select("value", F.col("found").alias("score"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs(doc_id, text)``.

    ``spans`` is an array of ``start``, ``kind`` (place in ``KINDS``), ``end`` and ``value``, in order.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hits = F.flatten(F.array(*[_hits(F.col("text"), kind) for kind in range(len(KINDS))]))
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", hits.alias("hits")), "hits")
    hits = rows.select("row", F.posexplode("hits").alias("i", "hit")).select("row", "i", "hit.*").where("value is not null")
    spans = stored(_spans(hits), "spans")
    values = learned_values(texts.select("text"), spans)
    learned = spans.where("not known").join(values, "value", "left_semi")
    span = F.struct("start", "kind", "end", "value")
    found = spans.where("known").unionByName(learned).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
