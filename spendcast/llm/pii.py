"""Find personal data by fixed formats, and by contexts learned from what they find.

Four formats (email, ip, card, phone) give the seeds. The words around a seed form a pattern.
A pattern is trusted as far as its other instances are identifiers, an instance as far as all its
mentions in the corpus lie in trusted patterns; a few rounds over this graph score both. Common
words are mentioned everywhere, so they earn no trust however large the corpus is. Trusted patterns
then mark trusted instances that fit none of the formats.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.common import stored

KINDS = ["email", "ip", "card", "phone"]
# The formats. Possessive loops and the look-behinds only keep the search linear in the text.
LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a learned pattern may mark: a phone number, number groups with spaces between them, or a word.
ENDS = r"(?![^\x20\x09-\x0D])"
GROUP = r"[0-9().+/-]++"
MENTION = (rf"\+[0-9][\x20().0-9-]*+{ENDS}|(?=[(+]*+[0-9]){GROUP}{ENDS}(?:\x20++{GROUP}{ENDS})*+(?:\x20++{GROUP}[,;:!?\"']++{ENDS})?+"
           r"|[^\x20\x09-\x0D]++")
# Every match of a format has an @ or four digits.
MAY_FIT = "@|[0-9][^0-9]*+[0-9][^0-9]*+[0-9][^0-9]*+[0-9]"
BROADCAST_ROWS = 1_000_000
QUOTES = ".,;:!?\"'()[]{}<>|#$%&*="
FOUND = "array<struct<start:bigint,end:bigint,value:string>>"


def _span(number: int, match: Column) -> Column:
    return F.struct(F.lit(number).alias("kind"), match["start"].alias("start"), match["end"].alias("end"))


def _valid(kind: str, match: Column) -> Column:
    value = match["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches from the left with their places in code points."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)), lambda v, gap: F.struct(v.alias("value"), gap.alias("gap")))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(FOUND).alias("found"))
    return F.aggregate(pairs, begin, add, lambda state: state["found"])


def format_spans(text: Column) -> Column:
    """Valid matches of all formats as ``array<struct<kind, start, end>>``, by kind and then start."""
    gates = {"email": text.contains("@"), "phone": text.contains("+")}
    parts = []
    for number, kind in enumerate(KINDS):
        valid = F.filter(matches(text, FORMATS[kind]), partial(_valid, kind))
        spans = F.transform(valid, partial(_span, number))
        parts.append(F.when(gates.get(kind, text.rlike("[0-9]")), spans).otherwise(
            F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")))
    return F.concat(*parts)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it has few rows, so that what it is joined to isn't shuffled."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def trusted_patterns(mentions: DataFrame, totals: DataFrame, rounds: int, confidence: float, support: int) -> tuple[DataFrame, DataFrame]:
    """Patterns ``before, after, learned`` whose instances are identifiers, and instances ``value`` that are some.

    ``mentions`` has ``before, after, value, kind``, and ``totals`` has ``value, total``, all mentions
    of a value in any context. ``kind`` is null for mentions that fit no format. A pattern's trust is
    the scored share of its mentions, one more counted against it; an instance's score is the mean
    trust of all its mentions. A pattern needs ``support`` different scored instances.
    """
    edges = stored(mentions.groupBy("before", "after", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind")).join(totals, "value"), "pii-edges")
    fits = F.max(F.col("kind").isNotNull().cast("double"))
    # at first only what fits a format has a score, few values besides all others
    fitting = stored(edges.where("kind is not null").select("value", F.lit(1.0).alias("score")).distinct(), "pii-scores")
    scored = edges.join(small(fitting), "value", "left").na.fill(0.0, ["score"])
    for number in range(rounds):
        if number:
            scored = edges.join(scores, "value")
        patterns = stored(scored.groupBy("before", "after").agg(
            (F.sum(F.col("n") * F.col("score")) / (F.sum("n") + 1)).alias("trust"),
            F.count_if(F.col("score") >= 0.5).alias("instances"), F.max("kind").alias("kind"),
        ).where((F.col("instances") >= support) & F.col("kind").isNotNull()), "pii-patterns")
        scores = stored(edges.join(patterns.select("before", "after", "trust"), ["before", "after"]).groupBy("value").agg(
            F.greatest(fits, F.sum(F.col("n") * F.col("trust")) / F.max("total")).alias("score")), "pii-scores")
    return (patterns.where(F.col("trust") >= confidence).select("before", "after", F.col("kind").alias("learned")),
            scores.where(F.col("score") >= confidence).select("value"))


def kind_of(value: Column) -> Column:
    """Number of the format that a mention holds; null if none."""
    return F.when(value.rlike("[@0-9]"), F.get(format_spans(value), F.lit(0))["kind"])


def mentions_of(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, place, value, before, after`` for each word or number of ``docs``.

    ``place`` counts them from 0; ``before`` and ``after`` are hashes of the neighbours.
    """
    rows = docs.select("doc_id", "text_key", F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)).alias("values"))
    rows = rows.select("*", F.transform("values", lambda v: F.xxhash64(F.lower(v))).alias("keys"))

    def key(at: Column) -> Column:
        return F.when((at >= 0) & (at < F.size("keys")), F.get("keys", at)).otherwise(F.lit(0))

    found = F.transform("values", lambda v, i: F.struct(
        i.alias("place"), v.alias("value"), key(i - 1).alias("before"), key(i + 1).alias("after")))
    return rows.select("doc_id", "text_key", F.explode(found).alias("m")).select("doc_id", "text_key", "m.*")


def personal_data(docs: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 3) -> DataFrame:
    """``doc_id, base, spans`` per row of ``docs``, both ``array<struct<kind, start, end>>``.

    ``base`` has the matches of the formats in the whole text, ``spans`` these and what the
    learned patterns add: any word or number, with or without digits. Places count code points;
    ends are exclusive. Null text counts as empty; rows that repeat id and text get equal
    results. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    texts = stored(rows.select("doc_id", "text_key", format_spans(F.col("text")).alias("base")), "pii-texts")

    # only a context that some format's match has can be trusted
    sides = ["before", "after"]
    seeds = mentions_of(rows.where(F.col("text").rlike("[@0-9]"))).where(F.col("value").rlike(MAY_FIT))
    contexts = stored(seeds.where(kind_of(F.col("value")).isNotNull()).select(*sides).distinct(), "pii-contexts")
    known = F.broadcast(contexts) if contexts.count() <= BROADCAST_ROWS else contexts
    mentions = stored(mentions_of(rows).join(known, sides, "left_semi").select(
        "doc_id", "text_key", "place", *sides, F.btrim("value", F.lit(QUOTES)).alias("value"),
        kind_of(F.col("value")).alias("kind")).where("value != ''"), "pii-mentions")
    every = F.explode(F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)))
    unknown = stored(mentions.where("kind is null").select("value").distinct(), "pii-candidates")
    unknown = F.broadcast(unknown) if unknown.count() <= BROADCAST_ROWS else unknown
    totals = rows.select(every.alias("value")).select(F.btrim("value", F.lit(QUOTES)).alias("value")).groupBy("value").agg(
        F.count(F.lit(1)).alias("total")).join(unknown, "value", "left_semi")
    known_totals = mentions.where("kind is not null").select("value", F.lit(1).cast("bigint").alias("total")).distinct()
    totals = totals.unionByName(known_totals).groupBy("value").agg(F.max("total").alias("total"))
    patterns, values = trusted_patterns(mentions, small(stored(totals, "pii-totals")), rounds, confidence, support)
    hits = mentions.where("kind is null").join(patterns, sides).join(values, "value", "left_semi").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("place", "learned")).alias("hits")).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    # few texts have such marks, so the marks go to the texts and no text is shuffled
    hits = small(stored(hits, "pii-hits"))

    marked = rows.join(hits, rows["doc_id"].eqNullSafe(hits["_id"]) & (rows["text_key"] == hits["_key"])).select(
        "_id", "_key", "hits", F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)).alias("values"),
        F.split("text", MENTION, -1).alias("gaps"))

    def add(state: Column, hit: Column) -> Column:
        """The next mark of a text; ``at`` is the place in code points before the word ``word``."""
        words, place = hit["place"] - state["word"], hit["place"]
        at = (state["at"] + F.length(F.array_join(F.slice("values", state["word"] + 1, words), ""))
              + F.length(F.array_join(F.slice("gaps", state["word"] + 1, words), "")))
        value, gap = F.get("values", place), F.length(F.get("gaps", place))
        start = at + gap + F.length(value) - F.length(F.ltrim(value, F.lit(QUOTES)))
        span = F.struct(hit["learned"].alias("kind"), start.cast("bigint").alias("start"),
                        (start + F.length(F.btrim(value, F.lit(QUOTES)))).cast("bigint").alias("end"))
        return F.struct(at.cast("bigint").alias("at"), place.alias("word"), F.concat(state["found"], F.array(span)).alias("found"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).alias("word"),
                     F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>").alias("found"))
    added = marked.select("_id", "_key", F.aggregate(F.array_sort("hits"), begin, add, lambda state: state["found"]).alias(
        "added")).dropDuplicates(["_id", "_key"])
    joined = texts.join(added, texts["doc_id"].eqNullSafe(added["_id"]) & (texts["text_key"] == added["_key"]), "left")
    return joined.select("doc_id", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", "added"))).alias("spans"))
