"""Compare how the sources of a language use words, and name the words that set a source apart.

``CountVectorizer`` builds the vocabulary of each language and exact sparse count vectors of the
documents. Vectors are summed per source, and pairs of sources are compared on these sparse sums:
a word that neither of the two has adds the same amount each time, and a word that only one has
adds an amount that depends on its count alone, so only shared words are looked at pair by pair.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spendcast.llm.common import bound_batches, stored

# A to Z become lower case; ASCII characters that are no letters separate words.
TO_WORDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
ALL_WORDS = 2 ** 31 - 1
# Frequent words whose vocabulary is built at once; a vocabulary passes through the driver.
SLICE_WORDS = 1_000_000
# Shares are whole billionths, and every word counts as seen this often besides.
SCALE, SMOOTHING = 1_000_000_000, 5
LARGEST = 2 ** 63 - 1


def _share(count: Column, total: Column, words: Column) -> Column:
    """Smoothed share of a word in billionths, from 1; exact for any count."""
    above, below = count + SMOOTHING, F.greatest(total + SMOOTHING * words, F.lit(1))
    # whole numbers of 64 bits are much faster than decimals, which only huge counts need
    exact = F.call_function("div", above.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), below.cast("decimal(20,0)"))
    return 1 + F.when(above <= LARGEST // SCALE, F.call_function("div", above * F.lit(SCALE).cast("bigint"), below)).otherwise(exact)


@F.pandas_udf(T.StringType())
def _spaced_words(texts: pd.Series) -> pd.Series:
    """The words of each text after one space each."""
    return pd.Series([(b" " + b" ".join(t.encode("utf-8", "surrogatepass").translate(TO_WORDS).split())).decode("utf-8", "replace")
                      for t in texts], dtype=object)


def word_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, source, term, count`` of the words that at least ``least_docs`` documents of the language hold.

    One vocabulary serves all languages: a word that is frequent enough in one of them is so in
    all documents, and the vectors tell how many documents of each language hold it. Words are dealt
    into slices by a hash, as many as keep each slice's vocabulary small.
    """
    # every text's first word is the empty one, so no vocabulary is empty
    bound_batches(docs.sparkSession)
    words = stored(docs.select("lang", "source", F.split(_spaced_words("text"), " ").alias("words")), "divergence-words")
    sampled = F.filter("words", lambda w: F.pmod(F.xxhash64(w), F.lit(1024)) == 0)
    held = words.select(F.explode(F.array_distinct(sampled)).alias("w")).groupBy("w").count()
    slices = 1 + 1024 * held.where(F.col("count") >= least_docs).count() // SLICE_WORDS
    counted = []
    for number in range(slices if words.count() >= least_docs else 0):
        mine = words
        if slices > 1:
            mine = words.withColumn("words", F.filter("words", lambda w: (w == "") | (F.pmod(F.xxhash64(w), F.lit(slices)) == number)))
        model = CountVectorizer(inputCol="words", outputCol="vector", minDF=least_docs, vocabSize=ALL_WORDS).fit(mine)
        vectors = model.transform(mine).select("lang", "source", F.unwrap_udt("vector").alias("v"))
        sums = vectors.select("lang", "source", F.explode(F.arrays_zip("v.indices", "v.values")).alias("x")).groupBy(
            "lang", "source", F.col("x.indices").alias("index")).agg(
                F.sum("x.values").cast("long").alias("count"), F.count(F.lit(1)).alias("docs"))
        names = docs.sparkSession.createDataFrame(list(enumerate(model.vocabulary)), "index int, term string")
        counted.append(sums.join(names.where("term != ''"), "index").select("lang", "source", "term", "count", "docs"))
    if not counted:
        return docs.sparkSession.createDataFrame([], "lang string, source string, term string, count long")
    found = stored(reduce(DataFrame.unionByName, counted), "divergence-sums")
    frequent = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    return found.drop("docs").join(frequent.drop("docs"), ["lang", "term"])


def _distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, q_total, value`` for all ordered pairs of sources of a language."""
    one = groups.select("lang", "source", "words", F.col("total").alias("total_a"), F.col("held").alias("held_a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("total_b"), F.col("held").alias("held_b"))
    pairs = one.join(other, "lang").where("source != item")
    none = F.lit(0)
    apart = F.abs(_share(none, F.col("total_a"), F.col("words")) - _share(none, F.col("total_b"), F.col("words")))

    # words of one side, as if the other had none; equal counts are taken together
    alike = counts.groupBy("lang", "source", "count").agg(F.count(F.lit(1)).alias("n"))
    alone = pairs.join(alike, ["lang", "source"]).groupBy("lang", "source", "item").agg(F.sum(F.col("n") * F.abs(
        _share(F.col("count"), F.col("total_a"), F.col("words")) - _share(none, F.col("total_b"), F.col("words")))).alias("alone"))

    # words of both sides: their true difference in place of the two from above
    told = counts.join(groups.select("lang", "source", "words", "total"), ["lang", "source"])
    left = told.select("lang", "term", "source", "words", F.col("count").alias("count_a"), F.col("total").alias("total_a"))
    right = told.select("lang", "term", F.col("source").alias("item"), F.col("count").alias("count_b"), F.col("total").alias("total_b"))
    p, q = (_share(F.col(f"count_{x}"), F.col(f"total_{x}"), F.col("words")) for x in "ab")
    p0, q0 = (_share(none, F.col(f"total_{x}"), F.col("words")) for x in "ab")
    shared = left.join(right, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.count(F.lit(1)).alias("both"), F.sum(F.abs(p - q) - F.abs(p - q0) - F.abs(q - p0)).alias("change"))
    shared = shared.unionByName(shared.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "both", "change"))

    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("alone_b"))
    keys = ["lang", "source", "item"]
    joined = pairs.join(alone, keys, "left").join(back, keys, "left").join(shared, keys, "left").na.fill(0, ["alone", "alone_b", "both", "change"])
    neither = F.col("words") - F.col("held_a") - F.col("held_b") + F.col("both")
    return joined.select(*keys, (F.col("alone") + F.col("alone_b") + F.col("change") + neither * apart).cast("long").alias("value"),
                         _share(none, F.col("total_b"), F.col("words")).alias("q"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``.

    Part ``pair`` ranks all other sources of the language by the summed differences of the words'
    shares, part ``term`` the ``top`` words that the source uses more than its language does. Values
    are whole billionths and exact. Null text, language and source count as empty strings. A
    language whose words are all rare has distances of 0 and no terms. Repeated rows count each
    time; other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(word_counts(docs, least_docs), "divergence-counts")
    by_lang = stored(counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count")), "divergence-terms")
    vocabularies = by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("words"), F.sum("lang_count").alias("lang_total"))
    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("held"))
    groups = stored(docs.select("lang", "source").distinct().join(vocabularies, "lang", "left").join(
        sums, ["lang", "source"], "left").na.fill(0), "divergence-groups")

    pairs = _distances(counts, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    p = _share(F.col("count"), F.col("total"), F.col("words"))
    q = _share(F.col("lang_count"), F.col("lang_total"), F.col("words"))
    terms = counts.join(groups, ["lang", "source"]).join(by_lang, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (p - q).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
