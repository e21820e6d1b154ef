"""The most similar competitor product of each own product, by the words of their names.

Similarity is the share of words two names have in common. The search is exact
and goes through an index of words, rarest first, instead of pairing categories:
the products that share an own product's rarest word give a first best match, and
a better one must share at least as many words, so it holds one of a few rare
words. Products whose names have the same words are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
OWN, COMPETITOR = "own", "competitor"


def words(text: Column) -> Column:
    """Distinct runs of letters and digits, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def named(products: DataFrame) -> DataFrame:
    """Active products with the sorted words of their names that aren't in their brand."""
    kept = F.array_sort(F.array_except(words(F.col("product")), words(F.col("brand"))))
    return products.where(F.col("active")).select("product_id", "category", "type", kept.alias("words"))


def _holders(searched: DataFrame, index: DataFrame) -> DataFrame:
    """Each searched name with the names that hold its ``word``.

    A few names can have very many holders, so the names are dealt over all of the
    session's shuffle partitions, however small they are by themselves.
    """
    tasks = int(searched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return searched.repartition(tasks, "category", "word").join(index, ["category", "word"])


def _best(pairs: DataFrame) -> DataFrame:
    """Per own name: its best match, shared words, and words in both together."""
    shared = F.size(F.array_intersect("words", "other_words"))
    scored = pairs.withColumn("shared", shared).withColumn(
        "total", F.size("words") + F.size("other_words") - F.col("shared")
    )
    order = F.struct((-F.col("shared") / F.col("total")).alias("distance"), "other_id", "shared", "total")
    return scored.groupBy("category", "words", "ordered").agg(F.min(order).alias("best"))


def best_matches(products: DataFrame) -> DataFrame:
    """product_id, competitor_id and similarity of own products that share a word with a competitor's.

    Both are compared within their category only. Equal similarities go to the
    smallest competitor id.
    """
    names = named(products)
    own = names.where(F.col("type") == OWN)
    others = names.where(F.col("type") == COMPETITOR).groupBy("category", F.col("words").alias("other_words")).agg(
        F.min("product_id").alias("other_id")
    )
    index = others.withColumn("word", F.explode("other_words"))
    frequency = index.groupBy("category", "word").agg(F.count(F.lit(1)).alias("holders"))
    rarest = F.array_sort(F.collect_list(F.struct("holders", "word")))["word"]
    searched = (
        own.select("category", "words").distinct().withColumn("word", F.explode("words"))
        .join(frequency, ["category", "word"])
        .groupBy("category", "words").agg(rarest.alias("ordered"))
    )
    first = _best(_holders(searched.withColumn("word", F.element_at("ordered", 1)), index))
    size, shared, total = F.size("words"), F.col("best.shared"), F.col("best.total")
    # As good a match shares this many words, so it can't lack all of the rarer ones.
    needed = F.ceil(shared * size / total - F.lit(1e-9)).cast("int")
    rare = F.slice("ordered", F.lit(2), F.greatest(F.size("ordered") - needed, F.lit(0)))
    other_size = F.size("other_words")
    more = _holders(first.withColumn("word", F.explode(rare)), index).where(
        (other_size * total >= shared * size) & (size * total >= shared * other_size)
    )
    found = first.unionByName(_best(more)).groupBy("category", "words").agg(F.min("best").alias("best"))
    return own.join(found, ["category", "words"]).select(
        "product_id", F.col("best.other_id").alias("competitor_id"), (-F.col("best.distance")).alias("similarity")
    )


def with_prices(matches: DataFrame, latest: DataFrame) -> DataFrame:
    """Both products' current prices beside each match; NULL if never priced."""
    current = latest.select("product_id", "price")
    other = current.select(F.col("product_id").alias("competitor_id"), F.col("price").alias("competitor_price"))
    return matches.join(current, "product_id", "left").join(other, "competitor_id", "left").select(
        "product_id", "competitor_id", "similarity", "price", "competitor_price"
    )
