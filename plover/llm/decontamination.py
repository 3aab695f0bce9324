"""Documents that contain test items of a benchmark.

A short item inside a long document has a tiny Jaccard similarity with it, so
the search is for containment. Items are partitioned by size; every item is
represented by the word shingles that are smallest under a number of hash
functions set by its size class. The part of this sketch that occurs in a
document estimates how much of the item the document contains. Pairs with
enough of the sketch are verified on all shingles of the item. Everything runs
as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.joins import if_small, text_key

#: Size classes by number of distinct shingles: largest size, hash functions, and how many must be found.
#: With four fifths of an item present, the chance to miss it is below one in 100,000 in every class.
SIZE_CLASSES = ((16, 8, 1), (64, 12, 2), (None, 16, 4))

def word_shingles(text: Column, words: int = 5) -> Column:
    """Hashes of all runs of ``words`` neighbouring words, lower-cased, words being runs of letters and digits.

    Shorter and null texts give an empty array.
    """
    split = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The outer lambda names the array of words, so that it is computed once for each text.
    hashed = F.transform(
        F.array(split),
        lambda ws: F.slice(
            F.transform(ws, lambda w, i: F.xxhash64(w, *[F.get(ws, i + j) for j in range(1, words)])),
            1,
            F.greatest(F.size(ws) - (words - 1), F.lit(0)),
        ),
    )
    return F.coalesce(hashed[0], F.array().cast("array<bigint>"))


def contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and items of which the document holds at least ``threshold`` of the distinct shingles.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` of the item, ``n_found`` and
    ``containment``, one row per pair. Rows that share an id count as one
    document or item; a null id is an id like any other. Items of fewer than
    ``words`` words are one shingle of their own length and must occur as a
    whole. Texts without words are never reported. Other columns of the inputs are ignored.
    """
    item_shingles = (
        items.select(F.col(item_col).alias("item_id"), F.explode(word_shingles(F.col(item_text_col), words)).alias("shingle"))
        .distinct().checkpoint()
    )
    size_class = F.lit(len(SIZE_CLASSES) - 1)
    for k, (largest, _, _) in reversed(list(enumerate(SIZE_CLASSES[:-1]))):
        size_class = F.when(F.col("n_shingles") <= largest, k).otherwise(size_class)
    pick = lambda field: F.element_at(F.array(*[F.lit(c[field]) for c in SIZE_CLASSES]), F.col("size_class") + 1)
    sizes = (
        item_shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
        .withColumn("size_class", size_class).withColumn("hashes", pick(1)).withColumn("needed", pick(2))
    )
    sketch = (
        item_shingles.join(sizes, item_shingles.item_id.eqNullSafe(sizes.item_id)).drop(sizes.item_id)
        .withColumn("hash", F.explode(F.sequence(F.lit(1), "hashes")))
        .groupBy("item_id", "needed", "hash").agg(F.min_by("shingle", F.xxhash64("shingle", "hash")).alias("shingle"))
        .groupBy("item_id", "needed", "shingle").agg(F.count("*").alias("weight")).checkpoint()
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spread = lambda rows: rows.select("doc_id", F.explode(word_shingles(F.col("text"), words)).alias("shingle"))
    candidates = (
        spread(texts).join(if_small(sketch), "shingle")
        .groupBy("doc_id", "item_id", "needed", "shingle").agg(F.first("weight").alias("weight"))
        .groupBy("doc_id", "item_id", "needed").agg(F.sum("weight").alias("found")).where("found >= needed")
        .select("doc_id", "item_id").checkpoint()
    )
    suspects = candidates.select(F.col("doc_id").alias("suspect")).distinct()
    again = spread(texts.join(if_small(suspects), F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi"))
    found = (
        again.join(if_small(item_shingles), "shingle").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("n_found"))
    )
    pairs, totals = candidates.alias("c"), sizes.select("item_id", "n_shingles").alias("s")
    same = lambda a, b, *cols: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in cols]
    long = (
        found.alias("f").join(pairs, same("f", "c", "doc_id", "item_id"), "left_semi")
        .join(totals, same("f", "s", "item_id"))
        .select("f.doc_id", "f.item_id", "s.n_shingles", "f.n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"))
        .where(F.col("containment") >= threshold)
    )
    # Each length below ``words`` that occurs among the items is searched by itself.
    n_words = F.size(word_shingles(F.col(item_text_col), 1))
    lengths = [r["n"] for r in items.select(n_words.alias("n")).where(F.col("n").between(1, words - 1)).distinct().collect()]
    parts = [long]
    for n in sorted(lengths):
        short = items.where(n_words == n).select(F.col(item_col).alias("item_id"), word_shingles(F.col(item_text_col), n)[0].alias("shingle")).distinct()
        runs = texts.select("doc_id", F.explode(F.array_distinct(word_shingles(F.col("text"), n))).alias("shingle"))
        one = F.lit(1).cast("bigint")
        parts.append(runs.join(if_small(short), "shingle").select("doc_id", "item_id", one.alias("n_shingles"), one.alias("n_found"), F.lit(1.0).alias("containment")))
    return long if not lengths else reduce(DataFrame.unionByName, parts).dropDuplicates(["doc_id", "item_id"])


def without_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain none of the items, all columns kept.

    Every text is judged by itself, also where ids are null or repeated.
    """
    texts = docs.select(text_key(F.col("text")).alias("doc_id"), "text")
    bad = contained_items(texts, items, threshold).select(F.col("doc_id").alias("_bad")).distinct().checkpoint()
    return docs.join(if_small(bad), text_key(docs["text"]) == bad["_bad"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item of which it holds at least four fifths."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
