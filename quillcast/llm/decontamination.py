"""Finds documents that repeat benchmark items, with word substitutions allowed.

A spaced seed is a mask over consecutive words: the words under a 1 are hashed,
the others ignored. Two passages that differ in a few words still share a hash
wherever the differing words fall under zeros, and every shared hash gives an
alignment that is then compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import packed, read, stored, unpacked

#: Every way to take three of five words: no passage with half its words in place can avoid all of them for long.
MASKS = ("111", "1101", "1011", "11001", "10101", "10011")
MIN_SHARE = 0.5  # of an item's words found in place
LONG_ITEM = 13  # words from which half of them in place always put three among five consecutive ones
BROADCAST_SEEDS = 1_000_000  # item hashes (about 30 MB) that every executor gets at once


def words(text: Column) -> Column:
    """Lower-case words of letters and digits, with an empty one where other characters begin or end the text."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def word_hashes(array: Column) -> Column:
    return F.transform(array, lambda w: F.xxhash64(w)).alias("hashes")


def seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``rows`` once for each mask and each word of ``hashes`` at which it starts, with that ``place`` and the ``seed``.

    Masks may reach over the end of a text: what is missing there is left out of the hash.
    """
    of_masks = [F.xxhash64(F.lit(number), *[F.get("hashes", F.col("place") + k) for k, bit in enumerate(mask) if bit == "1"])
                for number, mask in enumerate(masks)]
    # The outer form keeps Spark from adding a filter that would hash every text a second time.
    places = rows.select("*", F.posexplode_outer("hashes").alias("place", "word")).drop("word")
    return places.select("*", F.explode(F.array(*of_masks)).alias("seed"))


def short_item_seeds(items: DataFrame, number: int, min_share: float) -> DataFrame:
    """Single words of short items as seeds of mask ``number``: so many that one of them is in place wherever enough words are.

    The longest words are taken, as they are the rarest in other texts.
    """
    n = F.size("item_words")
    by_length = F.sort_array(F.transform("item_words", lambda w, i: F.struct((-F.length(w)).alias("length"), i.alias("place"))))
    return (items.where(n < LONG_ITEM)
            .select("item_key", "hashes", F.explode(F.slice(by_length, F.lit(1), (n - F.ceil(n * min_share) + 1).cast("int"))).alias("w"))
            .select(F.xxhash64(F.lit(number), F.get("hashes", F.col("w.place"))).alias("seed"), "item_key",
                    F.col("w.place").alias("item_place")))


def contaminated(docs: DataFrame, items: DataFrame, masks: tuple[str, ...] = MASKS,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """``(doc_id, item_id, doc_place, n_item_words, n_same, share)`` for each item a document repeats.

    ``share`` is the part of the item's words that stand at the same places in the
    best alignment; it is at least ``min_share``. Every alignment with three equal words
    among five consecutive ones is compared. With half of the words equal that holds for all
    items of 13 words or more; shorter ones are compared at every place of their longer words as well.
    Null or empty texts match nothing, nor do rows without an id.
    Documents or items that occur several times under one id are compared by each of their texts.
    """
    item_words = F.array_remove(words(F.col("text")), "")
    texts = (items.where("item_id IS NOT NULL").select("item_id", item_words.alias("item_words")).distinct()
             .select("*", word_hashes(F.col("item_words"))).withColumn("item_key", F.xxhash64("item_id", "hashes")))
    size = F.size("hashes")
    n_words, n_short = texts.agg(F.sum(size), F.count_if(size.between(1, LONG_ITEM - 1))).first()
    n_parts = -(-(n_words or 0) * len(masks) // BROADCAST_SEEDS) or 1
    doc_masks = (*masks, "1") if n_short else masks
    doc_seeds = seeds(docs.where("doc_id IS NOT NULL").select("doc_id", word_hashes(words(F.col("text")))), doc_masks)
    before = F.greatest(-F.col("doc_place"), F.lit(0))  # item words that would stand before the text
    same = F.size(F.filter("item_hashes", lambda w, i: w == F.get("passage", i - F.col("before"))))

    def compared(part: int) -> DataFrame:
        """Alignments with the items of one part, compared where the document is read, so that no text is moved."""
        own = texts.where(F.pmod("item_key", F.lit(n_parts)) == part)
        item_seeds = seeds(own.select("item_key", "hashes"), masks).select("seed", "item_key", F.col("place").alias("item_place"))
        if n_short:
            item_seeds = item_seeds.union(short_item_seeds(own, len(masks), min_share))
        # A seed names its item, whose words are sent once: so what is sent grows with the items' length, not its square.
        # Compiled code joins and cuts the passages out. Exploding a single value keeps the comparison, which is not compiled, after that.
        return (doc_seeds.join(F.broadcast(item_seeds), "seed")
                .join(F.broadcast(own.select("item_key", "item_id", F.col("hashes").alias("item_hashes"))), "item_key")
                .withColumn("doc_place", F.col("place") - F.col("item_place"))
                .select("doc_id", "item_id", "doc_place", "item_hashes", before.alias("before"),
                        F.slice("hashes", F.greatest("doc_place", F.lit(0)) + 1, F.size("item_hashes") - before).alias("passage"))
                .select("doc_id", "item_id", "doc_place", F.size("item_hashes").alias("n_item_words"),
                        F.explode(F.array(same)).alias("n_same"))
                .withColumn("share", F.col("n_same") / F.col("n_item_words"))
                .where(F.col("share") >= min_share))

    best = F.max_by(F.struct("doc_place", "n_item_words", "n_same", "share"),
                    F.struct("n_same", -F.col("doc_place"))).alias("best")
    return (reduce(DataFrame.union, map(compared, range(n_parts)))
            .groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat an item. Each row is judged by its own text, whatever its id."""
    def own_id(doc_id: str, text: str) -> Column:
        return F.xxhash64(doc_id, text)

    bad = contaminated(docs.select(own_id("doc_id", "text").alias("doc_id"), "text"), items)
    bad = stored(bad.select(F.col("doc_id").alias("bad_id")).distinct(), "contaminated")
    return unpacked(packed(docs).join(bad, own_id("row.doc_id", "row.text") == F.col("bad_id"), "left_anti"))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and the benchmark item it repeats."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
