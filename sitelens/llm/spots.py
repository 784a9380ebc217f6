"""Document fingerprints from the words that follow common words.

Running text is full of common words; menus, tables and lists are not. Each
common word that stands in a text (an anchor), with the next content words
after it, makes one signature. The set of a text's signatures is its
fingerprint: it follows what was written, not what surrounds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = (
    "the a an and of to in is was for with that it on by are from this have be "
    "der die das und zu den von mit des auf ist im dem nicht ein eine sich auch "
    "le la les de des un une et est que qui dans pour par sur au avec pas "
    "el los las y en que del se con una no para al es su lo como"
).split()

#: Content words in a signature, and how many words after the anchor they may lie.
CHAIN = 2
REACH = 8


def signatures(text: Column, anchors: list[str] | None = None) -> Column:
    """The sorted set of a text's signatures, as hashes in an ``array<int>``.

    Words are runs of letters and digits in lower case. A text with words but
    no signature, being too short or without anchors, has one made of all its
    words, so that it is like its copies only. A null text, or one without
    words, has none.
    """
    common = anchors or sorted(set(ANCHORS))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def chain(word: Column, at: Column, all_words: Column) -> Column:
        following = F.slice(F.filter(F.slice(all_words, at + 2, REACH), lambda w: ~w.isin(common)), 1, CHAIN)
        return F.when(word.isin(common) & (F.size(following) == CHAIN), F.hash(word, following))

    def of_words(w: Column) -> Column:
        found = F.array_sort(F.array_distinct(F.array_compact(F.transform(w, lambda x, i: chain(x, i, w)))))
        return F.when(F.size(found) > 0, found).when(F.size(w) > 0, F.array(F.hash(w))).otherwise(found)

    # The words are worked out once and then used under a name.
    return F.element_at(F.transform(F.array(F.coalesce(words, F.array().cast("array<string>"))), of_words), 1)


def fingerprint(signature_set: Column) -> Column:
    """A signature set as one string of hexadecimal digits, eight for each signature."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, percent: int = 0) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1.

    Sets whose sizes alone keep them below ``percent`` are not compared and
    give 0. Two empty sets give 1.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small * 100 < large * percent, 0.0)
            .otherwise(shared / (F.size(a) + F.size(b) - shared)))


def length_partition(size: Column, threshold: float) -> Column:
    """The partition of a set size; sets similar at ``threshold`` lie in the same or in neighbouring ones."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / F.log(F.lit(1 / threshold)) + 1e-9).cast("int")


def similar_to(queries: DataFrame, documents: DataFrame, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """Documents whose fingerprints are at least ``threshold`` like those of ``queries``.

    Takes the columns ``key`` and ``signatures`` of both tables; rows without signatures match nothing. Documents with
    equal fingerprints form a class, named by its smallest ``key``; the result
    has a row ``query``, ``match``, ``likeness`` for each pair of similar
    classes, so a text with many copies doesn't multiply it. Two sets that are
    this similar share one of their first signatures in the order of hashes,
    and their sizes lie in neighbouring partitions, so only such pairs are
    compared. ``threshold`` counts in whole percents.
    """
    percent = round(threshold * 100)

    def classes(df: DataFrame) -> DataFrame:
        return (df.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min(key).alias("first"))
                .withColumn("part", length_partition(F.size("signatures"), threshold)))

    def prefixes(df: DataFrame, parts: Column) -> DataFrame:
        head = F.size("signatures") - F.floor((F.size("signatures") * percent + 99) / 100) + 1
        return (df.select("first", "signatures", F.explode(parts).alias("part"), head.cast("int").alias("head"))
                .select("first", "signatures", "part", F.explode(F.slice("signatures", F.lit(1), F.col("head"))).alias("signature")))

    q = prefixes(classes(queries), F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("q")
    d = prefixes(classes(documents), F.array("part")).alias("d")
    return (q.join(d, (F.col("q.signature") == F.col("d.signature")) & (F.col("q.part") == F.col("d.part")))
            .withColumn("likeness", likeness(F.col("q.signatures"), F.col("d.signatures"), percent))
            .where(F.round(F.col("likeness") * 100, 9) >= percent)
            .select(F.col("q.first").alias("query"), F.col("d.first").alias("match"), "likeness").distinct())
