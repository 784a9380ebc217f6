"""Sentences of page texts, with abbreviations learned from the texts themselves.

A dot ends a sentence unless its word is an abbreviation. How often a word is
followed by a dot tells them apart: 'approx' nearly always is, 'house' only
where a sentence happens to end. The evidence is a likelihood ratio after Kiss
and Strunk (2006), lowered for long words and raised for words with dots inside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least evidence for an abbreviation.
THRESHOLD = 0.3

_PIECE = r"(?U)[^\s ]+"
_EDGE = r"[^\p{L}\p{Nd}.!?]+"


def words_of(pieces: Column) -> Column:
    """The word of each piece of text between white space: all but letters, digits and . ! ? taken from both ends."""
    return F.transform(pieces, lambda p: F.regexp_replace(p, rf"\A{_EDGE}|{_EDGE}\z", ""))


def word_type(word: Column) -> Column:
    """The word in lower case up to its last letter or digit."""
    return F.lower(F.regexp_replace(word, r"[^\p{L}\p{Nd}]+\z", ""))


def abbreviations(words: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``type``: the word types that are abbreviations, from one row for each non-empty ``word``."""
    dotted = F.col("word").endswith(".")
    counts = words.groupBy(word_type(F.col("word")).alias("type")).agg(
        F.count_if(dotted).alias("a"), F.count_if(~dotted).alias("b"))
    total = counts.agg(F.sum("a").alias("a"), F.sum(F.col("a") + F.col("b")).alias("n")).first()
    share = (total.a or 0) / (total.n or 1)
    if not 0 < share < 1:  # without dots nothing is an abbreviation; with dots everywhere, nothing shows one
        return counts.select("type").where("false")
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    dots = F.length("type") - F.length(F.replace("type", F.lit("."), F.lit("")))
    letters = (F.length("type") - dots).cast("double")
    ratio = a * F.log(0.99 / F.lit(share)) + b * F.log(0.01 / (1 - F.lit(share)))
    evidence = 2 * ratio * (dots + 1) / (F.exp(letters) * F.pow(letters, b))
    return counts.where(F.col("type").rlike(r"\p{L}") & (evidence >= threshold)).select("type")


def page_sentences(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``url``, ``position`` (from 1) and ``sentence`` for each sentence with a word in it.

    ``pages`` has one row for each ``url``, with its ``text``. A sentence ends
    after a word with . ! or ? at its end, except an abbreviation with a single
    dot, and at the end of the page. Its text is unchanged but for white space
    at both ends. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), 0)
    words = pages.select(F.explode(words_of(pieces)).alias("word")).where("word <> ''")
    known = abbreviations(words, threshold)

    # Only words with one dot at their end can be abbreviations here; they are looked up by type.
    ends = F.transform(F.arrays_zip(pieces.alias("piece"), words_of(pieces).alias("word")), lambda p, i: F.struct(
        i.alias("at"), p["word"].alias("word")))
    candidates = pages.select("url", F.explode(F.filter(ends, lambda p: p["word"].rlike(r"[.!?]\z"))).alias("end")).select(
        "url", "end.at", "end.word", F.when(F.col("end.word").rlike(r"(?<![.!?])\.\z"), word_type(F.col("end.word"))).alias("type"))
    stops = candidates.join(known, "type", "left_anti").groupBy("url").agg(F.array_sort(F.collect_list("at")).alias("stops"))

    # Each piece is cut out together with the white space before it, so that sentences keep theirs inside.
    spaced = F.regexp_extract_all(text, F.lit(r"(?U)[\s ]*" + _PIECE[4:]), 0)

    def bounds(all_pieces: Column) -> Column:
        ends = F.transform(F.coalesce("stops", F.array().cast("array<int>")), lambda at: at + 1)
        return F.array_distinct(F.concat(F.array(F.lit(0)), ends, F.array(F.size(all_pieces))))

    def cut(all_pieces: Column, at: Column) -> Column:
        return F.transform(F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))), lambda end, i: F.slice(
            all_pieces, F.get(at, i) + 1, end - F.get(at, i)))

    # Pieces and bounds are worked out once for a page and then used under a name.
    parts = F.transform(F.array(spaced), lambda p: F.transform(F.array(bounds(p)), lambda at: cut(p, at))[0])[0]
    told = F.filter(parts, lambda s: F.exists(words_of(s), lambda w: w != ""))
    trimmed = F.transform(told, lambda s: F.regexp_replace(F.array_join(s, ""), r"(?U)\A[\s ]+", ""))
    return pages.join(stops, "url", "left").select("url", F.posexplode(trimmed).alias("position", "sentence")).select(
        "url", (F.col("position") + 1).alias("position"), "sentence")
