"""German word stems by the original Snowball rules, as column expressions.

Two regions of a word decide which endings may go: ``r1`` starts after the
first consonant that follows a vowel (but after three letters at least), and
``r2`` after the next such consonant within the rest. Each step below takes off
the longest ending that it knows, if that lies in its region.

Steps work on arrays of words, so that each sees the finished result of the
one before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOWELS = "aeiouyäöü"
#: Letters that may stand before an ending -s, and before an ending -st.
BEFORE_S = "bdfghklmnrt"
BEFORE_ST = "bdfghklmnt"

_V, _C = f"[{VOWELS}]", f"[^{VOWELS}]"
_TO_CONSONANT = f"{_C}*{_V}+{_C}"


def _without(word: Column, ending: str) -> Column:
    """``word`` without its end as matched by the pattern ``ending``."""
    return F.regexp_replace(word, f"(?:{ending})\\z", "")


def _ends(word: Column, ending: str) -> Column:
    return word.rlike(f"(?:{ending})\\z")


def _lies_in(word: Column, start: Column, length: int) -> Column:
    """Whether the last ``length`` letters lie in the region from ``start``."""
    return F.length(word) - length >= start


def _prepared(word: Column) -> Column:
    """The word with its regions. A capital U or Y counts as a consonant, as between vowels."""
    word = F.replace(F.lower(word), F.lit("ß"), F.lit("ss"))
    word = F.regexp_replace(word, f"({_V})([uy])({_V})", "$1#$2$3")
    return F.replace(F.replace(word, F.lit("#u"), F.lit("U")), F.lit("#y"), F.lit("Y"))


def _with_regions(word: Column) -> Column:
    def until(pattern: str) -> Column:
        found = F.length(F.regexp_extract(word, f"\\A{pattern}", 0))
        return F.when((found > 0) & (F.length(word) >= 3), found).otherwise(F.length(word))

    return F.struct(word.alias("word"), F.greatest(until(_TO_CONSONANT), F.lit(3)).alias("r1"),
                    until(_TO_CONSONANT * 2).alias("r2"))


def _step(change):
    """``change`` of a word and its regions, with the regions kept."""
    return lambda w: F.struct(change(w["word"], w["r1"], w["r2"]).alias("word"), w["r1"].alias("r1"), w["r2"].alias("r2"))


def _inflection(word: Column, r1: Column, r2: Column) -> Column:
    """Takes off -em, -ern, -er, -en, -es, -e and -s, and the second s of -niss before an e."""
    after_e = F.when(_ends(word, "nisse[ns]?"), _without(word, "se[ns]?"))
    return (F.when(_ends(word, "ern"), F.when(_lies_in(word, r1, 3), _without(word, "ern")).otherwise(word))
            .when(_ends(word, "em|er"), F.when(_lies_in(word, r1, 2), _without(word, "em|er")).otherwise(word))
            .when(_ends(word, "e[ns]"), F.when(_lies_in(word, r1, 2), F.coalesce(after_e, _without(word, "e[ns]"))).otherwise(word))
            .when(_ends(word, "e"), F.when(_lies_in(word, r1, 1), F.coalesce(after_e, _without(word, "e"))).otherwise(word))
            .when(_ends(word, f"[{BEFORE_S}]s") & _lies_in(word, r1, 1), _without(word, "s")).otherwise(word))


def _comparison(word: Column, r1: Column, r2: Column) -> Column:
    """Takes off -est, -en, -er, and -st after at least four letters."""
    return (F.when(_ends(word, "est"), F.when(_lies_in(word, r1, 3), _without(word, "est")).otherwise(word))
            .when(_ends(word, "e[nr]"), F.when(_lies_in(word, r1, 2), _without(word, "e[nr]")).otherwise(word))
            .when(_ends(word, f"...[{BEFORE_ST}]st") & _lies_in(word, r1, 2), _without(word, "st")).otherwise(word))


def _derivation(word: Column, r1: Column, r2: Column) -> Column:
    """Takes off -end, -ung, -ig, -ik, -isch, -lich, -heit and -keit, and some endings that then come to light."""
    def then(ending: str, more: str, length: int, start: Column) -> Column:
        """Without ``ending``, and without ``more`` before it where that lies in the region from ``start``."""
        rest = _without(word, ending)
        return F.when(_ends(rest, more) & _lies_in(rest, start, length), _without(rest, more)).otherwise(rest)

    keit = _without(word, "keit")
    return (F.when(_ends(word, "isch"), F.when(_lies_in(word, r2, 4) & ~_ends(word, "eisch"), _without(word, "isch")).otherwise(word))
            .when(_ends(word, "lich|heit"), F.when(_lies_in(word, r2, 4), then("lich|heit", "e[rn]", 2, r1)).otherwise(word))
            .when(_ends(word, "keit"), F.when(_lies_in(word, r2, 4), F.when(
                _ends(keit, "lich"), F.when(_lies_in(keit, r2, 4), _without(keit, "lich")).otherwise(keit)).when(
                _ends(keit, "ig") & _lies_in(keit, r2, 2), _without(keit, "ig")).otherwise(keit)).otherwise(word))
            .when(_ends(word, "end|ung"), F.when(_lies_in(word, r2, 3), F.when(
                _ends(word, "eig(?:end|ung)"), _without(word, "end|ung")).otherwise(then("end|ung", "ig", 2, r2))).otherwise(word))
            .when(_ends(word, "i[gk]") & _lies_in(word, r2, 2) & ~_ends(word, "ei[gk]"), _without(word, "i[gk]")).otherwise(word))


def german_stems(words: Column | str) -> Column:
    """The stem of each word of an array, in lower case.

    ß counts as ss, and umlauts lose their dots: 'Häuser' gives 'haus' and
    'Größe' gives 'gross'. A null word stays null.
    """
    found = F.transform(F.transform(words, _prepared), _with_regions)
    for change in (_inflection, _comparison, _derivation):
        found = F.transform(found, _step(change))
    return F.transform(found, lambda w: F.translate(w["word"], "UYäöü", "uyaou"))
