"""Text Column functions: line-break normalisation, word tokens and the
token cleaning chain.

Every function maps a Column to a Column and runs inside the JVM (regular
expressions and higher-order array functions), so a whole cleaning chain is
one projection with no Python in it.

The cleaning steps run in a fixed order, and the order changes the result:
a length filter that counts punctuation, punctuation removal, a letters-only
filter, a script filter on the first character, lower-casing, stop-word
removal, an ASCII filter and a final length filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_breaks(text) -> Column:
    """CR LF, then any remaining LF, and NBSP each become one space.

    A lone CR and runs of spaces stay as they are. Null becomes ''.
    """
    text = F.coalesce(_col(text), F.lit(""))
    return F.regexp_replace(F.regexp_replace(text, "\r\n", " "), "[\n\u00a0]", " ")


# Characters and sequences that separate words: Unicode white space (NBSP
# included), brackets, double and typographic quotes, backticks,
# ; @ # $ % & ? ! *, a double hyphen and runs of two or more dots.
WORD_SEPARATORS = (
    r"(?U)[\s\u00a0()\[\]{}<>\"\u201c\u201d\u201e\u00ab\u00bb\u2018\u2019`;@#$%&?!*]"
    r"|--|\.{2,}"
)
# A comma or colon separates words unless a digit follows it (1,000 and 10:30).
COMMA_COLON_SEPARATOR = r"[,:](?![0-9])"
# Trailing dots and apostrophes, removed from every token.
TRAILING_MARKS = r"[.']+$"
# Clitics removed from the end of a token after the trailing marks.
CLITIC_SUFFIX = r"('s|'m|'d|'ll|'re|'ve|n't)$"


def word_tokens(text) -> Column:
    """Split text into word tokens, keeping case.

    Inner hyphens, slashes, apostrophes and dots stay, so 'E-Mail', '24/7'
    and 'v2.4' are single tokens, while 'Data,' gives 'Data'. Returns
    ``array<string>`` of the non-empty pieces in order; '' gives [].
    """
    spaced = F.regexp_replace(_col(text), WORD_SEPARATORS, " ")
    spaced = F.regexp_replace(spaced, COMMA_COLON_SEPARATOR, " ")
    pieces = F.regexp_extract_all(spaced, F.lit("[^ ]+"), 0)
    trimmed = F.transform(
        pieces,
        lambda t: F.regexp_replace(F.regexp_replace(t, TRAILING_MARKS, ""), CLITIC_SUFFIX, ""),
    )
    return F.filter(trimmed, lambda t: t != "")


# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = r"[!\"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"
# First character in Basic Latin through Latin Extended-B, or Latin Extended
# Additional: the intended "Latin words only" filter.
LATIN_FIRST_CHAR = r"^[\u0000-\u024F\u1E00-\u1EFF]"
# The filter as the original scripts apply it: their escaped class reduces to
# the range '0'..'\' plus 'u' and 'x', so after the letters-only step only
# words starting with A-Z, 'u' or 'x' survive.
LATIN_FIRST_CHAR_COMPAT = r"^[A-Zux]"


def drop_short(tokens, min_len: int = 4) -> Column:
    """Keep tokens of at least ``min_len`` characters, punctuation counted."""
    return F.filter(_col(tokens), lambda t: F.length(t) >= min_len)


def strip_punctuation(tokens) -> Column:
    """Delete the 32 ASCII punctuation characters: 'E-Mail' becomes 'EMail'."""
    return F.transform(_col(tokens), lambda t: F.regexp_replace(t, ASCII_PUNCTUATION, ""))


def keep_alphabetic(tokens) -> Column:
    """Keep non-empty tokens made only of Unicode letters."""
    return F.filter(_col(tokens), lambda t: t.rlike(r"^\p{L}+$"))


def keep_latin(tokens, compat: bool = False) -> Column:
    """Keep tokens whose first character is Latin (see the two patterns)."""
    pattern = LATIN_FIRST_CHAR_COMPAT if compat else LATIN_FIRST_CHAR
    return F.filter(_col(tokens), lambda t: t.rlike(pattern))


def lowercase(tokens) -> Column:
    return F.transform(_col(tokens), lambda t: F.lower(t))


def drop_stopwords(tokens, words: Iterable[str]) -> Column:
    """Drop tokens equal to one of ``words``; order and repeats stay.

    The words become one literal set that Catalyst turns into a hash
    lookup. Sets too large for that are removed with a join instead (see
    :func:`sitelens.operators.documents.without_stopwords`).
    """
    words = sorted(set(words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def keep_ascii(tokens) -> Column:
    """Drop a token with any character above U+007F."""
    return F.filter(_col(tokens), lambda t: t.rlike(r"^[\x00-\x7F]*$"))


def token_text(tokens) -> Column:
    """Join tokens with single spaces for storage; no tokens gives ''."""
    return F.array_join(_col(tokens), " ")


def split_token_text(text) -> Column:
    """Tokens of a stored token string, split at single spaces ('' gives [])."""
    return F.filter(F.split(F.coalesce(_col(text), F.lit("")), " "), lambda t: t != "")


def clean_before_stopwords(tokens, compat: bool = False) -> Column:
    """The cleaning steps that come before stop-word removal."""
    tokens = drop_short(tokens, 4)
    tokens = strip_punctuation(tokens)
    tokens = keep_alphabetic(tokens)
    tokens = keep_latin(tokens, compat)
    return lowercase(tokens)


def is_clean_after_stopwords(token) -> Column:
    """The steps after stop-word removal as a test of one token: ASCII only
    and at least three characters."""
    token = _col(token)
    return token.rlike(r"^[\x00-\x7F]*$") & (F.length(token) >= 3)


def clean_after_stopwords(tokens) -> Column:
    """The cleaning steps that come after stop-word removal."""
    return drop_short(keep_ascii(tokens), 3)


def clean_tokens(tokens, stopwords: Iterable[str], compat: bool = False,
                 stems: Callable[[Column], Column] | None = None) -> Column:
    """The whole cleaning chain on word tokens.

    Every token that survives is three or more lower-case ASCII letters.
    ``stems`` maps the array of tokens to their stems once stop words are gone.
    """
    tokens = clean_before_stopwords(tokens, compat)
    tokens = drop_stopwords(tokens, stopwords)
    return clean_after_stopwords(stems(tokens) if stems else tokens)


def text_tokens_before_stopwords(text, compat: bool = False) -> Column:
    """Tokens of one piece of stored text, cleaned up to stop-word removal."""
    return clean_before_stopwords(word_tokens(normalize_breaks(text)), compat)


def text_clean_tokens(text, stopwords: Iterable[str], compat: bool = False,
                      stems: Callable[[Column], Column] | None = None) -> Column:
    """Cleaned tokens of one piece of stored text (a title or a page text)."""
    return clean_tokens(word_tokens(normalize_breaks(text)), stopwords, compat, stems)
