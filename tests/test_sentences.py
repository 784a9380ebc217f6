"""Sentences and learned abbreviations, on made-up texts and against plain Python."""

import math
import re
import unicodedata
from collections import Counter

from sitelens.operators.sentences import page_sentences

WORD = lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"


def _word(piece):
    ok = [i for i, c in enumerate(piece) if WORD(c) or c in ".!?"]
    return piece[ok[0]:ok[-1] + 1] if ok else ""


def _type(word):
    ok = [i for i, c in enumerate(word) if WORD(c)]
    return word[:ok[-1] + 1].lower() if ok else ""


def _expected(pages):
    words = [w for text in pages.values() for w in map(_word, (text or "").split()) if w]
    share = sum(w.endswith(".") for w in words) / len(words)
    dotted, plain = (Counter(_type(w) for w in words if w.endswith(".") == end) for end in (True, False))
    short = set()
    for t in {*dotted, *plain}:
        a, b, dots = dotted[t], plain[t], t.count(".")
        letters = len(t) - dots
        ratio = a * math.log(0.99 / share) + b * math.log(0.01 / (1 - share))
        if any(map(str.isalpha, t)) and 2 * ratio * (dots + 1) / (math.exp(letters) * letters ** b) >= 0.3:
            short.add(t)
    rows = []
    for url, text in pages.items():
        start, position, spoken = 0, 0, False
        pieces = list(re.finditer(r"\S+", text or ""))
        for i, piece in enumerate(pieces):
            word = _word(piece.group())
            spoken |= word != ""
            single = word.endswith(".") and word[-2:-1] not in (".", "!", "?")
            if (word[-1:] in tuple(".!?") and not (single and _type(word) in short)) or i == len(pieces) - 1:
                if spoken:
                    position += 1
                    rows.append((url, position, text[start:piece.end()].strip()))
                start, spoken = piece.end(), False
    return sorted(rows), short


PAGES = {
    "a": "The shop is in St. Gallen.  It sells ca. 40 teas, e.g. green tea.\nReally?! Yes... (See p. 4.) - !",
    "b": "We moved to St. Gallen in ca. 1990. The tea is green. Tea, e.g. mint, is sold at the shop",
    "c": "See p. 7 for St. Gallen. Prices are ca. 5 euros. The shop closes at six.",
    "d": "", "e": None, "f": " \n ", "g": "*** --- ***", "h": "Über St. Gallen: 3.5 km. Ende", "i": ". a",
}


def test_sentences_equal_plain_python(spark):
    found = page_sentences(spark.createDataFrame(list(PAGES.items()), "url string, text string").repartition(3))
    want, short = _expected(PAGES)
    assert {"st", "ca", "e.g", "p"} <= short and not {"tea", "gallen", "six", "green"} & short
    assert sorted(map(tuple, found.collect())) == want


def test_no_pages(spark):
    assert page_sentences(spark.createDataFrame([], "url string, text string")).collect() == []
