"""German stems of words from the published sample vocabulary, and the German crawl."""

import pytest

from sitelens.functions.german import german_stems

# Words and their stems as the algorithm's description lists them.
PUBLISHED = {
    "aufeinander": "aufeinand", "aufeinanderbiss": "aufeinanderbiss", "aufeinanderfolge": "aufeinanderfolg",
    "aufeinanderfolgen": "aufeinanderfolg", "aufeinanderfolgend": "aufeinanderfolg",
    "aufeinanderfolgende": "aufeinanderfolg", "aufeinanderfolgenden": "aufeinanderfolg",
    "aufeinanderfolgender": "aufeinanderfolg", "aufeinanderfolgt": "aufeinanderfolgt",
    "aufeinanderfolgten": "aufeinanderfolgt", "aufeinanderschlügen": "aufeinanderschlug",
    "aufenthalt": "aufenthalt", "aufenthalten": "aufenthalt", "aufenthaltes": "aufenthalt",
    "auferlegen": "auferleg", "auferlegt": "auferlegt", "auferlegten": "auferlegt", "auferstand": "auferstand",
    "auferstanden": "auferstand", "auferstehen": "aufersteh", "aufersteht": "aufersteht",
    "auferstehung": "aufersteh", "auferstünde": "auferstund", "auferwecken": "auferweck",
    "kategorie": "kategori", "kategorien": "kategori", "kategorisch": "kategor", "kategorische": "kategor",
    "kater": "kat", "katers": "kat", "katze": "katz", "katzen": "katz", "kätzchen": "katzch",
}
# Words made to pass through one rule each.
RULES = {
    "Häuser": "haus", "Größe": "gross", "ergebnisse": "ergebnis", "ergebnissen": "ergebnis", "freundlichkeit": "freundlich",
    "bauen": "bau", "ab": "ab", "e": "e", "": "", "üben": "uben", "übungen": "ubung", "heiligkeit": "heilig", "bewegung": "beweg",
    "sicherheit": "sich", "abenteuerlich": "abenteu", "neuerung": "neuer", None: None,
}


@pytest.mark.parametrize("words", [PUBLISHED, RULES], ids=["published", "rules"])
def test_stems(spark, words):
    table = spark.createDataFrame([(list(words),)], "words array<string>")
    assert dict(zip(words, table.select(german_stems("words")).first()[0])) == words
