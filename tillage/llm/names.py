"""Reference data for detecting and generating personal names: given names, titles and surname parts, by script."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names, keyed by script and typical gender. Names that are also common words are excluded.
# Pass a more complete list to improve recall.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Margaret Maria Marie Mary Nancy Olivia Patricia Petra
        Priya Sarah Sofia Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Brian Carlos Charles Daniel David Diego George Hans Jacques James
        Javier John Joseph Juan Kevin Klaus Luis Matthew Michael Miguel Omar Paul Peter Pierre Richard Robert Stefan
        Steven Thomas William Wolfgang""".split(),
    (
        "Latin",
        "neutral",
    ): "Alex Avery Casey Dominique Jamie Jesse Quinn Riley Sam Sasha".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αθηνά Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics that mark the following capitalised word as a name.
TITLES = "Mr Mrs Ms Mx Miss Dr Prof Herr Frau Mme Mlle Sra Srta Señor Señora".split()


class Script(NamedTuple):
    """The letters and surname suffixes used to generate synthetic words in one writing system."""

    consonants: str
    vowels: str
    surname_endings: Sequence[str]


SCRIPTS = {
    "Cyrillic": Script("бвгдзклмнпрстш", "аеиоу", ("енко", "ук", "ич", "ян")),
    "Greek": Script("βγδζκλμνπρτφχ", "αειου", ("ογλου", "ίου")),
    "Latin": Script(
        "bcdfghklmnprstvw",
        "aeiou",
        ("son", "ley", "ton", "ford", "ner", "rez", "land", "ni"),
    ),
}

# Gendered surname suffixes. Surrogates preserve the suffix, and all forms of a surname map to the same new stem.
GENDERED_ENDINGS = "ski ska ov ova ский ская ов ова ев ева ин ина ος ου ης η".split()
