"""Small built-in lookup tables for detecting and replacing personal names.

Gender here is a property of the word, inferred from the name lists or the preceding title.
"""

import unicodedata

FEMININE = "feminine"
MASCULINE = "masculine"
UNMARKED = "unmarked"
FAMILY = "family"

# Common given names in the Latin, Cyrillic and Greek scripts.
_GIVEN = {
    FEMININE: """alice amelia ana anna camille carmen charlotte chloé claire elena elizabeth emily
        emma fatima greta hannah helga ingrid isabel jennifer julia laura linda lucía margaret
        maria maría marie mary olivia patricia priya sarah sofia sophie susan ursula
        анна елена ирина мария наталья ольга светлана татьяна
        γεωργία ελένη κατερίνα μαρία σοφία""",
    MASCULINE: """ahmed alejandro antoine antonio carlos charles daniel david diego françois
        friedrich george hans henry jacques james javier john josé joseph juan klaus louis luis
        lukas michael miguel mohammed paul peter pierre richard robert stefan thomas william
        александр алексей андрей дмитрий иван михаил николай сергей
        γιάννης γιώργος δημήτρης κώστας νίκος""",
}
GIVEN_NAMES = {
    name: gender for gender, names in _GIVEN.items() for name in names.split()
}

# Honorifics, without the trailing period.
_TITLES = {
    FEMININE: "frau madame miss mme mrs ms señora sra госпожа κυρία",
    MASCULINE: "herr monsieur mr señor sir sr господин κύριος",
    UNMARKED: "dr mx prof",
}
TITLES = {
    title: gender for gender, titles in _TITLES.items() for title in titles.split()
}

# Family name suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = (
    "ская",
    "ский",
    "ева",
    "ина",
    "ова",
    "ев",
    "ин",
    "ов",
    "ης",
    "ος",
    "ου",
)

# Consonants, vowels and per-gender suffixes for generating synthetic names in each script.
PHONEMES_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstvz", "aeiou", {FEMININE: "na", MASCULINE: "rd"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {FEMININE: "на", MASCULINE: "слав"}),
    "GREEK": ("βγδκλμνπρτφ", "αειο", {FEMININE: "να", MASCULINE: "νος"}),
}


def get_script(character: str) -> str:
    """Return the first word of a character's Unicode name, which for letters is the script."""
    return unicodedata.name(character, "").partition(" ")[0]
