"""Detect personally identifiable information (PII) in text with Spark regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily
        Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
        Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia
        Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alexander Andreas Andrew Antonio Carlos Charles Daniel David Diego François George
        Hans Henry Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Luis Manuel Matthew
        Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan
        Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Up to two capitalised words following an honorific are treated as a name.
_HONORIFICS = r"(?:Dr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?|Frau|Herr|Madame|Miss|Monsieur|Señora?|г-жа|г-н"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Regex for each PII kind. If two match at the same position, the first listed takes precedence.
PII_PATTERNS = {
    "email": r"(?<![.%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"(?<!\d\.)\d{4}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:\)?[ .-]?\(?\d){9,13}"
    ),
}
PII_KINDS = (*PII_PATTERNS, "name")

_BEFORE = r"(?<![\p{L}\p{N}_])"
_AFTER = r"(?![\p{L}\p{N}_])"
_CAPITALISED = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}(?:-\p{Lu}[\p{L}\p{M}]{1,40})?"
)
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PERSON_NAME_PATTERN = rf"(?=\p{{Lu}}|г-)(?:{_HONORIFICS}|{_GIVEN_NAME_PATTERN})(?: (?:{_HONORIFICS}))?(?: {_CAPITALISED}){{1,2}}"
_STRUCTURED_PII_PATTERN = "|".join(PII_PATTERNS.values())


def contains_pii(text: Column) -> Column:
    return text.rlike(
        f"{_BEFORE}(?:{_STRUCTURED_PII_PATTERN}|{_PERSON_NAME_PATTERN}){_AFTER}"
    )


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of all names that start with a known given name or an honorific."""
    names = F.regexp_extract_all(
        text, F.lit(f"{_BEFORE}{_PERSON_NAME_PATTERN}{_AFTER}"), 0
    )
    words = F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, " ")))
    )
    return F.filter(words, lambda word: ~word.rlike(f"^(?:{_HONORIFICS})$"))


def mention_pattern(name_words: Column) -> Column:
    """Build a regex matching structured PII and every word returned by ``extract_name_words``."""
    # Sort descending so that a hyphenated name is tried before its prefix.
    alternation = F.concat_ws(
        "|", F.lit(_STRUCTURED_PII_PATTERN), F.sort_array(name_words, asc=False)
    )
    return F.concat(F.lit(f"{_BEFORE}(?:"), alternation, F.lit(f"){_AFTER}"))


def classify_mention(mention: Column) -> Column:
    cases = [
        F.when(mention.rlike(f"^(?:{regex})$"), kind)
        for kind, regex in PII_PATTERNS.items()
    ]
    return F.coalesce(*cases, F.lit("name"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a canonical form of the mention that is independent of its formatting.

    Phone numbers are reduced to their last nine digits to ignore country and trunk prefixes.
    """
    alphanumeric = F.regexp_replace(mention, "[^0-9A-Z]", "")
    return (
        F.when(kind == "phone", F.substring(alphanumeric, -9, 9))
        .when(kind.isin("card", "iban", "ssn"), alphanumeric)
        .otherwise(F.lower(mention))
    )
