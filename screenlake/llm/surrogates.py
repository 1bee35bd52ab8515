"""Pseudonymize PII with keyed, format-preserving surrogates using only built-in Spark functions."""

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.llm import entities
from screenlake.llm.frames import with_lookup_columns, digest
from screenlake.operators.joins import skew_join, union_all
from screenlake.sources.scratch import ScratchTable, materialize

# Consonants and vowels used to generate synthetic words, by script.
_CONSONANTS_AND_VOWELS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρστφχ", "αεηιου"),
}
# Suffixes for synthetic given names, by script and gender.
_GIVEN_NAME_SUFFIXES = {
    ("Latin", "female"): ["ana", "ella", "ia", "ina"],
    ("Latin", "male"): ["ald", "ert", "o", "us"],
    ("Cyrillic", "female"): ["ана", "ина", "ия"],
    ("Cyrillic", "male"): ["ей", "имир", "ослав"],
    ("Greek", "female"): ["ία", "ίνα"],
    ("Greek", "male"): ["ης", "ος"],
}
# Gendered suffixes of other names, which are preserved in the surrogate.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(a|dottir|dóttir|eva?|o|ova?|ová|ska|ski|son"
    "|а|ая|ева?|ий|ина?|ова?|ович|овна|ας|ης|ος|ου)$"
)
# After this many collisions, relax the length constraint to enlarge the space of surrogates.
_STRICT_ATTEMPTS = 8
_ATTEMPTS_PER_PASS = 4
_MAX_ATTEMPTS = 256


def _seeded_randint(
    seed: Column, position: Column | int, upper_bound: Column | int
) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)`` determined by the seed and position."""
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(upper_bound)).cast("int")


def _random_character(alphabet: Column | str, seed: Column, position: Column) -> Column:
    return F.substring(
        F.lit(alphabet),
        _seeded_randint(seed, position, F.length(F.lit(alphabet))) + 1,
        1,
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _lookup(key: Column, mapping: Mapping[str, str | Sequence[str]]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Randomize each character, preserving its class (digit, vowel or consonant) and script."""

    def replace_character(character: Column, position: Column) -> Column:
        alphabet = F.when(character.rlike(r"\d"), string.digits)
        for script, (consonants, vowels) in _CONSONANTS_AND_VOWELS.items():
            alphabet = alphabet.when(F.contains(F.lit(vowels), character), vowels)
            alphabet = alphabet.when(character.rlike(rf"\p{{Is{script}}}"), consonants)
        alphabet = alphabet.when(
            character.rlike(r"[\p{L}\p{N}]"), string.ascii_lowercase
        )
        return _random_character(alphabet.otherwise(character), seed, position)

    return _map_characters(text, replace_character)


def _random_digits(count: Column, seed: Column) -> Column:
    zeros = F.repeat(F.lit("0"), count)
    return _map_characters(
        zeros, lambda _, position: _random_character(string.digits, seed, position)
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.reduce(terms, F.lit(0), lambda total, term: total + term)


def _generate_card(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate a card number with the same first digit and Luhn remainder, preserving validity."""
    payload = F.concat(
        F.substring(value, 1, 1), _random_digits(F.length(value) - 2, seed)
    )
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _generate_iban(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.substring(value, 1, 2)
    account = F.upper(_randomize_characters(F.lower(F.substr(value, F.lit(5))), seed))
    remainder = F.reduce(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_number(value: Column, seed: Column, attempt: Column) -> Column:
    return F.concat(
        _random_character("2345678", seed, F.lit(-1)),
        _random_digits(F.length(value) - 1, seed),
    )


def _generate_ip(value: Column, seed: Column, attempt: Column) -> Column:
    def generate_octet(octet: Column, position: Column) -> Column:
        width = F.when(attempt < _STRICT_ATTEMPTS, F.length(octet)).otherwise(0)
        lower_bound = F.lit([1, 1, 10, 100])[width]
        upper_bound = F.lit([224, 10, 100, 224])[width]
        return (
            lower_bound + _seeded_randint(seed, position, upper_bound - lower_bound)
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_email(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an email address with the same punctuation and top-level domain."""
    padded = F.concat(
        F.repeat(F.lit("0"), (attempt / _STRICT_ATTEMPTS).cast("int")), F.lit("@")
    )
    stem = F.replace(F.regexp_extract(value, r"^.*\.", 0), F.lit("@"), padded)
    return F.concat(
        _randomize_characters(stem, seed), F.substring_index(value, ".", -1)
    )


def _generate_name(value: Column, seed: Column, attempt: Column) -> Column:
    """Pick a given name of the same script and gender, or generate a name with a similar suffix."""
    script_matches = [
        F.when(value.rlike(rf"^\p{{Is{script}}}"), script)
        for script in _CONSONANTS_AND_VOWELS
    ]
    script = F.coalesce(*script_matches, F.lit("Latin"))
    names_by_group = {
        " ".join(group): [name.lower() for name in names]
        for group, names in entities.GIVEN_NAMES.items()
    }
    group = _lookup(
        value,
        {name: group for group, names in names_by_group.items() for name in names},
    )
    names = _lookup(group, names_by_group)
    suffixes = _lookup(
        group,
        {" ".join(group): options for group, options in _GIVEN_NAME_SUFFIXES.items()},
    )
    suffix = F.coalesce(
        suffixes[_seeded_randint(seed, -1, F.size(suffixes))],
        F.regexp_extract(value, _GENDERED_SUFFIX_PATTERN, 0),
    )

    alphabets = _lookup(
        script,
        {script: list(letters) for script, letters in _CONSONANTS_AND_VOWELS.items()},
    )
    num_syllables = (F.length(value) - F.length(suffix)) / 2 + F.floor(
        attempt / _STRICT_ATTEMPTS
    )
    positions = F.sequence(
        F.lit(0), 2 * F.greatest(num_syllables.cast("int"), F.lit(1))
    )
    stem = F.array_join(
        F.transform(positions, lambda i: _random_character(alphabets[i % 2], seed, i)),
        "",
    )
    dictionary_name = F.when(
        attempt < _ATTEMPTS_PER_PASS - 1,
        names[_seeded_randint(seed, -2, F.size(names))],
    )
    return F.coalesce(dictionary_name, F.concat(stem, suffix))


_GENERATORS = {
    "email": _generate_email,
    "iban": _generate_iban,
    "ip": _generate_ip,
    "card": _generate_card,
    "ssn": _generate_number,
    "phone": _generate_number,
    "name": _generate_name,
}


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``.

    Each pass generates a few candidates per entity from a keyed hash, then drops those that match
    real data or are already assigned. Collisions are resolved by earliest attempt, then lowest
    identity. Entities that remain unassigned are retried in the next pass.
    """
    value = F.col("identity")
    attempt = F.col("attempt")
    seed = F.col("seed")
    candidate = F.coalesce(
        *(
            F.when(F.col("kind") == kind, f(value, seed, attempt))
            for kind, f in _GENERATORS.items()
        )
    )
    pending = materialize(mentions.select("kind", "identity").distinct())
    reserved = pending.toDF("kind", "surrogate")
    assigned = []
    for first_attempt in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_PASS):
        attempts = F.sequence(
            F.lit(first_attempt), F.lit(first_attempt + _ATTEMPTS_PER_PASS - 1)
        )
        message = F.concat_ws("\n", F.lit(key), "kind", "identity", "attempt")
        candidates = (
            pending.withColumn("attempt", F.explode(attempts))
            .withColumn("seed", F.sha2(F.concat(F.lit(key), F.sha2(message, 256)), 256))
            .select(
                "kind",
                "identity",
                "attempt",
                F.explode(F.array(candidate)).alias("surrogate"),
            )
        )
        accepted = (
            candidates.join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("attempt", "identity")).alias("winner"))
            .groupBy("kind", "winner.identity")
            .agg(F.min_by("surrogate", "winner.attempt").alias("surrogate"))
        )
        result = ScratchTable(
            pending.join(accepted, ["kind", "identity"], "left"),
            served=F.count("surrogate"),
        )
        assigned.append(result.rows.filter("surrogate IS NOT NULL"))
        if result.measured["served"] == result.count:
            return union_all(assigned)
        pending = result.rows.filter("surrogate IS NULL").drop("surrogate")
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
    raise RuntimeError(
        "the corpus holds nearly every possible value of some kind of entity"
    )


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's letter case, or its separators and prefix."""
    # Each part is one replaceable character plus its trailing separators. Replace from the right.
    parts = F.reverse(F.split(mention, "(?=[0-9A-Z])"))

    def replace_character(part: Column, position: Column) -> Column:
        character = F.substring(F.reverse(surrogate), position + 1, 1)
        return F.overlay(part, character, 1, F.length(character))

    capitalised = F.concat(
        F.upper(F.substring(surrogate, 1, 1)), F.substr(surrogate, F.lit(2))
    )
    return (
        F.when(
            kind.isin("card", "iban", "phone", "ssn"),
            F.array_join(F.reverse(F.transform(parts, replace_character)), ""),
        )
        .when(~mention.rlike(r"\p{Ll}"), F.upper(surrogate))
        .when(mention.rlike(r"^\p{Lu}"), capitalised)
        .otherwise(surrogate)
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and list each replacement's kind in ``pii_kinds``.

    Covers emails, IBANs, IPv4 addresses, names, and card, social security and phone numbers.
    Entities map one-to-one to surrogates across the corpus, regardless of formatting, and no
    surrogate equals a real entity in the corpus. Surrogates preserve format, script and gender
    markers. Once a name is detected in a text, every occurrence of its words there is replaced.

    The result is deterministic for a given ``key`` and corpus. Anyone with the key can test guesses
    of the original values, and the key appears in query plans, so keep those private too. Rows are
    processed by text only, so ids may be null or duplicated. Null texts and texts without PII are
    returned unchanged.
    """
    text = F.col("text")
    # Scan the input twice to avoid shuffling the many texts that contain no PII.
    has_pii = entities.contains_pii(text).eqNullSafe(True)
    clean_docs = docs.filter(~has_pii)
    pii_docs = materialize(docs.filter(has_pii))
    pii_matches = materialize(
        pii_docs.select("text", entities.extract_name_words(text).alias("names"))
        .select(
            digest(text).alias("digest"),
            "names",
            F.regexp_extract_all(
                text, entities.mention_pattern(F.col("names")), 0
            ).alias("all"),
        )
        .distinct()
    )
    mention, kind = F.col("mention"), F.col("kind")
    mentions = materialize(
        pii_matches.select("digest", F.posexplode("all").alias("place", "mention"))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("identity", entities.normalize_mention(mention, kind))
    )
    replacement = _match_mention_format(mention, kind, F.col("surrogate")).alias(
        "written"
    )
    edits = (
        skew_join(mentions, assign_surrogates(mentions, key), ["kind", "identity"])
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "kind", replacement))).alias(
                "edits"
            )
        )
    )

    def apply_edits(lookup_row: Column) -> dict[str, Column]:
        segments = F.split(text, entities.mention_pattern(lookup_row["names"]))
        parts = F.zip_with(
            segments, lookup_row["edits"]["written"], lambda a, b: F.concat_ws("", a, b)
        )
        return {
            "text": F.coalesce(F.array_join(parts, ""), text),
            "pii_kinds": F.coalesce(lookup_row["edits"]["kind"], F.array()),
        }

    edit_lookup = edits.join(pii_matches.drop("all"), "digest")
    edited_docs = with_lookup_columns(pii_docs, digest(text), edit_lookup, apply_edits)
    return edited_docs.union(clean_docs.withColumn("pii_kinds", F.array()))
