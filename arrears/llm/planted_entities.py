"""Labelled examples for the personal-data tagger: made-up people, addresses and numbers set into ordinary text."""

import random
import re
import string

Span = tuple[str, int, int]

# A placeholder named after an entity kind is labelled with that kind. {surname} is labelled as a person and has the
# same value throughout an example. Placeholders not in _PLACEHOLDER_TO_KIND are hard negatives that only resemble PII.
_INTRODUCTION_TEMPLATES = (
    "Mr. {surname}|Mrs. {surname}|Ms. {surname}|Mr {surname}|Dr. {person}|Dr. {surname}|Prof. {person}|Dear {person},"
    "|my name is {person}|Name: {person}\n|signed by {person}|written by {person}|contact {person}|Regards, {person}"
    "|patient {person}|Herr {surname}|Frau {surname}|ich heiße {person}|Mme {surname}|Monsieur {surname}"
    "|je m'appelle {person}|Sr. {surname}|Sra. {surname}|me llamo {person}"
).split("|")
_MENTION_TEMPLATES = ("{surname}", "{surname}", ". {surname}", "{surname}'s")
# Mentions look the same as these non-entities, so only an introduction elsewhere in the text can identify a mention.
_NON_ENTITY_WORD_TEMPLATES = (
    "{place}",
    "{place}'s {word}",
    ". {place}",
    "{word}. {place},",
    "{word}. {place} {word}",
    "{stutter}",
)
_PII_TEMPLATES = (
    "lives at {address}|Address: {address}|{address}|wohnt in der {address}|habite au {address}|vive en {address}"
    "|call {local_phone}|Tel: {local_phone}|phone {local_phone}|Telefon {local_phone}|{local_phone}"
    "|{international_phone} {long_number}"
    "|born on {birth_date}|born {birth_date}|DOB: {birth_date}|date of birth {birth_date}|geboren am {birth_date}"
    "|né le {birth_date}|nacido el {birth_date}|SSN {id_number}|SSN: {id_number}|passport number {id_number}"
    "|passport {id_number}|social security number {id_number}|Ausweisnummer {id_number}|DNI {id_number}"
).split("|")
_HARD_NEGATIVE_TEMPLATES = (
    "on {date}|published {date}|updated on {date}|{date}|in {year}|page {number}|{number}|version {number}.{number}"
    "|order {serial}|{serial}|in {place}|from {place}|the {place}|{year}-{year}|under the {place} {place} License"
    '|Copyright {year}|{place} Inc.|key = "{serial}"|{acronym}|{acronym}-{acronym} {number}.{number}'
    "|{acronym}!! {acronym}!!|### {place}|*** {place} ***|stand by. {place}|close by. {place}|{place} {place} {place}"
    "|{chant}|{chant}|{word} by. {place}|{word}. By. {place} {word}"
).split("|")

_SYLLABLES = [
    consonant + vowel
    for consonant in "bcdfghjklmnprstvwz"
    for vowel in (*"aeiou", "an", "er", "el", "or")
]
_MONTHS = "January February March April May June July August September October November December".split()
_ADDRESS_TEMPLATES = (
    "{number} {place} Street|{number} {place} Avenue|{number} {place} Road|{number} {place} Lane"
    "|{number} {place} {place} Drive|{number} {place} Boulevard|{number} {place} St|{number} {place} Ave"
    "|{place} Straße {number}|{number} rue {place}|Calle {place} {number}"
).split("|")
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## ########",
    "0# ## ## ## ##",
)
# The phone regex detects these, unless another number follows directly and pushes the match over the digit limit.
_INTERNATIONAL_PHONE_FORMATS = ("+# (###) ###-####", "+## (##) ####-####")
_ID_NUMBER_FORMATS = ("###-##-####", "###-##-####", "#########", "X########")
_PLACEHOLDER_RE = re.compile(r"\{(\w+)\}")
ENTITY_KINDS = ("person", "address", "local_phone", "birth_date", "id_number")
_PLACEHOLDER_TO_KIND = {
    "surname": "person",
    "international_phone": "local_phone",
    **{kind: kind for kind in ENTITY_KINDS},
}
_CONTEXT_PREFIXES = filter(
    None,
    (
        template.partition("{")[0]
        for template in (*_INTRODUCTION_TEMPLATES, *_PII_TEMPLATES)
    ),
)
_ENTITY_CONTEXT_RE = re.compile(
    rf"\b(?:{'|'.join(map(re.escape, _CONTEXT_PREFIXES))})[A-Z0-9]"
)


def is_entity_free(text: str) -> bool:
    """Check that a text appears to have no real entities, which would be mislabelled as ordinary words in training."""
    return not _ENTITY_CONTEXT_RE.search(text)


def inject_synthetic_entities(base_text: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic phrases between the words of ``base_text``; return the text and its (kind, start, end) spans."""
    rng = random.Random(seed)
    surname = _generate_name(rng)
    templates = [
        *rng.sample(_PII_TEMPLATES, 2),
        *rng.sample(_HARD_NEGATIVE_TEMPLATES, 4),
        rng.choice(_INTRODUCTION_TEMPLATES),
    ]
    templates += rng.sample(_MENTION_TEMPLATES, rng.randint(0, 2)) + rng.sample(
        _NON_ENTITY_WORD_TEMPLATES, 4
    )
    parts = [[word] for word in base_text.split(" ")]
    for template in templates:
        parts.insert(
            rng.randint(0, len(parts)),
            _PLACEHOLDER_RE.split(template + rng.choice(("", "", "", ".", ","))),
        )

    text, spans = "", []
    for prefix, *rest in parts:
        text += prefix
        for placeholder, suffix in zip(rest[::2], rest[1::2]):
            value = _value(placeholder, surname, rng)
            if placeholder in _PLACEHOLDER_TO_KIND:
                spans.append(
                    (
                        _PLACEHOLDER_TO_KIND[placeholder],
                        len(text),
                        len(text) + len(value),
                    )
                )
            text += value + suffix
        text += " "
    return text, spans


def _generate_name(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))).capitalize()


def _value(placeholder: str, surname: str, rng: random.Random) -> str:
    def fill_digits(template: str) -> str:
        return "".join(
            rng.choice(string.digits) if char == "#" else char for char in template
        )

    match placeholder:
        case "surname":
            return surname
        case "person":
            return f"{_generate_name(rng)} {surname}"
        case "place":
            return _generate_name(rng)
        case "word":
            return _generate_name(rng).lower()
        case "stutter":
            return " ".join(
                [rng.choice(("st", "el", "le", "at", "am", "on", "rue", "by."))]
                * rng.randint(1, 7)
            )
        case "chant":
            return " ".join(
                [rng.choice((_generate_name(rng), _generate_name(rng), "St"))]
                * rng.randint(4, 16)
            )
        case "acronym":
            return _generate_name(rng).upper()
        case "address":
            return _PLACEHOLDER_RE.sub(
                lambda m: _value(m[1], surname, rng), rng.choice(_ADDRESS_TEMPLATES)
            )
        case "local_phone":
            return fill_digits(rng.choice(_PHONE_FORMATS))
        case "international_phone":
            return fill_digits(rng.choice(_INTERNATIONAL_PHONE_FORMATS))
        case "long_number":
            return fill_digits(
                rng.choice(
                    ("#" * rng.randint(10, 16), "###.###.##.###", "##.###.###.###")
                )
            )
        case "id_number":
            return fill_digits(rng.choice(_ID_NUMBER_FORMATS))
        case "serial":
            return fill_digits(
                rng.choice(
                    (
                        "#" * rng.randint(5, 16),
                        "a#f##c#e",
                        "###.##.###.##",
                        "##.###.###.###",
                    )
                )
            )
        case "year":
            return str(rng.randint(1930, 2030))
        case "number":
            return str(rng.randint(1, 10 ** rng.randint(1, 4)))
    day = rng.randint(1, 28)
    month = rng.randint(1, 12)
    year = rng.randint(1930, 2030)
    month_name = _MONTHS[month - 1]
    formatted_dates = (
        f"{day} {month_name} {year}",
        f"{month_name} {day}, {year}",
        f"{year}-{month:02}-{day:02}",
        f"{day}/{month}/{year}",
    )
    return rng.choice([*formatted_dates, f"{day:02}.{month:02}.{year}"])
