"""Weak supervision for the tagger: synthetic PII injected into corpus passages.

Corpora rarely come with labeled spans. Injected values teach the tagger the context phrases that
signal PII, while the original passages and some hard negatives teach it what not to tag.
"""

import re
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from fieldmeter.llm.pii_patterns import Span
from fieldmeter.llm.pii_tagger import Example

# English, German, French and Spanish context phrases for each kind of PII. "{}" is the value placeholder.
CONTEXT_TEMPLATES = {
    "name": (
        "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Mr {}|Dr {}|Dear {},|my name is {}|Name: {}|Author: {}|Patient: {}|"
        "signed by {}|written by {}|please contact {}|Regards,\n{}|Sincerely,\n{}|Herr {}|Frau {}|mein Name ist {}|"
        "Madame {}|Monsieur {}|je m'appelle {}|Señor {}|Señora {}|me llamo {}"
    ),
    "phone": (
        "Phone: {}|phone {}|Tel. {}|Tel: {}|mobile {}|Fax: {}|call {}|call me at {}|phone number is {}|Telefon: {}|"
        "téléphone {}|teléfono {}"
    ),
    "id": "SSN {}|SSN: {}|social security number {}|passport {}|passport number {}|tax ID {}|Ausweis {}|DNI {}",
    "address": "Address: {}|lives at {}|ship to {}|{}|Adresse: {}|wohnt in {}|habite {}|Dirección: {}",
    "secret": (
        'password: {}|password is {}|password={}|password = "{}"|token = "{}"|token: {}|api_key={}|api_key = "{}"|'
        'secret = "{}"|Bearer {}|Passwort: {}|mot de passe: {}|contraseña: {}'
    ),
}

# Value formats for each kind: "#" is a digit, "^" an uppercase letter, "@" a capitalized word,
# "%" a hexadecimal digit and "?" any letter or digit.
VALUE_TEMPLATES = {
    "name": "@|@ @|@ @|@ ^. @|@ @-@",
    "phone": "###-###-####|(###) ###-####|###.###.####|0##########|0### #######|0## ####-####|###-####",
    "id": "###-##-####|#########|^########|########^|^^#######",
    "address": "### @ Street|## @ Road|#### @ Avenue|## @ @ Lane|@ Straße ##|## rue @|Calle @ ##",
    "secret": "|".join(
        [
            "%" * 40,
            "%" * 32,
            "?" * 24,
            "?" * 36,
            "????#????#",
            "@##",
            "^^^^^^##^^^^#^^^^^^^",
        ]
    ),
}

# Hard negatives that resemble PII: places, headings, dates, amounts, serial numbers and checksums.
NEGATIVE_TEMPLATES = (
    "in @|from @|by @|to @ @|the @ @|is @|at @|of @|with @|@ @|@|@: @|in ####|on ####-##-##|##.##.####|page ###|"
    "@ @ @|@ @ @ @ @ @ @ @|@. @. @. @.|^^^^ ^^^^^^^ ^^^|^. @|^ @|"
    "## @|version #.#.#|$#,###.##|order ########|invoice #########|ISBN ###-#-##-######-#|################|"
    f"#######|#.#|^^^ ^^-^^ #.#|##.###.##.###|commit {'%' * 40}|checksum {'%' * 32}|size = ####|mode = \"@\""
)

_FILLER_TEXT = "It was late, and the rest of them went on with their work. Nothing more is known about that."


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> list[Example]:
    """Generate examples by cycling through ``passages``. Those with a digit or "@" may hold real PII and are skipped."""
    rng = Random(seed)
    passages = [
        passage
        for passage in passages
        if passage.strip() and not re.search("[0-9@]", passage)
    ] or [_FILLER_TEXT]
    return [_inject_pii(passages[i % len(passages)], rng) for i in range(n_examples)]


def _inject_pii(passage: str, rng: Random) -> Example:
    """Insert one PII value in a context phrase, some standalone mentions of it, and negatives that repeat as often."""
    kind = rng.choice([*CONTEXT_TEMPLATES, "name", "name"])
    value = _generate_value(VALUE_TEMPLATES[kind], rng)
    context = rng.choice(CONTEXT_TEMPLATES[kind].split("|"))
    insertions = [
        (rng.choice([context, context[0].upper() + context[1:]]), value, kind)
    ]
    for _ in range(rng.choice([0, 0, 1, 2, 3])):
        mention = (
            rng.choice([value, value.split()[-1], value.split()[0]])
            if kind == "name"
            else value
        )
        mention = rng.choice([mention] * 5 + [mention.upper()])
        insertions.append((rng.choice(["{}", "{}", "{},", "{}."]), mention, kind))
    for _ in range(3):
        negative = " ".join(
            [_generate_value(NEGATIVE_TEMPLATES, rng)] * rng.choice([1] * 9 + [6])
        )
        insertions += [("{}", negative, None)] * rng.choice([1, 1, 1, 2])

    segments = [("{}", word, None) for word in passage.split(" ")]
    positions = rng.sample(
        range(len(segments) + 1), min(len(insertions), len(segments) + 1)
    )
    for position, insertion in sorted(
        zip(positions, insertions, strict=False), reverse=True
    ):
        segments.insert(position, insertion)
    text, spans = "", []
    for template, content, kind in segments:
        prefix, suffix = template.split("{}")
        if kind:
            spans.append(
                Span(
                    kind,
                    len(text) + len(prefix),
                    len(text) + len(prefix) + len(content),
                )
            )
            suffix = suffix or rng.choice(["", "", "", ".", ",", "\n"])
        text += f"{prefix}{content}{suffix} "
    return text, spans


def _generate_value(templates: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match.group() == "@":
            consonants = rng.choices("bcdfghklmnprstvwz", k=rng.randint(2, 4))
            syllables = (consonant + rng.choice("aeiou") for consonant in consonants)
            return "".join(syllables).capitalize()
        charsets = {
            "#": digits,
            "^": ascii_uppercase,
            "%": digits + "abcdef",
            "?": ascii_letters + digits,
        }
        return rng.choice(charsets[match.group()])

    return re.sub(r"[#^@%?]", fill_placeholder, rng.choice(templates.split("|")))
