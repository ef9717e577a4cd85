"""Synthetic labelled examples for training the PII tagger when no annotated data is available.

All names, numbers, addresses and credentials are randomly generated; no real PII is used. The
filler words are also random, so the tagger learns shapes and context cues rather than a language.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from rosterflow.workspace import create_small_table

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# A template placeholder gives an alphabet and a length: {#4} expands to four random digits.
PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "x": digits + "abcdef",
    "X": ascii_uppercase + "234567",
    "*": ascii_letters + digits,
}
# Other placeholders: {w} is a word, {W} a capitalised word and {n} an integer from 0 to 255.
PII_TEMPLATES = {
    "email": [
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}.{n}@{w}{#1}.{w}.com",
        "{w}_{w}{n}@{w}.co.uk",
    ],
    "ip": ["{n}.{n}.{n}.{n}"],
    "card": ["{#16}", "{#16}", "{#15}", "{#4} {#4} {#4} {#4}", "{#4}-{#4}-{#4}-{#4}"],
    "phone": [
        "+{#1} ({#3}) {#3}-{#4}",
        "({#3}) {#3}-{#4}",
        "{#3}-{#3}-{#4}",
        "+{#2} {#2} {#4} {#4}",
        "+{#11}",
    ],
    "ssn": ["{#3}-{#2}-{#4}"],
    "name": ["{W} {W}", "{W} {W}", "{W}"],
    "address": [
        f"{{n}} {{W}} {suffix}"
        for suffix in ("Street", "Avenue", "Road", "Lane", "Drive")
    ],
    "secret": ["{x40}", "{x32}", "{x18}", "{*11}{#1}", "{*23}{#1}", "{W}{#4}"],
}
# Credentials identifiable by their prefix alone.
API_KEY_TEMPLATES = ["AKIA{X16}", "ghp_{*36}"]
# Context that precedes a value of each kind. Names and passwords always have a prefix.
CONTEXT_PREFIXES = {
    "email": ["", "", "email ", "write to "],
    "ip": ["", "", "host ", "IP: "],
    "card": ["", "", "card ", "Visa "],
    "phone": ["", "", "call ", "Tel. ", "phone: "],
    "ssn": ["", "SSN ", "SSN: "],
    "name": [
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Dear ",
        "my name is ",
        "Name: ",
    ],
    "address": ["", "lives at "],
    "secret": [
        "password=",
        "password: ",
        'token = "',
        "token=",
        'secret: "',
        "api_key=",
    ],
}
# Non-PII text that resembles PII, and context cues that are not followed by PII.
HARD_NEGATIVE_TEMPLATES = [
    *(
        "{n}",
        "{#4}",
        "{#6}",
        "{n},{#3}",
        "${n}.{#2}",
        "{n}%",
        "({#4})",
        "{#4}-{#4}",
        "{n} {W}",
    ),
    *(
        "{#4}-{#2}-{#2}",
        "{#2}:{#2}",
        "{#1}.{#1}",
        "version {#1}.{n}.{n}",
        "Version {#1}",
    ),
    *(
        "{w}.{w}.com/{w}",
        "{w}-{w}",
        "{w}_{w}",
        "{w}{#1}",
        "{W}{W}",
        "commit {x40}",
        "{w}{w}{w}",
    ),
    *(
        "{W} {W}",
        "{W} {W} {W} {W}",
        "is {W}",
        "at {W} {W}",
        "to {W}",
        "{W}: {W}",
        '"{w}"',
    ),
    *(
        "{w}'s",
        "{W}'s",
        "{W}'ll",
        "{W} {W} {W} {W} {W} {W} {W} {W}",
        "{W}. {W}",
        "{W}. {W} {W}",
    ),
    *("{w}.{w}", "{W}.{W}", "{W}-{W}", "{X2}-{X2} {#1}.{#1}", "{X2} {X3}", "{w}/{w}"),
    "{w}.{w}.{w}",
    *(
        "password {w}",
        "token {w}",
        "secret {w}",
        "name {w}",
        "dear {w}",
        "street",
        "{w}={n}",
    ),
]
FILLER_TEMPLATES = ["{w}"] * 12 + [
    "{W}",
    "a",
    "at",
    "in",
    "is",
    "it",
    "my",
    "of",
    "the",
    "to",
]
ENDINGS = [""] * 12 + [
    ",",
    ",",
    ".",
    ".",
    ".",
    ";",
    "!",
    "?",
    " |",
    " -",
    "*",
    "#",
    "%",
    "&",
    "$",
]


def generate_synthetic_examples(
    spark: SparkSession, num_lines: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``num_lines`` rows of ``text`` and ``spans``, deterministic for a given seed."""
    rng = random.Random(seed)
    return create_small_table(
        spark, [_generate_line(rng) for _ in range(num_lines)], EXAMPLE_SCHEMA
    )


def _generate_line(rng: random.Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 14)):
        draw = rng.random()
        if draw < 0.15:
            kind = "secret" if draw < 0.015 else rng.choice(list(PII_TEMPLATES))
            prefix = "" if draw < 0.015 else rng.choice(CONTEXT_PREFIXES[kind])
            value = _render_template(
                rng.choice(API_KEY_TEMPLATES if draw < 0.015 else PII_TEMPLATES[kind]),
                rng,
            )
            start = len(text + prefix)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
            text += prefix + value + '"' * prefix.endswith('"')
        else:
            text += _generate_filler(
                rng,
                HARD_NEGATIVE_TEMPLATES if draw < 0.35 else FILLER_TEMPLATES,
                text[-2:] in ("", ". "),
            )
        text += rng.choice(ENDINGS) + " "
    return text.upper() if rng.random() < 0.1 else text, spans


def _generate_filler(
    rng: random.Random, templates: list[str], is_sentence_start: bool
) -> str:
    """Generate non-PII text, including one-word sentences that resemble titles such as "Dr."."""
    filler = _render_template(rng.choice(templates), rng)
    if is_sentence_start and rng.random() < 0.4:
        filler += f". {_generate_filler(rng, FILLER_TEMPLATES, is_sentence_start)}"
    return filler[0].upper() + filler[1:] if is_sentence_start else filler


def _render_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        symbol, count = match.groups()
        if count:
            return "".join(rng.choices(PLACEHOLDER_ALPHABETS[symbol], k=int(count)))
        word = "".join(
            rng.choices(ascii_lowercase, k=rng.randint(1 + (symbol == "W"), 11))
        )
        return {"w": word, "W": word.capitalize(), "n": str(rng.randrange(256))}[symbol]

    return re.sub(r"\{(.)([0-9]*)\}", expand_placeholder, template)
