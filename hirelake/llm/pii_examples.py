"""Generate synthetic training data for the PII model, for teams without their own annotations yet.

Each example is a few random words around one or two synthetic values: either PII in a common format, or hard negatives
such as order numbers, dates and versions. No corpus is used, so the model is independent of corpus language and size.
"""

import random
import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.pii_candidates import (
    CUE_WORDS,
    MONTHS,
    TITLES,
    iban_checksum,
    passes_luhn,
)

ANNOTATED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Templates are separated by "|". Placeholders: "#" is a digit, "^" an uppercase letter, "%" a hex digit and "~" a word.
# In braces, Y, M and D are date parts, B is a month name, T an honorific and N a small number.
_DATE_TEMPLATES = "{Y}-{M}-{D}|{D}/{M}/{Y}|{D}.{M}.{Y}|{M}/{D}/{Y}|{D} {B} {Y}|{B} {D}, {Y}|{D}. {B} {Y}|{D} de {B} de {Y}"

# For each kind: unambiguous templates, then ambiguous templates that need a cue word.
_PII_TEMPLATES = {
    "masked_email": (
        "~ at ~ dot com|~.~ at ~ dot co dot uk|~[at]~[dot]org|~ (at) ~.net|~## [at] ~.com|~ @ ~.org|"
        "~.~@~.com|~@~#.~.de",
        "~ at ~.com",
    ),
    "phone_like": (
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0## #### ####|+# (###) ###-####|+## ### #######",
        "###-####|##########|0#########|### ### ###|0### #######",
    ),
    "card_like": (
        "################|#### #### #### ####|####-####-####-####|3### ###### #####",
        "###############",
    ),
    "national_id": (
        "###-##-####|^^ ## ## ## C|^^######A",
        "#########|###########|########^|### ## ####",
    ),
    "bank_account": (
        "^^00##################|^^00 #### #### #### #### ##|^^00 ^^^^ #### #### #### ##|^^00^^^^##########",
        "",
    ),
    "device_address": (
        "%%:%%:%%:%%:%%:%%|%%-%%-%%-%%-%%-%%|2%%%:%%%::%%%%:%%|2%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%:%%%%",
        "",
    ),
    "birth_date": ("", _DATE_TEMPLATES),
    "address": (
        "## ^~ Street|#### ^~ Avenue|### ^~ ^~ Road|# ^~ Lane|### ^~ St|## ^~ Drive|^~straße {N}|^~ Weg {N}a|"
        "{N} rue des ^~|{N}, avenue ^~ ^~|Calle ^~ {N}|Avenida de la ^~, {N}",
        "",
    ),
    "person_name": (
        "{T} ^~ ^~|{T}. ^~ ^~|{T}. ^~|{T} ^~~|{T}. ^. ^~",
        "^~ ^~|^~ ^. ^~|^~ ^~-^~|^~ O'^~|^~ ^~ ^~",
    ),
}

# Values that resemble PII but are not, in the same structure as above and keyed by cue word group.
_HARD_NEGATIVE_TEMPLATES = {
    "commerce": (
        "#######|#########|##########|###########|#############|978-#-###-#####-#|###-#######-#######|# ### ###|"
        "##.###.###|#####.##|^^##^^########|^^##########|## ## ## ###|###-####|#### ####|?id=################",
        "################|###############|0#########|########^|### ### ###|####-####-####",
    ),
    "publishing": (
        _DATE_TEMPLATES
        + "|{Y}-{Y}|{Y} {Y} {Y}|{Y} {Y} {Y} {Y}|1#:##:##|#.##.####|##.#.#####|###-###|"
        "{N} {N} {N} {N} {N} {N} {N}|^~ ^~|The ^~ ^~|^~ ^~ ^~|^~ {N} ^~ ^~|^~ at ~.com|^^^ ^~ ^~ ^~|^~ ^~ ^~ ^~ ^~ ^~|"
        "16########|17###########|~ at ~.com|~ at www.~.org|#.######|##.####|0.################|{Y}{M}{D}|# ## ## ##",
        "",
    ),
}

_ALPHABETS = (ascii_lowercase, ascii_lowercase, "aeinrstuäöüßéèçñ", "абвгдеиклмнопрст")


def _random_word(rng: random.Random, alphabet: str = ascii_lowercase) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(2, 9)))


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "^": lambda: rng.choice(ascii_uppercase),
        "%": lambda: rng.choice("0123456789abcdef"),
        "~": lambda: _random_word(rng),
        "{Y}": lambda: str(rng.randint(1940, 2030)),
        "{M}": lambda: f"{rng.randint(1, 12):02}",
        "{D}": lambda: f"{rng.randint(1, 28):02}",
        "{B}": lambda: rng.choice(MONTHS),
        "{T}": lambda: rng.choice(TITLES),
        "{N}": lambda: str(rng.randint(1, 99)),
    }
    return re.sub(r"[#^%~]|\{[A-Z]\}", lambda match: generators[match[0]](), template)


def _with_checksum(kind: str, value: str) -> str:
    if kind == "bank_account":
        return f"{value[:2]}{98 - iban_checksum(value):02}{value[4:]}"
    if kind == "card_like":
        return value[:-1] + next(
            check_digit
            for check_digit in digits
            if passes_luhn(re.sub("[ -]", "", value[:-1]) + check_digit)
        )
    return value


def _random_context(rng: random.Random, alphabet: str) -> str:
    """Return random filler words, occasionally including an unrelated number or cue word."""
    words = [_random_word(rng, alphabet) for _ in range(rng.randint(0, 7))]
    if rng.random() < 0.1:
        distractor = rng.choice(
            [str(rng.randint(1, 99)), rng.choice(" ".join(CUE_WORDS.values()).split())]
        )
        words.insert(rng.randint(0, len(words)), f"{distractor},")
    return " ".join(words)


def _random_cue_phrase(rng: random.Random, group: str) -> str:
    """Return a random cue word from the group, followed by text that connects it to the value."""
    cue = rng.choice(CUE_WORDS[group].split())
    connector = _fill_template(
        rng, rng.choice([" ", ": ", " ~ ", " no. is ", " ~ at "])
    )
    return (cue.capitalize() if rng.random() < 0.3 else cue) + connector


def _random_distractor_number(rng: random.Random) -> str:
    """Occasionally return a space-padded number that a candidate pattern would match as part of the adjacent value."""
    return (
        _fill_template(rng, rng.choice([" {N} ", " {Y} ", " {N}#.{N} "]))
        if rng.random() < 0.1
        else ""
    )


def generate_annotated_example(rng: random.Random) -> dict:
    """Generate one text with its PII spans. Hard negatives have no spans."""
    templates = _PII_TEMPLATES if rng.random() < 0.5 else _HARD_NEGATIVE_TEMPLATES
    group = rng.choice(list(templates))
    unambiguous, ambiguous = (
        alternatives.split("|") if alternatives else []
        for alternatives in templates[group]
    )
    template = rng.choice(unambiguous + ambiguous)
    alphabet = rng.choice(_ALPHABETS)
    values = [
        _fill_template(rng, template) for _ in range(2 if rng.random() < 0.15 else 1)
    ]
    # Leave some checksums invalid: a mistyped number is as sensitive as a valid one.
    values = [
        _with_checksum(group, value) if rng.random() < 0.7 else value
        for value in values
    ]
    joined_values = (", " if " " in template else rng.choice([" ", ", "])).join(values)
    prefix = _random_context(rng, alphabet) + rng.choice([" ", " ", ". ", ", ", "\n"])
    if template in ambiguous or rng.random() < 0.4:
        prefix += _random_cue_phrase(rng, group)
    prefix += _random_distractor_number(rng).lstrip()
    suffix = (
        _random_distractor_number(rng).rstrip()
        + rng.choice([" ", " ", ". ", ", ", "\n"])
        + _random_context(rng, alphabet)
    )
    starts = len(prefix), len(prefix) + len(joined_values) - len(values[-1])
    spans = [
        (group, start, start + len(value))
        for start, value in zip(starts, values)
        if group in _PII_TEMPLATES
    ]
    return {"text": prefix + joined_values + suffix, "spans": spans}


def generate_annotated_examples(
    spark: SparkSession, count: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` annotated texts. Each depends only on its row id and ``seed``, so output is deterministic."""
    schema = StructType.fromDDL(ANNOTATED_TEXT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                generate_annotated_example(random.Random(f"{seed} {row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return spark.range(count).mapInArrow(generate_batches, schema)
