"""Strict PII patterns, high-recall candidate generation, and feature extraction for candidate spans.

Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

from hirelake.llm.boosting import NUM_BINS


class Span(NamedTuple):
    """A text span with offsets in code points. The end is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(number: str) -> bool:
    """Return whether a digit string passes the Luhn check used for payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    characters = re.sub("[^0-9A-Za-z]+", "", iban)
    return (
        int(
            "0"
            + "".join(
                str(int(character, 36)) for character in characters[4:] + characters[:4]
            )
        )
        % 97
    )


def _is_ip(value: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 14 <= len(number := _extract_digits(value)) <= 19 and passes_luhn(number)


_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Pattern and validator for each strict kind other than email.
_VALIDATED_PATTERNS = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}
STRICT_KINDS = ("email", *_VALIDATED_PATTERNS)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from the ``@``.

    Matching from the local part would restart at every letter of a long word.
    """
    offset = 0
    for domain in _DOMAIN.finditer(text):
        start = offset + len(
            text[offset : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        offset = domain.end() if start < domain.start() else domain.start()


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict kind's leftmost non-overlapping matches. Invalid matches are dropped and not retried."""
    spans = list(_find_emails(text))
    for kind, (pattern, is_valid) in _VALIDATED_PATTERNS.items():
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?:dot|DOT) )"
_CAPITAL, _SMALL = "[A-ZÀ-Þ]", "[a-zß-ÿ]"
_NAME = f"(?:[OD]'|Ma?c)?{_CAPITAL}{_SMALL}{{1,20}}(?:-{_CAPITAL}{_SMALL}{{1,20}})?"

# Month names, honorifics and street address formats in English, German, French and Spanish.
MONTHS = (
    "January February March April May June July August September October November December "
    "Januar Februar März Mai Juni Juli Oktober Dezember "
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
TITLES = (
    "Mr Mrs Ms Mx Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
_STREET_PATTERNS = (
    rf"[0-9]{{1,5}} (?:{_NAME} ){{1,3}}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Court|Square)",
    rf"{_NAME}[ -]?(?i:straße|strasse|str\.|weg|gasse|platz|allee) [0-9]{{1,4}}[a-z]?",
    rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard|allée|chemin|impasse) (?:de la |des? |du )?{_NAME}(?: {_NAME})?",
    rf"(?:Calle|Avenida|Plaza|Paseo) (?:de la |del? )?{_NAME}(?: {_NAME})?,? [0-9]{{1,4}}",
)

_MONTH = (
    rf"(?i:{'|'.join(sorted({month[:3].lower() for month in MONTHS}))})[a-z]{{0,7}}\.?"
)
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|er|\.)?"
_WRITTEN_DATE = rf"(?:{_DAY} (?:de |of )?{_MONTH}(?: de)?|{_MONTH} {_DAY}),? [0-9]{{4}}"
_FULL_NAME = (
    rf"(?:(?:{'|'.join(TITLES)})\.|{_NAME})(?: {_CAPITAL}\.| {_NAME}){{0,2}} {_NAME}"
)

# A cheap prefilter and a candidate pattern for each kind the model scores. The patterns match far more than real PII,
# and several may match the same characters.
CANDIDATE_PATTERNS = {
    "masked_email": (
        r"@|(?i:[\[({ ]dot[\])} ]|[\[({]at[\])}]| at [\w-]+\.\w)",
        rf"(?<![.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[A-Za-z][\w-]{{0,62}}+){{1,5}}",
    ),
    "phone_like": (
        r"(?:[0-9][ ().-]{0,3}){7}",
        r"\+?(?:\(?[0-9]{1,4}+\)?[ .-]){0,5}[0-9]{2,12}+",
    ),
    "card_like": (
        r"(?:[0-9][ .-]?){13}",
        r"[0-9]{4}([ .-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?",
    ),
    "national_id": (
        r"(?:[0-9][ -]?){6}",
        r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}|[0-9]{11}|[A-Z]{2}(?: ?[0-9]{2}){3} ?[A-D]|[0-9]{8}-?[A-Z]",
    ),
    "bank_account": (
        r"[A-Z]{2}[0-9]{2}",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    ),
    "device_address": (
        r"[0-9A-Fa-f][:-][0-9A-Fa-f]*[:-][0-9A-Fa-f]",
        r"[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}|[0-9A-Fa-f]{2}(?:-[0-9A-Fa-f]{2}){5}",
    ),
    "birth_date": (
        rf"[0-9][./-][0-9]{{1,2}}[./-][0-9]|{_WRITTEN_DATE}",
        rf"[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{2,4}}|{_WRITTEN_DATE}",
    ),
    "address": ("|".join(_STREET_PATTERNS), "|".join(_STREET_PATTERNS)),
    "person_name": (_FULL_NAME, f"(?={_CAPITAL}){_FULL_NAME}"),
}

_CANDIDATE_REGEXES = {
    kind: re.compile(rf"(?<!\w)(?:{pattern})(?!\w)", re.ASCII)
    for kind, (_, pattern) in CANDIDATE_PATTERNS.items()
}
_MIN_CANDIDATE_CHARACTERS = 7


def generate_candidates(text: str, kind: str) -> Iterator[Span]:
    """Yield the candidate spans of the given kind.

    A permissive pattern may also capture a word or number adjacent to the value. Every match that starts or ends at a
    space inside another match is therefore yielded too, and the model chooses between them.
    """
    pattern, offset = _CANDIDATE_REGEXES[kind], 0
    while match := pattern.search(text, offset):
        start, match_end = match.span()
        space_positions = [
            position
            for position, character in enumerate(match[0], start)
            if character == " "
        ]
        for end in (*space_positions, match_end):
            if end - start >= _MIN_CANDIDATE_CHARACTERS and pattern.fullmatch(
                text, start, end
            ):
                yield Span(kind, start, end)
        offset = space_positions[0] if space_positions else match_end


# Context keywords in English, German, French and Spanish, grouped by the type of value they indicate.
CUE_WORDS = {
    "masked_email": "email mail contact write reach kontakt courriel correo",
    "phone_like": "phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil",
    "card_like": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "national_id": "ssn security insurance passport identity taxpayer ausweis identité dni pasaporte",
    "bank_account": "iban account bank transfer konto compte cuenta",
    "device_address": "mac ip ipv6 device client adapter gerät appareil dispositivo",
    "birth_date": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacimiento",
    "address": "address lives home resides ship deliver adresse wohnt domicile dirección",
    "person_name": "name named signed dear regards sincerely heiße heißt nom appelle nombre llamo",
    "commerce": "order invoice tracking isbn sku serial item part ticket ref total price rechnung commande pedido",
    "publishing": "version build release released updated published page posted timestamp time stand publié publicado",
}

_CUE_GROUP = {
    word: group
    for group, words in enumerate(CUE_WORDS.values())
    for word in words.split()
}
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 5
_PUNCTUATION = " -.:/(+@["
_EMAIL_SEPARATOR_TOKENS = ("at", "dot", "@")


def _cue_distances(words: list[str]) -> list[int]:
    """Return the distance in words to the first cue of each group, capped at ``_CONTEXT_WORDS``."""
    distances = [_CONTEXT_WORDS] * len(CUE_WORDS)
    for distance, word in reversed(list(enumerate(words[:_CONTEXT_WORDS]))):
        if word in _CUE_GROUP:
            distances[_CUE_GROUP[word]] = distance
    return distances


def _neighbor_features(word: str) -> list[int]:
    """Return features that indicate whether a word adjacent to a candidate is part of the same value."""
    is_separator = word.strip("[](){}").lower() in _EMAIL_SEPARATOR_TOKENS
    return [
        len(word),
        len(_extract_digits(word)),
        word.isalnum(),
        word[:1].isupper(),
        is_separator,
        word.rstrip(".") in TITLES,
    ]


def extract_span_features(text: str, span: Span) -> list[int]:
    """Encode a candidate's kind, character format and context words as integer features below ``NUM_BINS``."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    number = _extract_digits(value)
    words = re.findall(r"\w+", value)
    word_lengths = list(map(len, words))
    format_features = [
        len(value),
        len(number),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
    ]
    format_features += [
        len(word_lengths),
        word_lengths[0],
        word_lengths[-1],
        min(word_lengths),
        max(word_lengths),
        *map(value.count, _PUNCTUATION),
    ]
    content_features = [
        int(number[:1] or 10),
        len(set(number)),
        passes_luhn(number),
        iban_checksum(value) == 1,
    ]
    year_count = sum(len(word) == 4 and "1900" <= word < "2040" for word in words)
    content_features += [
        year_count,
        words[0] in TITLES,
        words[0].lower() in _CUE_GROUP,
        value.lower().count("dot"),
    ]
    # A digit just past a separator means the candidate is only part of a longer number.
    boundary_features = [
        before[-2:-1].isdigit(),
        after[1:2].isdigit(),
        before[-1:] in ("/", "=", "#", "-", "$", "€", "£"),
    ]
    boundary_features += _neighbor_features(
        re.split(r"\s", before.removesuffix(" "))[-1]
    )
    boundary_features += _neighbor_features(re.split(r"\s", after.removeprefix(" "))[0])
    words_before, words_after = (
        re.findall(r"\b[^\W\d]\w*", side.lower()) for side in (before, after)
    )
    context_features = _cue_distances(words_before[::-1]) + _cue_distances(words_after)
    features = (
        *(span.kind == kind for kind in CANDIDATE_PATTERNS),
        *format_features,
        *content_features,
        *boundary_features,
        *context_features,
    )
    return [min(feature, NUM_BINS - 1) for feature in features]
