"""Labelling functions for weak supervision: heuristics that vote on whether a span is PII. Their accuracy is learned.

A vote is 1 for PII, -1 for not PII and 0 to abstain. Regex labelers check the format, gazetteer labelers look words
up in lists, and context labelers check the words preceding the span.
"""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple, Self

from classreel.llm.pii_patterns import KEY_PREFIXES, Span, is_ipv4, passes_luhn

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3

# Common given names and surnames in English, French, German, Italian and Spanish.
GIVEN_NAMES = frozenset("""
    alessandro alice amanda andrea andrew angela anna antonio barbara carlos carmen charles chiara christopher claire
    daniel david elena elizabeth emily emma francesca francesco george giovanni giulia giuseppe hans helen isabel
    jacques james jane javier jean jennifer jessica john jose josé joseph juan julia karen klaus laura linda lisa luca
    lucia luis manuel marco margaret maria marie mario mary matteo matthew michael michel miguel monika nancy nicolas
    olivia paolo patricia paul pedro peter philippe pierre richard robert sabine sandra sara sarah sofia sophie stefan
    steven susan thomas ursula william wolfgang
    """.split())
SURNAMES = frozenset("""
    anderson becker bernard bianchi brown clark colombo davis doe dubois durand esposito fernandez ferrari fischer
    garcia garcía gonzalez harris hernandez hoffmann jackson johnson jones laurent lee lefebvre leroy lewis lopez
    martin martinez meyer miller moore moreau müller perez ricci robinson rodriguez romano rossi russo sanchez schmidt
    schneider schulz smith taylor thompson wagner walker weber williams wilson
    """.split())
# Words that are often capitalised but are not part of a person's name.
COMMON_WORDS = frozenset("""
    airport all an and as at avenue bank by call city college company contact das de dear del der des die dr el en
    et for foundation from general hello hospital in inc institute is it la las le les license los ltd mr mrs ms
    museum national new north of on park prof public river road saint san school south square state street that the
    this to un und united university version was with
    """.split())
STREET_WORDS = frozenset(
    "ave avenida avenue blvd boulevard calle drive lane piazza rd road rue street via".split()
)

# Standard formats of each kind, matched against the whole value.
_FORMAT_PATTERNS = {
    "email": r"[\w.%+-]+ ?(@|.at.) ?.+(\.|.dot. ?)[A-Za-z]{2,}",
    "ip": r"[0-9]{1,3}(\.[0-9]{1,3}){3}|[23Ff][0-9A-Fa-f]{3}:.+",
    "card": r"[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{4}([ .-])[0-9]{6}\2[0-9]{4,5}",
    "phone": r"(\+[0-9]{1,3} ?)?(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){3,}.*",
    "national_id": r".+",
    "secret": r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[\w+=.-]{16,}|[A-Z0-9]{20}|[\w+/]{40}|-----BEGIN (?s:.+)",
    "address": r"[1-9][0-9]{0,3}[a-z]? \w+ (\w+ )?(Street|Road|Avenue|Lane|Drive|Boulevard)",
}
# Known prefixes by kind: card networks, IBAN country codes and service keys.
_KNOWN_PREFIXES = {
    "card": ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65"),
    "iban": tuple(
        "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE".split()
    ),
    "secret": (*KEY_PREFIXES, "-----BEGIN"),
}
# Context keywords that indicate each kind of PII, and keywords that indicate a non-personal number.
_CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip ipv6 login",
    "card": "amex card carta carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telefono telephone teléfono téléphone",
    "iban": "account bank compte conto cuenta iban konto transfer",
    "national_id": "codice fiscale security ssn tax taxpayer",
    "secret": "apikey bearer credential key passphrase passwd password passwort pwd secret token",
    "name": "dear dr frau herr madame monsieur mr mrs ms name named prof señor señora signed sincerely",
    "address": "address adresse deliver dirección indirizzo live lives resides ship",
    "birth_date": "birth birthdate birthday born dob geboren nacida nacido nata nato née",
}
_NEGATIVE_CUES = frozenset(
    "build checksum commit doi invoice isbn md5 order serial sha256 sku tracking version".split()
)


class Mention(NamedTuple):
    """A span's ``kind`` and ``value``, the context ``before`` and ``after`` it, and the preceding words (``lead``)."""

    kind: str
    value: str
    before: str
    after: str
    lead: list[str]

    @classmethod
    def of(cls, text: str, span: Span) -> Self:
        before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        after = text[span.end : span.end + _CONTEXT_CHARS]
        return cls(
            span.kind,
            text[span.start : span.end],
            before,
            after,
            _words(before)[-_CONTEXT_WORDS:],
        )


def usual_form(mention: Mention) -> int:
    """Vote for a value that matches a standard format of its kind."""
    return int(
        mention.kind in _FORMAT_PATTERNS
        and bool(re.fullmatch(_FORMAT_PATTERNS[mention.kind], mention.value))
    )


def validity(mention: Mention) -> int:
    """Vote for or against a value based on checksums, valid ranges or a secret's number of distinct characters."""
    value = mention.value
    match mention.kind:
        case "card":
            return 1 if passes_luhn(value) else -1
        case "iban":
            compact = value.replace(" ", "")
            return (
                1
                if int(
                    "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
                )
                % 97
                == 1
                else -1
            )
        case "ip":
            return 1 if (is_ipv4(value) if "." in value else _is_ipv6(value)) else -1
        case "national_id":
            return -1 if re.match("000|666|9|...-00|.{7}0000", value) else 0
        case "secret":
            return -1 if len(set(value)) < 4 else 0
    return 0


def placeholder(mention: Mention) -> int:
    """Vote against placeholder values such as ``xxxxxxxx``, ``000-000-0000`` or ``${TOKEN}``."""
    unique_chars = set(filter(str.isalnum, mention.value.lower()))
    return -int(
        len(unique_chars) < 2
        or bool(re.match(r"(?i)[$<{%]|your|change_?me|example|redacted", mention.value))
    )


def fragment(mention: Mention) -> int:
    """Vote against a value that is part of a longer number or word."""
    adjacent_match = re.search(r"(\w|[0-9][.,/-])\Z", mention.before[-2:]) or re.match(
        r"\w|[.,/-][0-9]", mention.after
    )
    return -int(bool(adjacent_match))


def known_start(mention: Mention) -> int:
    """Vote for a value that starts with a known given name, card network prefix, country code or key prefix."""
    if mention.kind == "name":
        return int(_words(mention.value)[0] in GIVEN_NAMES)
    return int(mention.value.startswith(_KNOWN_PREFIXES.get(mention.kind, ())))


def known_end(mention: Mention) -> int:
    """Vote for a name that ends in a known surname, or an address that contains a known street type."""
    if mention.kind == "name":
        return int(_words(mention.value)[-1] in SURNAMES)
    return int(
        mention.kind == "address" and not STREET_WORDS.isdisjoint(_words(mention.value))
    )


def common_word(mention: Mention) -> int:
    """Vote against a name that contains a common word."""
    return -int(
        mention.kind == "name" and not COMMON_WORDS.isdisjoint(_words(mention.value))
    )


def cue(mention: Mention) -> int:
    """Vote for a value preceded by a context keyword of its kind."""
    return int(any(word in mention.lead for word in _CUES[mention.kind].split()))


def counter_cue(mention: Mention) -> int:
    """Vote against a value preceded by a negative context keyword such as "version" or "order"."""
    return -int(not _NEGATIVE_CUES.isdisjoint(mention.lead))


def unannounced(mention: Mention) -> int:
    """Vote against a birth date or secret candidate that has neither a context keyword nor a known prefix."""
    return -int(
        mention.kind in ("birth_date", "secret")
        and not cue(mention)
        and not known_start(mention)
    )


def sentence_start(mention: Mention) -> int:
    """Vote against a name candidate that is probably capitalised only because it starts a sentence."""
    sentence_boundary = re.search(r"(\A|\n|[.!?] )\Z", mention.before)
    return -int(
        mention.kind == "name"
        and bool(sentence_boundary)
        and not cue(mention)
        and not known_end(mention)
    )


LABELERS: tuple[Callable[[Mention], int], ...] = (
    *(usual_form, validity, placeholder, fragment),
    *(known_start, known_end, common_word),
    *(cue, counter_cue, unannounced, sentence_start),
)


def span_features(mention: Mention, votes: list[int]) -> list[str]:
    """Build the classifier's features from the labeler votes and the span's shape, length and context words."""
    shape = re.sub(
        r"(.)\1+", r"\1", re.sub("[0-9]", "9", re.sub(r"[^\W0-9]", "a", mention.value))
    )
    vote_features = [
        f"{labeler.__name__}={vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    kind_features = [
        *(
            "any",
            f"shape={shape if len(shape) <= 12 else 'long'}",
            f"length={len(mention.value).bit_length()}",
            *vote_features,
        ),
        *(f"before={word}" for word in dict.fromkeys(mention.lead)),
        *(f"after={word}" for word in _words(mention.after)[:1]),
    ]
    return [
        "any",
        *vote_features,
        *(f"{mention.kind}:{feature}" for feature in kind_features),
    ]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
