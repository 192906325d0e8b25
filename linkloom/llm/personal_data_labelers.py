"""Regex patterns for extracting candidate PII spans, and labeling functions that vote on them.

A labeling function receives a candidate's ``kind``, its ``value`` and the context ``before`` and
``after`` it. It returns 1 (PII), -1 (not PII) or 0 (abstain).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    length,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substring_index,
    transform,
    when,
)

from linkloom.llm.expressions import array_sum

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david
    elizabeth emily emma francisco george hans isabel james javier jean jennifer john josé juan
    julia laura linda louis lucía lukas manuel maria maría marie mary michael michel nathalie
    nicolas patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann johnson jones laurent lefebvre lópez martin martínez meyer miller moreau
    müller pérez petit rodríguez sánchez schmidt schneider smith taylor wagner weber williams wilson
""".split()

# Words indicating that a capitalised phrase is a location, an organisation or a document title.
NON_PERSON_WORDS = """
    avenue bank city college company county foundation general group institute lake license limited
    new north public river road south states street united university
""".split()

# Local parts of role-based email addresses, and personal email providers.
ROLE_MAILBOXES = (
    "abuse admin contact info noreply no-reply postmaster sales support".split()
)
MAIL_PROVIDERS = "gmail gmx hotmail icloud outlook proton protonmail yahoo".split()

STREET_WORDS = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Way".split()
)
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora".split()
NAME_CUES = [
    *TITLES,
    *"Dear Hello Hi Contact Call Ask Met Signed Regards Sincerely Name".split(),
]

# Verbs indicating that the preceding name refers to a person.
PERSONAL_VERBS = "said says wrote writes asked replied told lives died married".split()

# Keywords that precede non-personal identifiers, such as version or order numbers.
TECHNICAL_CUES = (
    "build error firmware invoice isbn order part release serial sku version".split()
)

Test = Callable[[Column], Column]


def _always_true(value: Column) -> Column:
    return lit(True)


def _always_false(value: Column) -> Column:
    return lit(False)


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."), lambda octet: nvl(octet.try_cast("int") <= 255, lit(False))
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    return array_sum(transform(reversed_digits, luhn_term)) % 10 == 0


def _is_card(value: Column) -> Column:
    return when(
        length(_extract_digits(value)).between(16, 19), _passes_luhn(value)
    ).otherwise(False)


def _has_card_format(value: Column) -> Column:
    """Check that the value has a card issuer prefix and standard card digit grouping."""
    return value.rlike(r"^[3-6]\d{3}([ -]?)(?:\d{4}\1\d{4}\1\d{4,7}|\d{6}\1\d{5})$")


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_national_id(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Java regex that extracts candidates. Must run in linear time on any input.
        marker: Cheap prefilter regex. Must match every text that contains a candidate.
        cues: Context keywords that typically precede this kind of PII.
        is_valid: Optional strict format validator for candidates.
        is_base: Predicate for matches that are always reported, regardless of classifier score.
        is_doubtful: Predicate for non-base matches that are kept as candidates for the classifier.
    """

    name: str
    pattern: str
    marker: str
    cues: Sequence[str]
    is_valid: Test | None = None
    is_base: Test = _always_false
    is_doubtful: Test = _always_true


_MAIL_CUES = "mail email contact write reach".split()
_PHONE_CUES = "call phone tel telefon téléphone teléfono mobile fax".split()

# Valid candidates of these kinds are always reported.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _MAIL_CUES,
        is_valid=_always_true,
        is_base=_always_true,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        ["ip", "client", "login"],
        is_valid=_always_true,
        is_base=_is_ip,
        is_doubtful=_always_false,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        ["card", "visa", "amex", "karte"],
        is_valid=_passes_luhn,
        is_base=_is_card,
        is_doubtful=_has_card_format,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        _PHONE_CUES,
        is_valid=_always_true,
        is_base=_is_phone,
        is_doubtful=_always_false,
    ),
)

# Candidates of these kinds are reported only if the classifier accepts them.
LEARNED_KINDS = (
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        r"[(\[]at",
        _MAIL_CUES,
        _always_true,
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
        _PHONE_CUES,
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]",
        ["ssn", "social security", "taxpayer"],
        _is_national_id,
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_regex_alternation(STREET_WORDS)}\b",
        "[0-9]",
        ["address", "lives", "live", "home", "ship", "deliver"],
        _always_true,
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(NAME_CUES)}\b)\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++",
        r" (?<=\p{Ll} )\p{Lu}\p{Ll}",
        NAME_CUES,
    ),
)

KINDS = BASE_KINDS + LEARNED_KINDS


def _dispatch_by_kind(span: Column, **conditions: Column) -> Column:
    """Evaluate the condition for the span's kind, or return null if that kind has none."""
    return coalesce(
        *(
            when(span["kind"] == name, condition)
            for name, condition in conditions.items()
        )
    )


def _signed_vote(condition: Column) -> Column:
    return nvl(2 * condition.cast("int") - 1, lit(0))


def _positive_vote(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _span_word(span: Column, position: int) -> Column:
    return lower(substring_index(span["value"], " ", position))


def _follows_cue(span: Column, cues: Sequence[str]) -> Column:
    """Check whether a cue precedes the span, with at most two words in between."""
    return span["before"].rlike(
        rf"(?iU)\b{_regex_alternation(cues)}(?:\W++\w++){{0,2}}\W*+\z"
    )


def valid_format(span: Column) -> Column:
    """Regex: vote 1 if the value passes its kind's validator, -1 if it fails, 0 if there is none."""
    conditions = {
        kind.name: kind.is_valid(span["value"]) for kind in KINDS if kind.is_valid
    }
    return _signed_vote(_dispatch_by_kind(span, **conditions))


def placeholder(span: Column) -> Column:
    """Regex: vote -1 for placeholder values made of a single repeated digit or word."""
    return -_positive_vote(span["value"].rlike(r"^\W*+(\d)(?:\W*+\1)++$|^(\S++) \2$"))


def known_given_name(span: Column) -> Column:
    """Gazetteer: vote 1 for a known given name. Never votes -1, since the list is incomplete."""
    return _positive_vote(
        _dispatch_by_kind(span, name=_span_word(span, 1).isin(GIVEN_NAMES))
    )


def known_family(span: Column) -> Column:
    """Gazetteer: vote 1 for a known family name or a personal email provider."""
    has_known_provider = span["value"].rlike(
        rf"(?i)[@)\] ]{_regex_alternation(MAIL_PROVIDERS)}\b"
    )
    has_family_name = _span_word(span, -1).isin(FAMILY_NAMES)
    return _positive_vote(
        _dispatch_by_kind(
            span,
            name=has_family_name,
            email=has_known_provider,
            spelled_email=has_known_provider,
        )
    )


def impersonal(span: Column) -> Column:
    """Gazetteer: vote -1 for locations, organisations, role-based emails and private IPs."""
    is_non_person = _span_word(span, 1).isin(NON_PERSON_WORDS) | _span_word(
        span, -1
    ).isin(NON_PERSON_WORDS)
    is_role_email = span["value"].rlike(
        rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}[@(\[ ]"
    )
    is_private_ip = span["value"].rlike(
        r"^(?:0|10|127|192\.168|172\.(?:1[6-9]|2\d|3[01]))\."
    )
    return -_positive_vote(
        _dispatch_by_kind(
            span,
            name=is_non_person,
            email=is_role_email,
            spelled_email=is_role_email,
            ip=is_private_ip,
        )
    )


def personal_cue(span: Column) -> Column:
    """Context: vote 1 if the span is preceded by a cue for its kind."""
    return _positive_vote(
        _dispatch_by_kind(
            span, **{kind.name: _follows_cue(span, kind.cues) for kind in KINDS}
        )
    )


def personal_verb(span: Column) -> Column:
    """Context: vote 1 for a name followed by one of ``PERSONAL_VERBS``."""
    return _positive_vote(
        _dispatch_by_kind(
            span, name=span["after"].rlike(rf"^ {_regex_alternation(PERSONAL_VERBS)}\b")
        )
    )


def technical_cue(span: Column) -> Column:
    """Context: vote -1 if the span is preceded by a technical cue such as "version" or "order"."""
    return -_positive_vote(_follows_cue(span, TECHNICAL_CUES))


def embedded(span: Column) -> Column:
    """Context: vote -1 if the span is a substring of a longer word or identifier."""
    return -_positive_vote(span["before"].rlike(r"\w\z") | span["after"].rlike(r"^\w"))


# Labeling functions and their prior accuracies, which are re-estimated from the corpus. Only one
# function votes positively on a number's digits, because two would have correlated errors.
LABELERS = {
    valid_format: 0.97,
    placeholder: 0.97,
    known_given_name: 0.85,
    known_family: 0.85,
    impersonal: 0.95,
    personal_cue: 0.9,
    personal_verb: 0.85,
    technical_cue: 0.98,
    embedded: 0.9,
}
