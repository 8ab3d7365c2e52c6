"""Patterns that extract candidate PII spans, and the weak labelers that vote on them.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the start of a
character run, so that very long tokens cause neither quadratic backtracking nor a stack overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, written as regex alternations.
COMMON_DOMAINS = "com|org|net|edu|gov|info|io|co|eu|us|uk|de|fr|es|it|nl|ch|at|ca|au|br|in|jp|kr|cn|ru"
FILE_EXTENSIONS = "png|jpe?g|gif|svg|webp|css|js"
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE|TR"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|65"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|sk[-_]|eyJ"
STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Square|Way"
GIVEN_NAMES = (
    "Alice|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Catherine|Charles|Daniel|David|Elizabeth|Emily|Emma|"
    "Francisco|François|Isabel|James|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Klaus|Laura|"
    "Linda|Lucía|Manuel|Maria|María|Marie|Mary|Michael|Michel|Monika|Nathalie|Olivia|Patricia|Paul|Peter|"
    "Philippe|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
# Keywords that precede a non-personal number or identifier.
NON_PII_KEYWORDS = "version|release|build|section|isbn|order|invoice|serial|commit|checksum|hash|sha[0-9]*|md5"


@dataclass(frozen=True)
class PiiKind:
    """Detection settings for one kind of PII.

    `pattern` extracts candidate spans from texts that match the cheaper `needs` prefilter. A base kind has a
    `rule`, which alone accepts or rejects its spans. The other fields configure the labelers: the `strict`
    format, the `checksum`, positive (`known`) and negative (`foreign`) gazetteers, and preceding `cues`.
    """

    name: str
    needs: str
    pattern: str
    rule: Callable[[Column], Column] | None = None
    strict: str | None = None
    checksum: Callable[[Column], Column] | None = None
    known: str | None = None
    foreign: str | None = None
    cues: str | None = None


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(digits, weight_digit),
            F.lit(0),
            lambda total, term: (total + term) % 10,
        )
        == 0
    )


def passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


_DIGIT = "[0-9]"
# AWS access key ID, the only common key format that may contain no digits.
_ACCESS_KEY = r"AKIA[A-Z0-9]{16}(?![\w-])"
_APART_BEFORE = r"(?<![\w+-])"
_APART_AFTER = r"(?![\w-])"
_EMAIL_KEYWORDS = "e-?mail|mailto|contact|write to|reach|courriel|correo|kontakt"
_PHONE_KEYWORDS = "phone|tel|tél|telefon|teléfono|téléphone|mobile|cell|fax|call"
_CARD_KEYWORDS = "card|visa|mastercard|amex|karte|carte|tarjeta"
_HOST_KEYWORDS = "ip|ipv4|ipv6|host|address|client|server"

# The base kinds come first. Spans are listed in this order.
PII_KINDS = (
    PiiKind(
        "email",
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        rule=lambda value: F.lit(True),
        strict=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        known=rf"(?i)\.({COMMON_DOMAINS})$",
        foreign=rf"(?i)\.({FILE_EXTENSIONS})$",
        cues=_EMAIL_KEYWORDS,
    ),
    PiiKind(
        "ip",
        needs=_DIGIT,
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        rule=_has_valid_octets,
        strict=r"^[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}$",
        checksum=_has_valid_octets,
        foreign=r"^(0|127|255)\.",
        cues=_HOST_KEYWORDS,
    ),
    PiiKind(
        "card",
        needs=_DIGIT,
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        rule=lambda value: F.length(extract_digits(value)).between(16, 19)
        & passes_luhn(value),
        strict=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        checksum=passes_luhn,
        known=f"^({CARD_ISSUERS})",
        foreign=f"^(?!{CARD_ISSUERS})",
        cues=_CARD_KEYWORDS,
    ),
    PiiKind(
        "phone",
        needs=_DIGIT,
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        rule=lambda value: F.length(extract_digits(value)).between(8, 15),
        strict=r"^\+[1-9][0-9]{0,2}[ .-]?(\([0-9]{1,4}\)[ .-]?)?([0-9][ .-]?){5,12}$",
        foreign=r"^\+0",
        cues=_PHONE_KEYWORDS,
    ),
    PiiKind(
        "spelled_email",
        needs=r"[\[(](?i:at)[\])]",
        pattern=r"(?<![\w.%+-])[\w.%+-]++ ?[\[(](?i:at)[\])] ?"
        r"[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
        strict=r"(?i)[\[(]dot[\])]",
        known=rf"(?i)\W({COMMON_DOMAINS})$",
        cues=_EMAIL_KEYWORDS,
    ),
    PiiKind(
        "ipv6",
        needs=_DIGIT,
        pattern=r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        strict=r"::|^(\p{XDigit}+:){7}",
        known="(?i)^(2[0-9a-c]0[0-9a-f]|fe80|fd[0-9a-f]{2}):",
        foreign="^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$",
        cues=_HOST_KEYWORDS,
    ),
    PiiKind(
        "other_card",
        needs=_DIGIT,
        pattern=_APART_BEFORE
        + r"(?:[0-9]{16}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{4,5}+)"
        + _APART_AFTER,
        checksum=passes_luhn,
        known=f"^({CARD_ISSUERS})",
        foreign=f"^(?!{CARD_ISSUERS})",
        cues=_CARD_KEYWORDS,
    ),
    PiiKind(
        "local_phone",
        needs=_DIGIT,
        pattern=_APART_BEFORE
        + r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ /.-][0-9]{2,8}+){1,4}+)"
        + _APART_AFTER,
        strict=r"^(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}$"
        r"|^0[1-9]([ .][0-9]{2}){4}$",
        foreign=r"^[0-9]{1,2}[/.-][0-9]{2}([/.-][0-9]{2,4})?$",
        cues=_PHONE_KEYWORDS,
    ),
    PiiKind(
        "national_id",
        needs=_DIGIT,
        pattern=_APART_BEFORE + "[0-9]{3}-[0-9]{2}-[0-9]{4}" + _APART_AFTER,
        strict="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        cues="ssn|social security|tax id",
    ),
    PiiKind(
        "iban",
        needs=_DIGIT,
        pattern=_APART_BEFORE
        + "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
        + _APART_AFTER,
        checksum=passes_iban_check,
        known=f"^({IBAN_COUNTRIES})",
        cues="iban|account|konto|compte|cuenta",
    ),
    PiiKind(
        "secret",
        needs=f"{_DIGIT}|{_ACCESS_KEY}",
        pattern=rf"(?<![\w-])(?:{_ACCESS_KEY}|(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{{16,}}+)",
        strict=f"^{_ACCESS_KEY}",
        known=f"^({KEY_PREFIXES})",
        foreign=r"^[a-z]+([_-][a-z]+){2}|^\p{XDigit}{8}-\p{XDigit}{4}-",
        cues="password|passwd|pwd|passwort|secret|token|key|apikey|bearer",
    ),
    PiiKind(
        "address",
        needs=_DIGIT,
        pattern=_APART_BEFORE + r"[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,3}+" + _APART_AFTER,
        known=rf" ({STREET_TYPES})\b",
        foreign=rf"^(?!.* ({STREET_TYPES})\b)",
        cues="address|adresse|dirección|lives? at|ship to",
    ),
    PiiKind(
        "person",
        needs=" ",
        pattern=r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++ \p{Lu}\p{Ll}++(?![\p{L}\p{N}]| \p{Lu}\p{Ll})",
        known=f"^({GIVEN_NAMES}) ",
        foreign=f"^(?!({GIVEN_NAMES}) )",
        cues="mr|mrs|ms|dr|prof|herr|frau|mme|señora?|name is|name|signed",
    ),
)


def dispatch_by_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
    """Evaluate the expression built for each row's `kind` index, or return null if that kind has none."""
    exprs = {kind_index: build_expr(kind) for kind_index, kind in enumerate(PII_KINDS)}
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind_index, expr)
            for kind_index, expr in exprs.items()
            if expr is not None
        )
    )


def votes(value: Column, left_context: Column) -> dict[str, Column]:
    """Return each labeler's vote on a span given the preceding text: 1 (PII), -1 (not PII) or 0 (abstain)."""

    def matches(field: str) -> Column:
        return dispatch_by_kind(
            lambda kind: (
                value.rlike(getattr(kind, field)) if getattr(kind, field) else None
            )
        )

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})({keywords})(?!\p{{L}})(\W+(is|at|me|us|on|no|number|address)){{0,3}}\W*$"
        )

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_positive, 1).when(is_negative, -1).otherwise(0)

    never = F.lit(False)
    checksum_valid = dispatch_by_kind(
        lambda kind: kind.checksum(value) if kind.checksum else None
    )
    return {
        "regex_form": vote(matches("strict"), never),
        "regex_checksum": vote(checksum_valid, ~checksum_valid),
        "regex_placeholder": vote(
            never, value.rlike(r"^\W?(\w)(\W*+\1)++$|^\W?1\W*2\W*3\W*4\W*5\W*6\W*7")
        ),
        "gazetteer_known": vote(matches("known"), never),
        "gazetteer_foreign": vote(never, matches("foreign")),
        "context_cue": vote(
            dispatch_by_kind(lambda kind: is_preceded_by(kind.cues)), never
        ),
        "context_impersonal": vote(never, is_preceded_by(NON_PII_KEYWORDS)),
    }
