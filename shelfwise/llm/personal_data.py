"""Detect and redact personal data (PII) using regex matching, checksum validation and context-word scoring."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shelfwise.llm.rows import text_or_empty

# The context window in characters before and after a span, and the score adjustment for a context word in it.
_BEFORE, _AFTER = 48, 16
_CONTEXT_WEIGHT = 0.35
_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")
# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    clue:    a cheap RE2 prefilter that must match every text `pattern` matches; other texts never reach Python code.
    confirm: validates a match. A rejected match is not retried in a shorter form.
    firm:    report validated matches regardless of their score.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    confirm: Callable[[str], bool] = bool
    supporting: frozenset[str] = frozenset()
    opposing: frozenset[str] = frozenset()
    firm: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost, non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                context = f"{text[max(start - _BEFORE, 0) : start]} {text[end : end + _AFTER]}"
                context_words = set(_LETTERS.findall(context.lower()))
                sign = bool(context_words & self.supporting) - bool(
                    context_words & self.opposing
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(max(self.score + sign * _CONTEXT_WEIGHT, 0.0), 1.0), 2),
                )


def passes_luhn(number: str) -> bool:
    """Validate the Luhn check digit used by payment cards and device identifiers."""
    digits = [int(digit) for digit in reversed(_NOT_DIGITS.sub("", number))]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the mod-97 check digits of an IBAN."""
    compact = account.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _n_digits(text: str) -> int:
    return len(_NOT_DIGITS.sub("", text))


def _is_card(number: str) -> bool:
    return 14 <= _n_digits(number) <= 19 and passes_luhn(number)


def _is_phone(number: str) -> bool:
    return 10 <= _n_digits(number) <= 15


def _is_ipv4_address(dotted: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in dotted.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _iban_pattern() -> str:
    """Build an IBAN regex that matches each country's exact length, so trailing text is not consumed."""
    countries = {
        length: "|".join(codes.split()) for length, codes in _IBAN_LENGTHS.items()
    }
    patterns = (
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in countries.items()
    )
    return rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(patterns)})\b"


def _is_high_entropy(token: str) -> bool:
    """Check that the token interleaves letters and digits and has at least three bits of entropy per character."""
    probabilities = [n / len(token) for n in Counter(token).values()]
    return (
        len(_NOT_DIGITS.findall(token)) > 2
        and -sum(p * math.log2(p) for p in probabilities) >= 3
    )


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Context words that make a nearby match more likely to be PII, in English, German, French and Spanish.
_EMAIL_WORDS = frozenset("contact contacto correo courriel email kontakt mail".split())
_IP_WORDS = frozenset("address adresse client dirección host ip login server".split())
_CARD_WORDS = frozenset(
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa".split()
)
_PHONE_WORDS = frozenset(
    "call cell fax mobile móvil phone tel telefon teléfono telephone téléphone".split()
)
_BANK_WORDS = frozenset(
    "account banco bank banque compte cuenta iban konto transfer".split()
)
_SOCIAL_WORDS = frozenset("security social ssn taxpayer".split())
_SECRET_WORDS = frozenset(
    "api apikey authorization bearer clave key passwd password passwort secret token".split()
)
# Context words that suggest a false positive: a hash digest or a non-personal identifier.
_DIGEST_WORDS = frozenset("checksum commit digest hash md revision sha".split())
_OTHER_NUMBER_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

# `++(*SKIP)` resumes after a run that failed to match. No match can start inside it, and retrying is quadratic.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        clue="@",
        score=0.8,
        supporting=_EMAIL_WORDS,
        firm=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        clue=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.6,
        confirm=_is_ipv4_address,
        supporting=_IP_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
        firm=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue=r"[0-9]([ -]?[0-9]){13}",
        score=0.65,
        confirm=_is_card,
        supporting=_CARD_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
        firm=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.65,
        confirm=_is_phone,
        supporting=_PHONE_WORDS,
        firm=True,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        clue="[A-Z]{2}[0-9]{2}",
        score=0.65,
        confirm=passes_mod_97,
        supporting=_BANK_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="[0-9]-[0-9]{2}-[0-9]",
        score=0.3,
        confirm=_is_social_security_number,
        supporting=_SOCIAL_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])(?:[0-9]{2,4}[ .-]?){1,3}[0-9]{2,4}(?![\w-])",
        clue=r"[0-9]{2}[) ./-]+[0-9]{2}",
        score=0.3,
        confirm=lambda number: 9 <= _n_digits(number) <= 12,
        supporting=_PHONE_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        clue="PRIVATE KEY-----",
        score=1.0,
    ),
    # AWS access keys, GitHub, Slack and Stripe tokens, and JWTs, identified by their prefixes.
    Recognizer(
        "secret",
        r"(?<![\w-])(?:A[KS]IA[A-Z0-9]{16}\b|(?:gh[opsu]_|xox[abps]-|sk_live_)[\w-]{20,}|eyJ[\w-]++\.[\w-]++\.[\w-]++)",
        clue="A[KS]IA|gh[opsu]_|xox[abps]-|sk_live_|eyJ",
        score=0.65,
        supporting=_SECRET_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[A-Za-z0-9_+/-]{20,}+={0,2}",
        clue="[0-9][A-Za-z_+/-]+[0-9]",
        score=0.3,
        confirm=_is_high_entropy,
        supporting=_SECRET_WORDS,
        opposing=_DIGEST_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `spans` column of (kind, start, end, score) for each full text, sorted by start, then recognizer order.

    Unless its recognizer is `firm`, a span must reach `min_score` and must not be contained in a span from an
    earlier recognizer. A null or empty text has no spans. No shuffle is required.
    """

    @arrow_udf("array<struct<kind string, start int, end int, score double>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, "|".join(r.clue for r in recognizers))
        )
        candidates = texts.take(candidate_indices)
        for recognizer in recognizers:
            for i in candidate_indices.filter(
                pc.match_substring_regex(candidates, recognizer.clue)
            ).to_pylist():
                spans_by_row[i] = _add_spans(
                    spans_by_row[i], recognizer, texts[i].as_py(), min_score
                )
        fields = zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.float64()))
        return pa.array(spans_by_row, pa.list_(pa.struct(fields)))

    return docs.withColumn("spans", detect_spans(make_valid_utf8(text_or_empty())))


def _add_spans(
    existing: list[Span], recognizer: Recognizer, text: str, min_score: float
) -> list[Span]:
    candidates = [(span, True) for span in existing] + [
        (span, recognizer.firm) for span in recognizer.find(text)
    ]
    accepted, max_end = [], 0
    for span, always_keep in sorted(candidates, key=lambda pair: pair[0].start):
        if always_keep or (span.score >= min_score and span.end > max_end):
            accepted.append(span)
            max_end = max(max_end, span.end)
    return accepted


def redact(docs: DataFrame) -> DataFrame:
    """Replace each text's `spans` with a placeholder for their kind, e.g. "<EMAIL>". Overlapping spans are merged."""

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        pairs = zip(
            texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
        )
        return pc.replace_with_mask(
            texts,
            has_spans,
            pa.array([_replace_spans(*pair) for pair in pairs], texts.type),
        )

    return docs.withColumn("text", redact_texts(make_valid_utf8("text"), "spans"))


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
