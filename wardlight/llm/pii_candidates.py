"""High-recall PII candidate generation, with format and context features for each candidate.

Candidates may overlap: the same digits can match as a card, a phone number and an id. All patterns
must run in linear time without recursion, so they use possessive quantifiers and avoid starting a
match in the middle of a character run.
"""

from dataclasses import dataclass

from wardlight.llm.span_sql import (
    split_into_blocks,
    let,
    find_regex_matches,
    substring_from_blocks,
)

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "bank_account", "key")

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write reach courriel correo",
    "ip": "ip ipv4 ipv6 host address server client login connected",
    "card": "card visa mastercard amex credit debit payment karte carte tarjeta",
    "phone": "phone telephone tel call mobile cell fax telefon teléfono téléphone",
    "national_id": "ssn social taxpayer passport insurance",
    "bank_account": "iban account bank transfer konto compte cuenta",
    "key": "key token secret password passwd bearer credential apikey",
}
NON_PII_KEYWORDS = (
    "order invoice tracking serial sku isbn version build release ticket part model item reference "
    "ref total price population commit checksum hash sha256 md5 page section bestellung pedido"
)
UNITS = "usd eur kg km ms mb gb bytes items units people times"

_BEFORE_CHARS, _AFTER_CHARS = 40, 10
_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
# IBAN mod-97 checksum: move the first four characters to the end and map letters to 10-35.
_IBAN_REMAINDER_SQL = (
    "aggregate(split(concat(substring(replace(value, ' '), 5), left(value, 4)), ''), 0, "
    "(rest, sign) -> (rest * if(sign <= '9', 10, 100) + int(conv(sign, 36, 10))) % 97)"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex rule that generates candidates. Its conditions are SQL on the match, `value`.

    `valid` checks the checksum or format for the PII kind. Valid matches from a `base` generator
    are accepted without model scoring. `gate` is a prefilter that skips texts that cannot match.
    """

    kind: str
    pattern: str
    valid: str
    plausible: str = "true"
    base: bool = False
    gate: str = "has_digit"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid="true",
        base=True,
        gate="contains(text, '@')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        valid="forall(split(value, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))",
        base=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        valid=f"length({_DIGITS_SQL}) >= 16 AND luhn_check({_DIGITS_SQL})",
        plausible=f"length(value) >= 12 AND length({_DIGITS_SQL}) <= 19",
        base=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=f"length({_DIGITS_SQL}) >= 8",
        plausible=f"length({_DIGITS_SQL}) <= 15",
        base=True,
        gate="contains(text, '+')",
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        valid=r"value RLIKE r'(?i)[\[(]at[\])]| dot (com|org|net|edu|gov)$'",
        gate=r"text RLIKE r'(?i)[\[(]at[\])]| dot '",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        valid="contains(value, '::') OR regexp_count(value, ':') = 7",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        valid=f"luhn_check({_DIGITS_SQL})",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){1,4}(?![\w-])",
        valid=r"value RLIKE r'^(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$'",
        plausible=f"length({_DIGITS_SQL}) >= 7 AND length({_DIGITS_SQL}) <= 12",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        valid=r"value RLIKE r'^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)'",
    ),
    CandidateGenerator(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?[0-9][A-Z0-9]{0,3}){1,6}(?!\w)",
        valid=f"{_IBAN_REMAINDER_SQL} = 1",
    ),
    CandidateGenerator(
        "key",
        r"(?<![\w-])[\w-]{20,}+",
        valid="value RLIKE '^(sk[_-]|gh[pousr]_|xox[abp]-|AKIA)'",
        plausible="value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'",
    ),
)


def candidates() -> str:
    """Build a SQL expression that extracts PII candidates from the non-null column `text`.

    Each is a struct of `kind`, `start`, `end`, `is_base`, and an array of integer `features`.
    """
    generator_exprs = ", ".join(
        _build_candidates_sql(i, generator)
        for i, generator in enumerate(CANDIDATE_GENERATORS)
    )
    left_context = substring_from_blocks(
        "blocks", f"greatest(one.start - {_BEFORE_CHARS}, 0)", "one.start"
    )
    right_context = substring_from_blocks(
        "blocks", "one.end", f"one.end + {_AFTER_CHARS}"
    )
    features = let(
        "before",
        f"lower({left_context})",
        let("after", f"lower({right_context})", _build_features_sql()),
    )
    candidate_struct = (
        f"struct(one.kind, one.start, one.end, one.is_base, {features} AS features)"
    )
    with_features = let(
        "blocks",
        split_into_blocks("text"),
        f"transform(proposed, one -> {candidate_struct})",
    )
    matches = let("has_digit", "text RLIKE '[0-9]'", f"concat({generator_exprs})")
    return let("proposed", matches, f"if(size(proposed) = 0, array(), {with_features})")


def _build_candidates_sql(generator_id: int, generator: CandidateGenerator) -> str:
    plausible, valid = (
        let("value", "span.value", condition)
        for condition in (generator.plausible, generator.valid)
    )
    fields = (
        f"{generator_id} AS generator, '{generator.kind}' AS kind, span.value, span.start, span.end, "
        f"is_valid AS is_valid, is_valid AND {generator.base} AS is_base"
    )
    spans = (
        f"filter({find_regex_matches('text', generator.pattern)}, span -> {plausible})"
    )
    candidate_struct = let("is_valid", valid, f"struct({fields})")
    return (
        f"if({generator.gate}, transform({spans}, span -> {candidate_struct}), array())"
    )


def _build_features_sql() -> str:
    distance_cases = " ".join(
        f"WHEN '{kind}' THEN {_build_keyword_distance_sql(keywords)}"
        for kind, keywords in CONTEXT_KEYWORDS.items()
    )
    features = [
        "one.generator",
        "one.is_valid",
        "length(one.value)",
        "regexp_count(one.value, '[0-9]')",
        "regexp_count(one.value, '[A-Za-z0-9]+')",
        "one.value RLIKE r'^(.)(?:\\1|\\W)*+$'",
        "own_cue",
        "other_cue",
        "own_cue < other_cue",
        r"before RLIKE r'(?:[\w$€£#/]|\d[.,])\z' OR after RLIKE r'^(?:[\w%/]|[.,]\d)'",
        rf"after RLIKE r'^ ?(?:{UNITS.replace(' ', '|')})\b'",
    ]
    feature_array = (
        "array(" + ", ".join(f"int({feature})" for feature in features) + ")"
    )
    with_non_pii_distance = let(
        "other_cue", _build_keyword_distance_sql(NON_PII_KEYWORDS), feature_array
    )
    return let("own_cue", f"CASE one.kind {distance_cases} END", with_non_pii_distance)


def _build_keyword_distance_sql(keywords: str) -> str:
    """Build SQL for the character distance from the nearest preceding keyword to the candidate.

    Falls back to twice the context window size if no keyword is found.
    """
    pattern = rf"(?<!\p{{L}})(?:{keywords.replace(' ', '|')})s?(?!\p{{L}})"
    distance = f"length(element_at(split(before, r'{pattern}'), -1))"
    return f"if(before RLIKE r'{pattern}', {distance}, {2 * _BEFORE_CHARS})"
