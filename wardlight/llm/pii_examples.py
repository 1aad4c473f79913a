"""Built-in synthetic training data for the PII detector.

Real PII cannot be distributed, so examples are generated from templates of common PII formats and
non-PII look-alikes, embedded in supporting, misleading or neutral contexts.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from wardlight.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS

# Template placeholders: # is a digit, ~ a hexadecimal digit, ^ a letter and * a letter or digit.
# ! is a valid Luhn check digit and % an invalid one; ?? are the IBAN check digits.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}

# Formats labelled as PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "^^^^ [at] ^^^^^^ [dot] com",
        "^^^.^^^^(at)^^^^^.org",
        "^^^^^ at ^^^^^ dot net",
    ],
    "ip": [
        "2~~~:~~~~:~~~~:~~~:~~~~:~~:~~~~:~~~~",
        "2001:~~~::~~~~:~~",
        "fe80::~~~~:~~~:~~~~",
    ],
    "card": [
        "37############!",
        "34## ###### ####!",
        "###############!",
        "#### #### #### ###!",
        "####-####-####-###!",
    ],
    "phone": ["(###) ###-####", "###-###-####", "###.###.####"],
    "national_id": ["2##-#1-###1", "5##-4#-7###"],
    "bank_account": [
        "DE?? #### #### #### #### ##",
        "GB??WEST##############",
        "NL??ABNA##########",
    ],
    "key": ["sk-1" + 30 * "*", "ghp_2" + 35 * "*", "xoxb-###-" + 20 * "*"],
}
# Formats labelled as PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ["^^^^ at ^^^^^ dot ^^", "^^^^^^ at ^^^^ dot ^^^^^"],
    "card": [
        "###############%",
        "#### #### #### ###%",
        "#############",
        "##############%",
    ],
    "phone": ["##########", "0## #######", "0# ## ## ## ##", "###-####", "### ### ###"],
    "national_id": ["#########", "### ## ####"],
    "bank_account": ["FR## #### #### #### #### #### ###", "ES######################"],
    "key": [39 * "~" + "#", 31 * "~" + "#", 63 * "~" + "#", 23 * "*" + "#"],
}
# Dates, times, amounts, versions and identifiers, which are never labelled as PII.
_NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "1#/0#/19##",
    "19##-20##",
    "1#:3#:4#",
    "20##-1#-2# 1#:0#",
    "#.##.3##.####",
    "$#######",
    "0.###############",
    "+#.##",
    "+1##",
    "## ## ## ## ## ## ##",
    "^^^^-^^^^^^-^^-^^^^^-20##",
    "~~~~a###############b~~~",
]
_KEYWORD_SEPARATORS = [
    " ",
    " ",
    ": ",
    ": ",
    " = ",
    ' = "',
    "=",
    " is ",
    " number ",
    " no. ",
    " me on ",
    '": "',
]
_VALUE_SUFFIXES = [" ", " ", " ", ". ", ", ", "\n", '" ', ") "]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate short synthetic `text` rows labelled with their PII `spans` (`start`, `end`)."""
    rng = random.Random(seed)
    rows_json = json.dumps([_generate_example(rng) for _ in range(count)])
    schema = "array<struct<text: string, spans: array<struct<start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), schema))
    )


def _generate_example(rng: random.Random) -> dict:
    templates = rng.choices(
        [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, None], [3, 4, 2]
    )[0]
    kind = rng.choice(list(templates or CONTEXT_KEYWORDS))
    value = _fill_template(
        rng.choice(templates[kind] if templates else _NON_PII_TEMPLATES), rng
    )

    pii_word, non_pii_word = (
        rng.choice(words.split())
        for words in (CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS)
    )
    context = rng.choices(
        ["announced", "misleading", "silent", "measured"], [6, 4, 7, 1]
    )[0]
    keywords = {
        "announced": [non_pii_word, pii_word],
        "misleading": [pii_word, non_pii_word],
    }.get(context, [])
    prefix = _generate_random_words(rng)
    if keywords:
        distractor = (
            f"{keywords[0]} {_generate_random_words(rng)}" if rng.random() < 0.2 else ""
        )
        prefix += (
            distractor
            + rng.choice([keywords[1], keywords[1].title()])
            + rng.choice(_KEYWORD_SEPARATORS)
        )
    units = [f" {unit} " for unit in UNITS.split()]
    suffix = rng.choice(units if context == "measured" else _VALUE_SUFFIXES)

    is_pii = context == "announced" if templates else False
    is_pii |= templates is _UNAMBIGUOUS_TEMPLATES and (
        context == "silent" or kind in ("email", "key")
    )
    spans = [{"start": len(prefix), "end": len(prefix) + len(value)}] * is_pii
    suffix = rng.choice([suffix + _generate_random_words(rng), suffix.rstrip()])
    return {"text": prefix + value + suffix, "spans": spans}


def _generate_random_words(rng: random.Random) -> str:
    lengths = [rng.randint(2, 8) for _ in range(rng.randrange(5))]
    return "".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) + " "
        for length in lengths
    )


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in template
    )
    if "??" in value:
        rotated = (value[4:] + value[:2]).replace(" ", "") + "00"
        number = int("".join(str(int(char, 36)) for char in rotated))
        return value.replace("??", f"{98 - number % 97:02}")
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("!", str(-luhn_sum % 10)).replace(
        "%", str((1 - luhn_sum) % 10)
    )
