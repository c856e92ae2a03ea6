"""Synthetic sentences with labelled spans for training the default PII model. None of the values are real."""

from __future__ import annotations

import random
import re
import string

from bookwarden.llm.pii_patterns import Span, extract_digits, is_card_number

# Templates per PII kind, with the span between « and ». Syntax: # is a digit, % a digit from 2 to 9, ^ a hex digit,
# § an uppercase letter, & an uppercase letter or digit, * a letter or digit, ~ a word, ` a capitalised word and
# {a|b} a choice; x<n> repeats x n times.
_PHRASE_TEMPLATES = {
    "loose_email": [
        "«~ {at|[at]|(at)|AT} ~ {dot|[dot]|(dot)|DOT} {com|org|net|de|fr|es}»",
        "«~{.~||##} {[at]|(at)|@} ~.{com|org|net|de|fr|es}»",
        "«~{.~||##}{[at]|(at)}~{.|[dot]|(dot)}{com|org|net}»",
    ],
    "loose_phone": [
        "{|call |phone: |tel. |fax }«{(%##) |%##-|%##.|1-%##-}%##{-|.}####»",
        "{call|phone:|Tel.|mobile|tél.|teléfono} «0%{#|##} {#<7>|### ####|#### ####|## ## ##}»",
        "«+{1|%#} {(%##) %##-####|%## %## ####|%##-%##-####|%# #### ####}»",
    ],
    "loose_card": [
        "{|card }«{4|5}{#<15>|### #### #### ####|###-####-####-####|###.####.####.####}»",
        "«37#<13>»",
    ],
    "ipv6": [
        "«{2001|2a02|fe80|2607}:{^<4>:^<3>:^<4>:^<4>:^<2>:^<4>:^<4>|^<3>::^<4>:^<3>:^<4>|^<4>:^<4>::^<2>}»"
    ],
    "national_id": [
        "{|SSN |SSN: |social security number }«###-##-####»",
        "{passport|ID} {number|no.|number:} «{|&}#<9>»",
    ],
    "iban": [
        "{|IBAN |IBAN: |account }«{DE|FR|ES|GB|NL}00{#<18>|#<20>|&<4>#<14>| #### #### #### #### ##}»"
    ],
    "birth_date": [
        "{born|born on|DOB:|date of birth:|birthday} «{1#/0%/19##|19##-0%-2#|2#.0%.19##|1# {May|March|June} 19##}»"
    ],
    "address": [
        "«%{#|##|###|} `{ `|} {Street|Road|Avenue|Lane|Drive|Boulevard|St|Rd|Ave}»"
    ],
    "name": ["{Mr|Mrs|Ms|Dr|Prof}{.|} «`{ `| `|}» ~", "{my|My|her|his} name is «` `»"],
    "secret": [
        "«{AKIA|ASIA}&<16>»",
        "«{ghp_*<36>|sk-*<32>|xoxb-#<11>-*<24>|AIza*<35>}»",
        "{password|passwd|Password|secret|token|api_key|apikey}{=|: | = }«{^<18>|^<32>|*<10>#|~##|*<24>}»",
        '{password|secret|token|api_key|access_token}{=|: | = }"«{^<40>|^<32>|*<12>#|*<28>}»"',
        "{DB_PASSWORD|PGPASSWORD|~_password|~Password|SECRET_KEY|~_secret|AUTH_TOKEN|~Token|~_api_key}=«{~~|``|*<14>}»",
        "«{AKIA|ASIA}§<16>»",
    ],
    "": [
        "{version|Version|v|release|section|page|table|GPL|CC BY-SA|Apache}{| | }{#|#.#|#.##.#|###|#.#.###}",
        "{in|since|on|from|until|Copyright} {19##|20##|20##-0%-1#|1#/0%/20##|1# {May|March|June} 20##|2#.0%.19##}",
        "{$|€|}{%#|%##|%,###|%##.##|% ### ###|%#<5>|%#<8>|%#<11>|0.###|1#:##|1#:##:##|%#-%#|19##-20##}",
        "{order|invoice|ISBN|ref.|item|id} {#<10>|978-#-###-#####-#|&<3>-####|#<6>|&<6>|###-###}",
        "{|tracking |serial }{4|5|#}{#<15>|#<15>|#<12>|#<17>|### #### #### ####}",
        "{commit|sha256|checksum|build|uuid} {^<7>|^<40>|^<32>|^<8>-^<4>-^<4>-^<4>-^<12>}",
        "{%#|%|%##} {`|` `|~|km|kg|years} ~",
        "{#|##} {#|##} {##|###} {#|####} ##",
        "{the|a|your|The} {password|secret|token|dot|name is} {~|`|~ ~|is ~|of the}",
        "{&#|&&##|#&|0x^^|0x#&|*<3>#|*<6>#|#*<10>|~-#|&<3>-##|#{st|nd|th|px|GB|k}}",
        "{~(~#)|~(#|~#_~|~_#|~[#]|&<4>#.&<4>#|#.##{/|+|x}#.#|~#(~)(`#|~#.~|`#}",
        "{~/##_~_~.~:#-##|~/~_~/~#.~|~.~(##)~|~.__~_~__[#|~_~_~_##|~-~-~-####.~}",
        "{@~|~ @ %#|https://~.com/~/####|~#|~##|`_#|%##.%##.9##.9##|#.#.#.#.#}",
        "{~~~~|`~~~|~```|````|~_~_~_~|~-~-~-~|~/~/~/~|§<7>_§<5>_§<6>|{~_token_~|~Password`|secret_~|TOKEN_§<5>} ~ ~}",
    ],
}

KINDS = tuple(kind for kind in _PHRASE_TEMPLATES if kind)

_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "§": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_COMMON_WORDS = (
    "the a at in of on is to and for with de la el en der die und le et".split()
)


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def generate_synthetic_examples(
    count: int = 2_400, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate sentences of filler words around one or two templated phrases, many of which are hard negatives."""
    rng, examples = random.Random(seed), []
    kinds = [*KINDS, "secret", "secret", "loose_phone", *[""] * 12]
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for kind in rng.choices(kinds, k=rng.choice([1, 1, 2])):
            prefix, value, suffix = [
                *re.split(
                    "[«»]", _expand_template(rng.choice(_PHRASE_TEMPLATES[kind]), rng)
                ),
                "",
                "",
            ][:3]
            text += prefix if kind else _with_check_digits(kind, prefix)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                _with_check_digits(kind, value)
                + suffix
                + rng.choice([" ", " ", " ", ". ", ", ", "\n", "!! "])
            )
        examples.append((text + _generate_filler(rng), spans))
    return examples


def _word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bcdfghlmnprstvz") + rng.choice("aeiouaeioué")
        for _ in range(rng.randint(1, 4))
    )
    return "".join(syllables) + rng.choice(["", "n", "r", "s"])


def _generate_filler(rng: random.Random) -> str:
    words = [
        rng.choice([_word(rng), rng.choice(_COMMON_WORDS)])
        for _ in range(rng.randint(0, 4))
    ]
    case_funcs = [str, str, str, str, str.title, str.upper]
    separators = [" "] * 8 + [", ", ". ", " | ", "$$$ "]
    return "".join(
        rng.choice(case_funcs)(word) + rng.choice(separators) for word in words
    )


def _expand_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        return _word(rng).title() if match[0] == "`" else _word(rng)

    while "{" in template:
        template = re.sub(
            r"\{([^{}]*)\}", lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub(
        r"[#%^§&*~`]",
        expand_placeholder,
        re.sub(r"(.)<(\d+)>", lambda match: match[1] * int(match[2]), template),
    )


def _with_check_digits(kind: str, value: str) -> str:
    """Return the value with valid check digits. Drop a negative example that happens to be a valid card number."""
    if kind == "loose_card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if is_card_number(extract_digits(value[:-1] + digit))
        )
    if not kind and is_card_number(extract_digits(value)):
        return ""
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value
