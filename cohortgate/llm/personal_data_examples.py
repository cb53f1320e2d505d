"""A small labelled table to start the personal data tagger from. Everything in it is made up.

In the forms below ``#`` is a digit, ``%`` a number up to 255, ``~`` an invented word, ``^`` one
with a capital, ``<`` a common given name, ``>`` a capitalised word that names no person, ``*``
hexadecimal noise, and ``{}`` encloses the part that is personal data.
"""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LABELLED_TEXTS_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
N_EXAMPLES = 6000

_PII_TEMPLATES = {
    "email": (
        "{~@~.com}; {~.##@~#.~.org}; {~_~@~.~}; {~ at ~ dot com}; {~.~ at ~ dot org};"
        " {~ [at] ~ [dot] net}; {~(at)~.com}; {~[at]~.org}"
    ),
    "ip": "{%.%.%.%}; host {%.%.%.%}",
    "card": "{4###############}; {#### #### #### ####}; {####-####-####-####}; {3##############}",
    "phone": (
        "{+1 (###) ###-####}; {+## ## #### ####}; {(###) ###-####}; {###-###-####};"
        " {###.###.####}; call {### ### ####}; Tel: {0### #######}; phone {0# ## ## ## ##};"
        " {07### ######}; on {0#### ######}; {0### ### ####}; {0## #### ####}; {0# ## ## ## ##}"
    ),
    "name": (
        "Mr. {^ ^}; Mrs. {^}; Ms. {^ ^}; Dr. {^ ^}; Dr {^}; Prof. {^ ^}; Herr {^ ^}; Frau {^};"
        " Madame {^ ^}; Monsieur {^}; Señor {^ ^}; Señora {^}; my name is {^ ^}; Name: {^ ^};"
        " Dear {^},; signed by {^ ^}; Dr. {< ^ ^ ^}; Mr {< ^-^}; Mrs {< de ^}; Name: {< ^};"
        " Hi {<},; Dear {<},; {< J. ^}; {< O'^}; {< van ^}; {< < ^}; contact {< ^}; {< ^} was;"
        " {< ^} and {< ^}; by {< ^}, {< ^} and {< ^}; from {< ^} to {< ^}; {< ^}; {< ^}; {< ^};"
        " Professor {< ^}; Professor {^}; Doctor {< ^}; Miss {< ^}"
    ),
    "address": (
        "{% ^ Street}; {% ^ ^ Road}; {#### ^ Avenue}; lives at {% ^ Lane}; {% rue ^};"
        " {^ Straße %}; {Calle ^ %}; {% ^ St}; {% > St}; {% ^ Rd}; {#### ^ Ave}; {% ^ Drive};"
        " {% ^ Close}; {% > Road}; {% ^ Lane}"
    ),
    "birthdate": (
        "born {##/##/19##}; born on {19##-##-##}; DOB: {##/##/19##}; date of birth: {19##-##-##};"
        " geboren am {##.##.19##}; born {# March 19##}; nacido el {##/##/19##}"
    ),
    "identifier": "{###-##-####}; SSN {#########}; NHS number {### ### ####}; passport {X########}",
}
_HARD_NEGATIVE_TEMPLATES = (
    "version #.; version #.#.#; CC BY-NC #.0.; 20##-##-##; on ##/##/20##; ##:##:##; $###.##; %;"
    " ####; ######; #,###,###; pages ###-###; (19##); 19##-20##; ISBN 978-#-###-#####-#;"
    ' order #########; *; id=*; key = "*"; ^ ^; the ^ ^ ^; ^ ^ License, Version #.0; % ~; % ^;'
    " at ~ ~; ~.com; ~/~; ~-~; [~]; (~); ~: ^; Copyright (c) 20## ^ ^.; ~ | ~ | ^ |; ~!! ~!!;"
    " ~...; ~&&& ~$$$; is ^; by ^; ~ 19##-##-##; of 20##-##-##; on 20##-##-##; ^: 20##-##-##;"
    " ##/##/19##; am ##.##.20##; # March 20##; ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^; ~ at. ~ at. ~.;"
    " Dear >,; Dear >; Dear > >,; Name: ^ >; Name: > >; ^ >; > ^; the ^ > >; Hi >,; % > >; St ^;"
    " < ~ ~; San < >; ##### ######; ## ### ###"
)
# Common given names in several languages. A capitalised word following one is treated as a surname.
_GIVEN_NAMES = """
    Aisha Alexander Alice Amelia Andrea Andrew Anna Anne Antonio Barbara Camille Carlos Carmen
    Catherine Charles Charlotte Chloe Christopher Claire Daniel David Diego Elena Elizabeth Emily
    Emma Eva Fatima Francesco François George Giulia Hannah Hans Helen Henry Hiroshi Isabel Ivan
    Jack James Jane Javier Jean Jennifer Jessica John Jorge Joseph José Juan Julia Jürgen Karen
    Klaus Laura Linda Lisa Lucas Lucía Luis Lukas Manuel Marco Margaret Maria Marie Mary María
    Matthew Michael Miguel Mohammed Monika Nicolas Olga Oliver Olivia Omar Patricia Paul Pedro Peter
    Pierre Priya Rachel Rahul Richard Robert Sabine Sarah Sofia Sophie Stefan Stephen Susan Thomas
    Ursula William Wolfgang
""".split()
# Words that are often capitalised, including after "Dear" or "Name:", but are not person names.
_NON_NAME_WORDS = """
    All Bank Client College Colleagues Company Customer Database Editor Everyone Friends Group High
    Hospital Kernel Library Madam Main Manager Member Model Network New Office Park Project Reader
    Report School Server Service Sir Support System Team University User
""".split()
_COMMON_WORDS = (
    "the of and to in a is was at on by for with from it my name street road call number dot born"
    " der die und am von le la de et en el los que"
)
_SYLLABLES = [
    consonant + vowel for consonant in "bcdfghklmnprstvwz" for vowel in "aeiouéö"
]


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "%": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "~": lambda: _generate_word(rng),
        "^": lambda: _generate_word(rng).capitalize(),
        "<": lambda: rng.choice(_GIVEN_NAMES),
        ">": lambda: rng.choice(_NON_NAME_WORDS),
        "*": lambda: format(rng.getrandbits(80), rng.choice("xX")),
    }
    return re.sub(r"[#%~^<>*]", lambda match: generators[match[0]](), template)


def _generate_prose(rng: Random) -> str:
    words = [
        rng.choice(_COMMON_WORDS.split()) if rng.random() < 0.3 else _generate_word(rng)
        for _ in range(rng.randint(1, 4))
    ]
    apply_case = rng.choices([str.lower, str.capitalize, str.upper], [12, 7, 1])[0]
    return apply_case(" ".join(words)) + rng.choice(["", "", "", ",", ".", "."])


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    n_segments = rng.randint(1, 8)
    segment_types = rng.choices(
        ["prose", "lookalike", "personal"], [5, 3, 3], k=n_segments
    )
    for position, segment_type in enumerate(segment_types, 1):
        if segment_type == "prose":
            text += _generate_prose(rng)
        elif segment_type == "lookalike":
            text += _fill_template(
                rng.choice(_HARD_NEGATIVE_TEMPLATES.split("; ")), rng
            )
        else:
            [kind] = rng.choices(
                list(_PII_TEMPLATES),
                [templates.count(";") + 3 for templates in _PII_TEMPLATES.values()],
            )
            template = rng.choice(_PII_TEMPLATES[kind].split("; "))
            *parts, suffix = re.split("[{}]", _fill_template(template, rng))
            for prefix, value in zip(parts[::2], parts[1::2]):
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value
            # Only punctuation or a lowercase word can mark the end of a name.
            trailing_word = (
                f" {rng.choice(_COMMON_WORDS.split())}" if kind == "name" else ""
            )
            text += suffix or rng.choice(
                [trailing_word, trailing_word, trailing_word, ",", "."]
            ) * (position < n_segments)
        text += " "
    return text.rstrip(), spans


def generate_synthetic_examples(
    count: int = N_EXAMPLES, seed: int = 0
) -> list[tuple[str, list]]:
    """Lines of invented prose with personal data and things that only look like it."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def build_seed_examples(spark: SparkSession) -> DataFrame:
    """Return the examples as a DataFrame that users can extend with their own labelled texts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(LABELLED_TEXTS_SCHEMA))
    return spark.createDataFrame(
        pa.table(list(zip(*generate_synthetic_examples())), schema=arrow_schema)
    )
