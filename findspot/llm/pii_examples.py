"""Generate synthetic annotated sentences for training the PII model when no annotated corpus is available."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.functions.literals import array_literal

# Each placeholder in a format is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "!": "123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "0123456789abcdef",
    "*": "0123456789abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}

_FILLER_BEFORE = [
    "",
    "~~~~ ~~ ~~~~~~ ",
    "~~~~~. ",
    "~~~, ~~~~~~~ ",
    "~~~~~~\n",
    "~~~~ of the ",
]
_FILLER_AFTER = [
    "",
    " ~~~ ~~~~~~",
    ". ^~~~ ~~",
    ", ~~~~~ ~~~",
    "\n^~~~~",
    " and ~~~~~~",
]
_REFERENCE_PREFIXES = [
    "order no. ",
    "Invoice ",
    "tracking number: ",
    "serial ",
    "ticket ",
    "part number ",
    "ref: ",
    "batch ",
]
_QUANTITY_PREFIXES = [
    "a total of ",
    "population: ",
    "about ",
    "timestamp ",
    "the sum is ",
    "values ",
]
_CHECKSUM_PREFIXES = [
    "commit ",
    "sha256: ",
    "md5 = ",
    "checksum ",
    "revision ",
    "the file ",
]
_PHONE_PREFIXES = [
    "call ",
    "phone: ",
    "Tel. ",
    "mobile ",
    "fax number ",
    "call me at ",
    "tél : ",
]
_SECRET_PREFIXES = [
    'token = "',
    "api_key=",
    "secret: ",
    "password: ",
    "Bearer ",
    "auth key '",
]

# Pipe-separated formats for card-like numbers and hashes. Whether they are PII depends on the preceding text.
_SIXTEEN_DIGIT_FORMATS = "################|#### #### #### ####|####-####-####-####"
_HEX_FORMATS = "|".join("&" * length for length in (32, 40, 64))


class _ExampleTemplate(NamedTuple):
    """Pipe-separated value formats for a ``kind``. A kind of None marks hard negatives, which only resemble PII."""

    kind: str | None
    formats: str
    before: list[str]
    after: list[str] = _FILLER_AFTER


_EXAMPLE_TEMPLATES = [
    _ExampleTemplate(
        "email",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~~~.org|~~~~## @ ~~~~.net|~~~~~(at)~~~~ dot de|"
        "~~é~~.##@~~~~#.~~~~~~~.com|ñ~~ü~@~~~~~~.es|~~~~~~~.~~~~~~~~@~~~~~.org|~~@~~~.io",
        [*_FILLER_BEFORE, "email: ", "contact ", "write to "],
    ),
    _ExampleTemplate(
        None,
        "~~~~ @ ~~~~|## @ #.##|~~~~~@#.##.#|~~~~~~@~~~~|~~~~ (at) ~~~~~",
        _FILLER_BEFORE,
    ),
    _ExampleTemplate(
        "ip",
        "2###:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&|2###:&&&::&&&&:&&&|fe80::&&&&:&&&&:&&&&:&&&&|2###:d&&:&&::#",
        [*_FILLER_BEFORE, "client ", "IP address "],
    ),
    _ExampleTemplate(
        None, "##:##:##|#:##:##|#:#:#|##:##:##:##|a:b:c", [*_FILLER_BEFORE, "time "]
    ),
    _ExampleTemplate(
        "card",
        f"{_SIXTEEN_DIGIT_FORMATS}|3### ###### #####|####.####.####.####",
        [*_FILLER_BEFORE, "card number: ", "Visa ", "paid with "],
    ),
    _ExampleTemplate(
        None, _SIXTEEN_DIGIT_FORMATS, _REFERENCE_PREFIXES + _QUANTITY_PREFIXES
    ),
    _ExampleTemplate(
        None,
        "0.################|~~~_################|############|#############|##############",
        _FILLER_BEFORE,
    ),
    _ExampleTemplate(
        "phone",
        "(!##) ###-####|!##-###-####|!##.###.####|0# ## ## ## ##|0### #######|0##/#######|"
        "+## ### ### ###|+# (!##) ###-####|+###########|00## ## #### ####|0#### ######",
        _FILLER_BEFORE + _PHONE_PREFIXES,
    ),
    _ExampleTemplate("phone", "!##-####|!#########|!## ### ###", _PHONE_PREFIXES),
    _ExampleTemplate(
        None,
        "#|##|###|####|#####|#######|!########|!#########|#.#|##.##|#.#####|#.##.#|"
        "19##-20##|20##-0#-1#|1#.0#.20##|0#/1#/19##|20##-0#-2# 1#|! ### ###|!# ### ### ###|"
        "!.###.###|##-##|###-###|(19##)|(##)|+##|+#.#|# # # # #|!# ## ## ##|#/#|"
        "978-#-###-#####-#|!##.###.##.###|!#.##.#.##|!#.###.###.##|!##.#.##.###",
        [*_FILLER_BEFORE, *_FILLER_BEFORE, "version ", "pages ", *_QUANTITY_PREFIXES],
        [*_FILLER_AFTER, " km", " people", " USD", "%"],
    ),
    _ExampleTemplate(
        None, "!##-###-####|0### #######|###-##-####", _REFERENCE_PREFIXES
    ),
    _ExampleTemplate(
        "national_id", "###-##-####", [*_FILLER_BEFORE, "SSN: ", "social security "]
    ),
    _ExampleTemplate(
        "national_id", "#########|### ## ####", ["SSN ", "tax id: ", "passport no. "]
    ),
    _ExampleTemplate(
        "iban",
        "^^## #### #### #### #### ##|^^##^^^^##############|^^## #### #### #### #### #### ###|^^######################",
        [*_FILLER_BEFORE, "IBAN: ", "account "],
    ),
    _ExampleTemplate(
        None,
        "^^##^^^^####|^^## ^^^^ ^^^^|^^##########",
        _FILLER_BEFORE + _REFERENCE_PREFIXES,
    ),
    _ExampleTemplate(
        "secret",
        f"{_HEX_FORMATS}|{'*' * 24}|{'*' * 40}",
        _SECRET_PREFIXES,
        [*_FILLER_AFTER, '" ~~~~', "'"],
    ),
    _ExampleTemplate(
        "secret",
        f"~~_~~~~_{'*' * 24}|~~~_{'*' * 36}|^^^^^#^^^#^^^^##^^^^",
        _FILLER_BEFORE + _SECRET_PREFIXES,
    ),
    _ExampleTemplate(None, _HEX_FORMATS, _CHECKSUM_PREFIXES + _FILLER_BEFORE),
    _ExampleTemplate(
        None,
        f"~~~~~-~~~~~~-~~~~-20##|~~~/~~~~~~/20##/##/~~~~~~|~~~~~~~_~~~~~~~~_~~~_v#|{'~' * 20}#|{'#' * 24}",
        _FILLER_BEFORE,
    ),
]


def _choose_by_hash(choices: Column, size: Column, *salts: Column) -> Column:
    return choices[F.pmod(F.xxhash64("doc_id", *salts), size).cast("int")]


def _fill_template(part: str, seed: int) -> Column:
    """Pick one of the template's formats for the given sentence part and fill in its placeholders."""
    salt = F.lit(f"{part} {seed}")

    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = (
            F.when(
                char == placeholder,
                _choose_by_hash(
                    F.split(F.lit(alphabet), ""), F.lit(len(alphabet)), salt, position
                ),
            )
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        )
        return F.coalesce(*replacements, char)

    formats = F.col("case")[part]
    return F.array_join(
        F.transform(
            F.split(_choose_by_hash(formats, F.size(formats), salt), ""),
            fill_placeholder,
        ),
        "",
    ).alias(part)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``doc_id, text, spans``: short texts with one random value each, annotated as a span if it is PII."""
    templates = [
        template._asdict() | {"formats": [fmt]}
        for template in _EXAMPLE_TEMPLATES
        for fmt in template.formats.split("|")
    ]
    parts = ("before", "formats", "after")
    template_array = array_literal(
        templates,
        f"array<struct<kind string, {', '.join(f'{part} array<string>' for part in parts)}>>",
    )
    rows = (
        spark.range(count)
        .toDF("doc_id")
        .withColumn(
            "case", template_array[(F.col("doc_id") % len(templates)).cast("int")]
        )
    )
    rows = rows.select(
        "doc_id", "case.kind", *(_fill_template(part, seed) for part in parts)
    )
    span_sql = "struct(kind, length(before) AS start, length(before || value) AS `end`)"
    return rows.withColumnRenamed("formats", "value").selectExpr(
        "doc_id",
        "before || value || after AS text",
        f"IF(kind IS NULL, array(), array({span_sql})) AS spans",
    )
