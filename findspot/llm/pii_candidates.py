"""Generate candidate PII spans and their format and context features, using built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The first four kinds also have a strict form, which is redacted regardless of the model's score.
KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of ``pattern``, using the ``hint`` regex to prefilter texts."""

    kind: str
    pattern: str
    hint: str
    strict: bool = False


# Lookbehinds and possessive quantifiers do not change what the strict patterns match. They keep the search linear
# and the stack depth bounded on texts with very long runs of letters or digits. Numbers that are too short for a
# card or phone number never become candidates, since numeric tables are full of them.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        strict=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", strict=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", "[0-9]", strict=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", strict=True),
    CandidateGenerator(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++(?:@| @ | ?[\[(](?i:at)[\])] ?)"
        r"[\p{L}\d-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?| dot )[\p{L}\d-]++)*+",
        r"[@\[(]",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}+::?){2,7}+[0-9A-Fa-f]{1,4}+(?!\w)", ":"
    ),
    CandidateGenerator(
        "card", r"(?<!\d)\d{4}[ .-]?\d{4,6}[ .-]?\d{4,5}(?:[ .-]?\d{4})?(?!\d)", "[0-9]"
    ),
    CandidateGenerator(
        "phone",
        r"[+(\d](?<![\w+].)(?=[\d() ./-]{6})\d{0,15}+(?:(?:\)?[ ./-]\(?|[()])\d{1,10}+){0,6}+(?<=\d)",
        "[0-9]",
    ),
    CandidateGenerator(
        "national_id", r"\d(?<!\w.)\d{2}[ -]?\d{2}[ -]?\d{4}(?!\w)", "[0-9]"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?\d{1,3})?(?!\w)",
        "[0-9]",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+=*+", "[0-9]"
    ),
)

# Keywords before a span that indicate either a kind of PII or a non-PII number.
_CONTEXT_PATTERNS = {
    "after_mail_word": "mail|contact|write|reach|kontakt|correo|courriel",
    "after_network_word": "ip|host|client|address|adresse|login",
    "after_card_word": "card|visa|amex|karte|carte|tarjeta|paid",
    "after_phone_word": "phone|tel|tél|call|mobil|fax|cell|móvil|handy",
    "after_identity_word": "ssn|social|passport|tax|identity",
    "after_bank_word": "iban|account|konto|compte|cuenta|bank|transfer",
    "after_secret_word": "token|key|secret|passw|bearer|auth|api",
    "after_reference_word": "order|invoice|isbn|serial|tracking|ticket|part|item|ref|build|version|batch|model",
    "after_checksum_word": "commit|sha|md5|checksum|hash|digest|revision|file",
    "after_quantity_word": "total|about|population|price|sum|time|date|pages|scores|years|values",
}
_UNITS_PATTERN = "usd|eur|dollars|euros|km|kg|bytes|ms|people|units|times|views"

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def generate_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per candidate span in ``doc_id, text``, with its ``kind``, ``strict``, ``value`` and context.

    ``start`` and ``end`` are code point offsets, and ``byte_start`` and ``byte_end`` are UTF-8 byte offsets. They are
    running sums over the matches and the gaps between them, so only candidates are shuffled, not texts.
    """
    hints = list(dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS))
    hint_columns = {hint: f"hint_{index}" for index, hint in enumerate(hints)}
    rows = documents.select(
        "doc_id",
        "text",
        *(F.col("text").rlike(hint).alias(name) for hint, name in hint_columns.items()),
    )

    def find_matches(generator: CandidateGenerator) -> Column:
        def with_gaps(values: Column) -> Column:
            matches_and_gaps = F.struct(
                values.alias("values"), F.split("text", generator.pattern).alias("gaps")
            )
            return F.when(F.size(values) > 0, matches_and_gaps)

        matches = F.regexp_extract_all("text", F.lit(generator.pattern), 0)
        return F.when(
            F.col(hint_columns[generator.hint]),
            F.transform(F.array(matches), with_gaps)[0],
        )

    rows = rows.select(
        "doc_id",
        F.posexplode(F.array(*map(find_matches, CANDIDATE_GENERATORS))).alias(
            "generator", "found"
        ),
    )
    match_sql = f"""struct(
        number, value,
        char_length(found.gaps[number]) + char_length(value) AS chars,
        octet_length(found.gaps[number]) + octet_length(value) AS bytes,
        right(found.gaps[number], {_CONTEXT_CHARS}) AS before,
        left(found.gaps[number + 1], {_CONTEXT_CHARS}) AS after)"""
    rows = rows.selectExpr(
        "doc_id",
        "generator",
        f"inline(transform(found.values, (value, number) -> {match_sql}))",
    )

    running_window = Window.partitionBy("doc_id", "generator").orderBy("number")
    end = F.sum("chars").over(running_window)
    byte_end = F.sum("bytes").over(running_window)
    return rows.repartition("doc_id").select(
        "doc_id",
        F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            F.col("generator")
        ].alias("kind"),
        F.lit([generator.strict for generator in CANDIDATE_GENERATORS])[
            F.col("generator")
        ].alias("strict"),
        (end - F.char_length("value")).alias("start"),
        end.alias("end"),
        (byte_end - F.octet_length("value")).alias("byte_start"),
        byte_end.alias("byte_end"),
        "value",
        "before",
        "after",
    )


def _keep_characters(char_class: str) -> Column:
    return F.regexp_replace("value", f"[^{char_class}]+", "")


def _is_card_number() -> Column:
    """Check that ``value`` has 13 to 19 digits and passes the Luhn check, which doubles every second digit from the right."""
    digits = F.lpad(_keep_characters("0-9"), 20, "0")
    doubled = F.translate(
        F.regexp_replace(digits, "(.).", "$1"), "0123456789", "0246813579"
    )
    weighted = F.split(F.concat(doubled, F.regexp_replace(digits, ".(.)", "$1")), "")
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, digit: acc + F.ascii(digit) % 16
    )
    return F.when(
        F.length(_keep_characters("0-9")).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def is_valid_candidate() -> Column:
    """Return whether a strict candidate passes the validation for its kind."""
    kind = F.col("kind")
    return (
        F.when(
            kind == "ip",
            F.col("value").rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        )
        .when(kind == "card", _is_card_number())
        .when(kind == "phone", F.length(_keep_characters("0-9")).between(9, 15))
        .otherwise(True)
    )


def features() -> dict[str, Column]:
    """Return a candidate's model features as double columns, keyed by name."""
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")
    feature_columns = {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "n_chars": F.length(value),
        "n_digits": F.length(_keep_characters("0-9")),
        "n_small": F.length(_keep_characters("a-z")),
        "n_capitals": F.length(_keep_characters("A-Z")),
        "n_dots": F.length(_keep_characters(".")),
        "n_dashes": F.length(_keep_characters("-")),
        "n_blanks": F.length(_keep_characters(" ")),
        "n_colons": F.length(_keep_characters(":")),
        "n_slashes": F.length(_keep_characters("/")),
        "n_digit_runs": F.regexp_count(value, F.lit("[0-9]+")),
        "first_run": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_run": F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        "opens_with_plus": value.startswith("+"),
        "opens_with_zero": value.rlike(r"^\(?0"),
        "has_brackets": value.rlike(r"[)\]]"),
        "passes_luhn": _is_card_number(),
        "looks_like_date": value.rlike(
            r"^(?:(?:19|20)\d\d[-/. ]\d\d|\d\d?[-/.]\d\d?[-/.](?:19|20)\d\d)"
        ),
        "ends_with_domain": value.rlike(r"(?i)(?:\.|dot\W{1,2})[a-z]{2,6}$"),
        "touches_before": before.rlike(r"[\w/#$€_-]$|\d[.,:]$"),
        "touches_after": after.rlike(r"^[\w/%_-]|^[.,:]\d"),
        "before_unit": after.rlike(rf"^ ?(?:{_UNITS_PATTERN})\b"),
        **{
            name: before.rlike(rf"\b(?:{keywords})\w{{0,6}}(?:\W+\w{{1,6}})?\W*$")
            for name, keywords in _CONTEXT_PATTERNS.items()
        },
    }
    return {name: column.cast("double") for name, column in feature_columns.items()}
