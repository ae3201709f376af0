"""Column expressions that find candidate PII spans in text and compute features for classifying them.

Span offsets are zero-based code point positions with an exclusive end. Every pattern is possessive and
anchored to the start of a run, so matching is linear and long alphanumeric runs cannot overflow the stack.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[(](?i:dot|\.)[\])] ?| (?i:dot) )"

# Strict patterns. A match is always treated as PII if it also passes validation for its kind.
BASE_PATTERNS = (
    ("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++"),
    ("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Looser patterns by kind. Matches may overlap and are often false positives.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++(?!{_AT}{_LABEL}{_DOT}\w)",
    ),
    ("ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"),
    (
        "ip",
        r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?![0-9A-Fa-f])",
    ),
    ("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ ./-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    (
        "phone",
        r"(?:\+1[ .-]?|(?<![0-9]))(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    (
        "phone",
        r"(?:\+|(?<![0-9])0)[0-9]{1,4}(?: \([0-9]{1,4}\))?(?:[ ./-][0-9]{1,8}){1,5}(?![0-9])",
    ),
)

# Cheap prefilters: a text that fails one cannot contain a match of the listed kinds.
_PREFILTER_PATTERNS = {
    ("email",): r"@|[ \[(][Aa][Tt](?:[\])]| [\w-]++(?:\.[\w-]| ?[\[(]| [Dd][Oo][Tt] ))",
    ("ip", "card", "phone"): "[0-9]",
}

# Cue words that precede contact or payment details, and those that precede non-PII numbers and addresses.
PERSONAL_CUES = (
    "address",
    "call",
    "card",
    "cell",
    "client",
    "contact",
    "email",
    "fax",
    "ip",
    "login",
    "mail",
    "mastercard",
    "mobile",
    "paid",
    "phone",
    "reach",
    "tel",
    "visa",
    "write",
)
IMPERSONAL_CUES = (
    "build",
    "checksum",
    "commit",
    "hosted",
    "invoice",
    "isbn",
    "order",
    "part",
    "release",
    "section",
    "serial",
    "timestamp",
    "token",
    "total",
    "tracking",
    "version",
)
# The most common top-level domains.
TOP_LEVEL_DOMAINS = (
    "com",
    "de",
    "edu",
    "es",
    "fr",
    "gov",
    "info",
    "io",
    "net",
    "org",
    "uk",
)

_CONTEXT_CHARS = 32
_PART_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is reused or referenced in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_base_spans(text: Column) -> Column:
    """Return each base pattern's leftmost non-overlapping matches that pass validation for their kind."""

    def is_valid(match: Column) -> Column:
        return (
            F.when(match.kind == "ip", _has_valid_octets(match.value))
            .when(match.kind == "card", _passes_luhn(_extract_digits(match.value)))
            .when(
                match.kind == "phone",
                F.length(_extract_digits(match.value)).between(9, 15),
            )
            .otherwise(True)
        )

    return F.filter(_find_matches(text, BASE_PATTERNS), is_valid)


def find_candidates(text: Column) -> Column:
    """Return candidate spans with ``start``, ``end``, ``kind``, ``value`` and the context ``before`` and ``after``."""
    return _find_matches(text, CANDIDATE_PATTERNS)


def features(candidate: Column) -> Column:
    """Encode a candidate's format and context as a feature array of small non-negative integers."""
    value = candidate.value
    before = F.lower(candidate.before)
    digits = _extract_digits(candidate.value)
    format_features = [
        *(candidate.kind == kind for kind in PII_KINDS),
        F.length(value),
        F.length(digits),
        F.greatest(F.ascii(digits) - (ord("0") - 1), F.lit(0)),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]+", "[A-Za-z]", r"\.", "-", " ", ":", "/", "@")
        ),
        *(
            value.rlike(pattern)
            for pattern in (
                r"^\+",
                r"[\[(]",
                "::",
                r"(?i)\Wdot\W",
                "^[0-9]{5}",
                "[0-9]{4}$",
            )
        ),
        value.rlike(rf"(?i)\W(?:{'|'.join(TOP_LEVEL_DOMAINS)})$"),
        _passes_luhn(digits),
        _has_valid_octets(value),
    ]
    context_features = [
        *(
            before.rlike(pattern)
            for pattern in (r"(?:[a-z0-9]|[0-9][-./:,])\z", r"[0-9)] \z")
        ),
        *(
            candidate.after.rlike(pattern)
            for pattern in ("^(?:[A-Za-z0-9]|[-./:,][0-9])", "^ [0-9]")
        ),
        *(
            before.rlike(rf"\b(?:{'|'.join(cues)})\b")
            for cues in (PERSONAL_CUES, IMPERSONAL_CUES)
        ),
    ]
    return F.array(
        *(
            F.least(feature.cast("int"), F.lit(_CONTEXT_CHARS))
            for feature in format_features + context_features
        )
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string: double every second digit from the right, then sum all digits."""

    def digit_value(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                F.when(
                    index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    return _array_sum(F.transform(F.split(F.reverse(digits), ""), digit_value))


def _find_matches(text: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    """Return the matches of all patterns in one array. A pattern runs only if the text passes its prefilter."""

    def split_on_pattern(kind: str, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.when(F.size(values) > 0, F.split(text, pattern))
            return F.struct(
                F.lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
            )

        return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)

    prefiltered = (
        F.when(
            text.rlike(prefilter),
            F.array(
                *(
                    split_on_pattern(kind, pattern)
                    for kind, pattern in patterns
                    if kind in kinds
                )
            ),
        )
        for kinds, prefilter in _PREFILTER_PATTERNS.items()
    )
    return F.flatten(
        F.transform(F.flatten(F.array_compact(F.array(*prefiltered))), _with_offsets)
    )


def _with_offsets(parts: Column) -> Column:
    """Derive match offsets from the cumulative match and gap lengths, since Spark does not return them."""
    values, gaps = parts["values"], parts["gaps"]

    def build_match(end: Column, index: Column) -> Column:
        return F.struct(
            (end - F.length(values[index])).alias("start"),
            end.alias("end"),
            parts["kind"].alias("kind"),
            values[index].alias("value"),
            F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    offset_deltas = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return F.transform(let(offset_deltas, _running_totals), build_match)


def _running_totals(numbers: Column) -> Column:
    """Compute prefix sums, precomputing each chunk's sum to limit the cost for texts with many matches."""

    def chunk_sum(chunk_index: Column, length: Column | int) -> Column:
        return _array_sum(F.slice(numbers, chunk_index * _PART_SIZE + 1, length))

    def prefix_sums(parts: Column) -> Column:
        def prefix_sum_at(number: Column, index: Column) -> Column:
            chunk_index = (index / _PART_SIZE).cast("int")
            return _array_sum(F.slice(parts, 1, chunk_index)) + chunk_sum(
                chunk_index, index % _PART_SIZE + 1
            )

        return F.transform(numbers, prefix_sum_at)

    chunk_indices = F.sequence(F.lit(0), (F.size(numbers) / _PART_SIZE).cast("int"))
    return let(
        F.transform(
            chunk_indices, lambda chunk_index: chunk_sum(chunk_index, _PART_SIZE)
        ),
        prefix_sums,
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    return F.when(
        F.length(digits).between(12, 19), luhn_sum(digits) % 10 == 0
    ).otherwise(False)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.regexp_extract_all(value, F.lit("[0-9]+"), 0),
        lambda octet: octet.cast("double") <= 255,
    )
