"""Synthetic PII training data for when no labeled data is available. All addresses and numbers are made up.

Each example embeds one or two consecutive values, each either PII or a hard negative, in a short context.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.llm.pii_candidates import (
    IMPERSONAL_CUES,
    PERSONAL_CUES,
    TOP_LEVEL_DOMAINS,
    let,
    luhn_sum,
)

# Templates by kind. Uppercase letters are placeholders: D = digit, N = digit from 2 to 9, H = hex digit,
# B = number up to 255, W = word, T = top-level domain, L = valid Luhn check digit, X = invalid check digit.
FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.DD@WD.W.T",
        "W_W@W.W",
        "W @ W.T",
        "W.W [at] W [dot] T",
        "W(at)W(dot)T",
        "W[at]W.T",
        "W (at) W.T",
        "W at W dot T",
        "W.W at W dot W dot T",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B.B.D.B",
        "B[.]B[.]B[.]B",
        "B dot B dot B dot B",
        "2HHH:HHH::HHHH:HH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "2HHH:HHH:HHHH:H:H:HHHH:HHH:HHHH",
        "fe80::HHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4DDDDDDDDDDDDDDL",
        "5DDDDDDDDDDDDDDL",
        "37DDDDDDDDDDDDL",
        "4DDD DDDD DDDD DDDL",
        "5DDD-DDDD-DDDD-DDDL",
        "4DDD.DDDD.DDDD.DDDL",
        "6011/DDDD/DDDD/DDDL",
        "34DD DDDDDD DDDDL",
    ),
    "phone": (
        "+1 (DDD) DDD-DDDD",
        "+1-NDD-NDD-DDDD",
        "(NDD) NDD-DDDD",
        "NDD-NDD-DDDD",
        "NDD.NDD.DDDD",
        "+ND DD DDDD DDDD",
        "+ND D DD DD DD DD",
        "+ND DDD/DDDDDDD",
        "0ND DDDD DDDD",
        "0N DD DD DD DD",
        "0NDD DDDDDDD",
    ),
}
HARD_NEGATIVE_FORMATS = (
    "W at W.W",
    "W at W.T",
    "W at www.W.T",
    "W at W dot W",
    "W at D.DD",
    "W @ DD.DD",
    "D.D.DD.DDD.D",
    "vD.DD.D.D",
    "DD.NDD.9DD.DDD",
    "DD:DD:DD",
    "HH:HH:HH:HH:HH:HH",
    "DDDDDDDDDDDDDDDX",
    "4DDDDDDDDDDDDDDX",
    "1DDDDDDDDDDDX",
    "DDDD DDDD DDDD DDDX",
    "NDDD-DDDD-DDDD-DDDX",
    "19DD 19DD 20DD 20DX",
    "HHHaDDDDDDDDDDfHHH",
    "HHcDDDDDDDDDDDDDDLeHH",
    "DDDDDDDDDDbHHHH",
    "HHHHdDDDDDDDDDD",
    "D.DDDDDDDDDDDDDDL",
    "D.DDDDDDDDDD",
    "1DDDDDDDDD",
    "20DD-0N-DD",
    "0N/DD/20DD",
    "0N.0N.19DD",
    "0N-DD-20DD DD:DD",
    "0N DD",
    "+DD.DD",
    "+D DDD DDD",
    "978-0-DDD-DDDDD-D",
    "NDD DDD DDD,DD",
)
# Formats that may or may not be PII, depending on the preceding cue word.
AMBIGUOUS_FORMATS = (
    ("phone", "NDDNDDDDDD"),
    ("phone", "NDD NDD DDDD"),
    ("ip", "D.D.DD.D"),
)

_PREFIXES = ("", "W W ", "W, ", "W. ", "W\n", "W (", 'W = "', "W | ", "W at ")
_CUE_SEPARATORS = (" ", ": ", " W ", " W at ", " no. ", " is ")
_SUFFIXES = ("", " W W", ". W", ", W", "\nW", ") W", '" W', " | W", "!")


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` labeled with its PII ``spans`` (``start``, ``end``, ``kind``)."""
    positives = [
        (kind, template)
        for kind, templates in FORMATS.items()
        for template in templates
    ]
    hard_negatives = [("", template) for template in HARD_NEGATIVE_FORMATS]
    unambiguous = positives + hard_negatives
    # Cue words affect the label only for ambiguous formats.
    scenarios = [
        (_PREFIXES, unambiguous),
        (_PREFIXES, unambiguous),
        (
            [cue + sep for cue in PERSONAL_CUES for sep in _CUE_SEPARATORS],
            unambiguous + 3 * [*AMBIGUOUS_FORMATS],
        ),
        (
            [cue + sep for cue in IMPERSONAL_CUES for sep in _CUE_SEPARATORS],
            unambiguous,
        ),
    ]
    ambiguous_negatives = [("", template) for _, template in AMBIGUOUS_FORMATS]

    def row_hash(*salt: Column | str) -> Column:
        return F.xxhash64("id", F.lit(seed), *map(F.lit, salt))

    def by_scenario(options: Sequence[Column]) -> Column:
        return F.array(*options)[F.pmod(row_hash("setting"), F.lit(len(options)))]

    first = by_scenario(
        [
            _pick_format(
                formats + ambiguous_negatives * (formats is unambiguous),
                row_hash("first"),
            )
            for _, formats in scenarios
        ]
    )
    # One in five examples has a second value immediately after the first.
    second = F.when(
        F.pmod(row_hash("pair"), F.lit(5)) == 0,
        _pick_format(unambiguous, row_hash("second")),
    )
    prefix = by_scenario(
        [_pick(prefixes, row_hash("before")) for prefixes, _ in scenarios]
    )
    sampled = spark.range(count).select(
        "id", prefix.alias("before"), first.alias("first"), second.alias("second")
    )

    templates = F.array(
        "before",
        F.col("first")[1],
        F.col("second")[1],
        _pick(_SUFFIXES, row_hash("after")),
    )
    filled = F.transform(
        templates, lambda template, index: _fill_template(template, row_hash(index))
    )
    kinds = F.array(F.col("first")[0], F.col("second")[0])
    return sampled.select(
        F.inline(F.array(let(filled, lambda parts: _build_example(parts, kinds))))
    )


def _build_example(parts: Column, kinds: Column) -> Column:
    prefix, first, second, suffix = (parts[index] for index in range(4))
    starts = (F.length(prefix), F.length(prefix) + F.length(first) + 1)
    spans = (
        F.struct(
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            kinds[index].alias("kind"),
        )
        for index, (start, value) in enumerate(zip(starts, (first, second)))
    )
    text = F.concat(prefix, F.concat_ws(" ", first, second), suffix)
    return F.struct(
        text.alias("text"),
        F.filter(F.array(*spans), lambda span: span.kind != "").alias("spans"),
    )


def _pick(options: Sequence[str], hash_value: Column) -> Column:
    return F.split(F.lit("\t".join(options)), "\t")[
        F.pmod(hash_value, F.lit(len(options)))
    ]


def _pick_format(options: Sequence[tuple[str, str]], hash_value: Column) -> Column:
    return F.split(
        _pick([f"{kind};{template}" for kind, template in options], hash_value), ";"
    )


def _fill_template(template: Column, hash_value: Column) -> Column:
    def fill_placeholder(symbol: Column, index: Column) -> Column:
        symbol_hash = F.xxhash64(hash_value, index)
        letters = F.translate(
            F.lower(F.conv(F.hex(symbol_hash), 16, 26)), "0123456789", "qrstuvwxyz"
        )
        return (
            F.when(symbol == "D", _pick("0123456789", symbol_hash))
            .when(symbol == "N", _pick("23456789", symbol_hash))
            .when(symbol == "H", _pick("0123456789abcdef", symbol_hash))
            .when(symbol == "B", F.pmod(symbol_hash, F.lit(256)).cast("string"))
            .when(
                symbol == "W",
                F.right(letters, (F.pmod(symbol_hash, F.lit(7)) + 2).cast("int")),
            )
            .when(symbol == "T", _pick(TOP_LEVEL_DOMAINS, symbol_hash))
            .otherwise(symbol)
        )

    def fill_check_digit(text: Column) -> Column:
        digits = F.regexp_replace(
            F.regexp_extract(text, "([-0-9 ./]*)[LX]", 1), r"\D", ""
        )
        luhn_complement = -luhn_sum(F.concat(digits, F.lit("0")))
        error = F.when(text.contains("X"), 1 + F.pmod(hash_value, F.lit(9))).otherwise(
            0
        )
        return F.regexp_replace(
            text,
            F.lit("[LX]"),
            F.pmod(luhn_complement + error, F.lit(10)).cast("string"),
        )

    return let(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )
