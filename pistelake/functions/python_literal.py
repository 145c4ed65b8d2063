"""Convert between JSON and the Python dict literals used to store results in bronze.

The two formats are nearly identical, so the input is tokenised into long spans that pass through unchanged
and occasional tokens that need rewriting. String literals are never split, so keywords such as ``None``
inside a name are preserved. All regex quantifiers are possessive, so matching takes linear time and
constant stack space regardless of input length.

All ``repr`` output is supported, as are numeric keys and trailing commas. Source-only syntax (comments,
triple quotes, raw strings, hexadecimal numbers, named escapes) is treated as malformed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pistelake.functions.arrays import let
from pistelake.functions.json_values import parse_object

# Allow single quotes in Spark's JSON parser to avoid rewriting every string.
_RELAXED_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
}
_INVALID_JSON_MARKER = "!"

_LITERAL_TOKEN = "(?s)" + "|".join(
    [
        # A span of punctuation, integers and strings without escapes.
        r"""(?:'[^'\\\n\r]*+'|[ :}\]]++|,(?!\s*+[}\]])|[{\[]\s*+,?|"[^"\\\n\r]*+"|-?\d++(?=[,}\]])|\s)++""",
        # A string with escapes.
        r"""'(?:[^'\\\n\r]|\\.)*+'|"(?:[^"\\\n\r]|\\.)*+\"""",
        # An unquoted word or number, including the colon if it is a key.
        r"[\w.+-]++(?:\s*+:)?",
        # A trailing comma.
        r",\s*+[}\]]",
        # Anything else, such as an unterminated string, invalidates the rest of the input.
        r".++",
    ]
)
_STRING_PIECE = r"(?s)[^\\]++|\\(?:x\p{XDigit}{2}|U\p{XDigit}{8}|[0-7]{1,3}|.)"
_JSON_TOKEN = r"""(?:"[^"\\]*+"|[^"tfn]++)++|"(?:[^"\\]|\\.)*+"|true|false|null"""

# Legacy repair rules as (pattern, replacement) pairs, applied in order.
_LEGACY_RULES = (
    ("'detailedResults': ?True", "'detailedResults': true"),
    ("'detailedResults': ?False", "'detailedResults': false"),
    ("None", "null"),
)


def parse_dict(literal: Column) -> Column:
    """Parse a dict literal into a map of top-level keys to compact JSON values, preserving source order.

    Returns null unless the input is exactly one complete dict literal. Duplicate keys are preserved in the map.
    """
    return _parse_entries(_to_relaxed_json(literal))


def dict_to_json(literal: Column) -> Column:
    """Convert a dict literal to a struct of ``entries`` (key count) and standard ``json``, or null if malformed."""

    def convert(relaxed_json: Column) -> Column:
        return let(
            F.array_size(F.array_distinct(F.map_keys(_parse_entries(relaxed_json)))),
            lambda count: F.when(
                count.isNotNull(),
                F.struct(
                    count.alias("entries"),
                    F.get_json_object(relaxed_json, "$").alias("json"),
                ),
            ),
        )

    return let(_to_relaxed_json(literal), convert)


def json_to_literal(json: Column) -> Column:
    """Convert valid JSON to the equivalent Python literal."""

    def rewrite(token: Column) -> Column:
        # Re-serialise strings to resolve escapes that Python interprets differently: \/ and surrogate pairs.
        return (
            F.when(token == "null", "None")
            .when(token == "true", "True")
            .when(token == "false", "False")
            .when(token.contains("\\"), F.to_json(F.try_parse_json(token)))
            .otherwise(token)
        )

    return _rewrite_tokens(json, _JSON_TOKEN, rewrite)


def legacy_repair(literal: Column) -> Column:
    """Apply the regex replacements used to build older tables. They can corrupt data: 'Nonell' becomes 'nullll'."""
    for pattern, replacement in _LEGACY_RULES:
        literal = F.regexp_replace(literal, pattern, replacement)
    return literal


def parse_dict_legacy(literal: Column) -> Column:
    """Parse a dict literal as older builds did: apply ``legacy_repair``, then parse with default JSON options."""
    return F.from_json(legacy_repair(literal), "map<string, string>")


def _parse_entries(relaxed_json: Column) -> Column:
    return parse_object(relaxed_json, "map<string, string>", _RELAXED_JSON_OPTIONS)


def _rewrite_tokens(
    text: Column, token_pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(token_pattern), 0), rewrite), ""
    )


def _to_relaxed_json(literal: Column) -> Column:
    def rewrite(token: Column) -> Column:
        return (
            F.when(token.rlike(r"\A[\w.+-]++\z"), _unquoted_value_to_json(token))
            .when(token.rlike(r"\A[\w.+-]++\s*+:\z"), _unquoted_key_to_json(token))
            .when(token.rlike(r"\A,\s*+[}\]]\z"), F.right(token, F.lit(1)))
            .when(
                token.rlike(r"""(?s)\A(['"])(?:(?!\1)[^\\\n\r]|\\.)*+(?!\1)"""),
                _INVALID_JSON_MARKER,
            )
            .when(
                token.contains("\\"),
                _rewrite_tokens(token, _STRING_PIECE, _json_escape),
            )
            .otherwise(token)
        )

    return _rewrite_tokens(literal, _LITERAL_TOKEN, rewrite)


def _unquoted_value_to_json(token: Column) -> Column:
    number = F.regexp_replace(token, r"\A\+(?=[\d.])|(?<=\d)_(?=\d)", "")
    number = F.regexp_replace(number, r"(?<!\d)(?=\.\d)|(?<=\d\.)(?!\d)", "0")
    return (
        F.when(token == "None", "null")
        .when(token == "True", "true")
        .when(token == "False", "false")
        .when(token.rlike(r"\A[\d.+-]"), number)
        .otherwise(_INVALID_JSON_MARKER)
    )


def _unquoted_key_to_json(key_token: Column) -> Column:
    value = _unquoted_value_to_json(F.regexp_extract(key_token, r"[\w.+-]+", 0))
    return F.when(
        F.try_parse_json(value).isNotNull(), F.format_string('"%s":', value)
    ).otherwise(_INVALID_JSON_MARKER)


def _json_escape(piece: Column) -> Column:
    """Convert a Python escape sequence to its JSON equivalent. Unescaped text passes through unchanged."""
    hex_code_point = F.conv(piece.substr(3, 8), 16, 10).cast("bigint")
    octal_code_point = F.conv(piece.substr(2, 3), 8, 10).cast("bigint")
    return (
        F.when(piece.rlike(r"\A\\(?:x..|U000|U0010)"), _utf16_escape(hex_code_point))
        .when(piece.rlike(r"\A\\[0-7]"), F.format_string(r"\u%04x", octal_code_point))
        .when(piece == r"\a", r"\u0007")
        .when(piece == r"\v", r"\u000b")
        .when(piece == "\\\n", "")
        .when(piece.rlike(r"""\A\\[^\\'"bfnrtuxUN]"""), F.concat(F.lit("\\"), piece))
        .otherwise(piece)
    )


def _utf16_escape(code_point: Column) -> Column:
    supplementary_offset = code_point - 0x10000
    high_surrogate = F.shiftright(supplementary_offset, 10) + 0xD800
    low_surrogate = supplementary_offset.bitwiseAND(0x3FF) + 0xDC00
    return F.when(
        supplementary_offset < 0, F.format_string(r"\u%04x", code_point)
    ).otherwise(F.format_string(r"\u%04x\u%04x", high_surrogate, low_surrogate))
