"""SQL expressions for parsing text: numbers, lines, CSV fields and legacy encodings."""

from radiocov.functions.sql import literal

# Missing-value marker used in reports and counter files.
NIL = "NIL"

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches a Java regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def is_digits(text: str) -> str:
    return full_match(text, "[0-9]+")


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse text as an integer, returning null if it is invalid.

    A failed cast costs a JVM exception, so the very common ``NIL`` is handled before casting.
    """
    return f"IF({text} = '{NIL}', NULL, try_cast({text} AS {sql_type}))"


def nonempty_lines(text: str) -> str:
    """Split text on LF or CRLF and drop empty lines."""
    return rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"


def split_csv_fields(line: str) -> str:
    """Split a CSV record into raw fields. Unlike ``from_csv``, keep the quotes and field count."""
    field_pattern = literal(f"((?:{QUOTED_FIELD})?[^,]*),")
    return f"""IF(contains({line}, '"'),
                  regexp_extract_all({line} || ',', {field_pattern}, 1),
                  split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Strip the surrounding quotes from a raw CSV field and unescape doubled quotes."""
    inner = f"""regexp_replace({field}, {literal('(?s)^"(.*)"')}, '$1')"""
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def quoted(text: str) -> str:
    return f"""concat('"', replace({text}, '"', '""'), '"')"""


def decoded(binary: str, charset: str) -> str:
    """Decode bytes using any charset that the JVM supports.

    ``decode`` only accepts Unicode charsets unless a session-wide legacy flag is set.
    The JVM's URL decoder has no such limit, so the bytes are percent-encoded and passed to it.
    """
    percent_encoded = f"regexp_replace(hex({binary}), '..', '%$0')"
    return f"java_method('java.net.URLDecoder', 'decode', {percent_encoded}, {literal(charset)})"
