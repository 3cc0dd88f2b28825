"""Detect credentials in text, source code and configuration.

Three regex patterns cover the simple cases. A small lexer then parses assignments into name-value
pairs and propagates constants through references, concatenation and interpolation. A literal is
reported as a secret if it flows into a sensitive name, even if it was first assigned to a harmless
one.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from radiocov.llm.frames import (
    string_column,
    unwrap_columns,
    with_arrow_columns,
    replace_text,
    wrap_columns,
)

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

# How strongly a word in a name suggests that its value is a secret.
_SENSITIVE_WORD_WEIGHTS = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "pwd", "secret", "apikey"), 1.0
    ),
    **dict.fromkeys(
        ("token", "credential", "credentials", "authorization", "bearer"), 0.9
    ),
    **dict.fromkeys(("pass", "auth", "key", "cookie"), 0.7),
}
# Minimum name sensitivity and value length at which a value is a secret regardless of its content.
_STRONG, _LONG_ENOUGH = 0.9, 8
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_WORDS = frozenset(
    "count dir endpoint env field file header id label length name path prompt type url".split()
)
_PLACEHOLDER = re.compile(
    r"(.)\1{2,}+|<[^>]*>|null|none|true|false|changeme|redacted|(your|example|dummy)[\w -]*",
    re.IGNORECASE,
)

_NAME = r"[\w$][\w.$-]*+"
_STRING = r"""(?<![\w\\])[bfru]{0,2}(?P<quote>["'`])
    (?P<quoted>(?:\\.|(?!(?P=quote)).)*+)(?P=quote)"""
_TOKEN = re.compile(
    rf"""(?P<login>://[^\s:/@]*+:(?P<login_password>[^\s/@]++)@)
      | (?P<element><(?P<tag>{_NAME})>(?P<content>[^<\n]++)</)
      | (?P<string>{_STRING})
      | (?P<name>{_NAME})
      | (?P<comparison>[=!<>]=++|::)
      | (?P<operator>(?::[ ]*+(?:str|string|String|bytes|Final)[ ]*+)?=>?|:=|\+=|:(?!//))
      | (?P<other>[^\s\]])""",
    re.VERBOSE,
)
_OPERAND = re.compile(
    rf"""[ \t]*+(?:\(\s*+)?(?:{_STRING}
      | (?P<bare>(?:\$\{{[^\s{{}}]*+\}}|[^\s"'`,;(){{}}\[\]])++)(?P<call>[(\[])?)""",
    re.VERBOSE,
)
_IDENTIFIER = re.compile(r"[ \t]*+\$?([\w.]++)(?![^\s+,;)}])")
_CONCATENATION = re.compile(r"""\s*+(?:\+|\.\.?(?=\s)|\|\|)\s*+|[ \t]*+(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{\{? ?([\w.]++) ?\}\}?|\$(\w++)")
_NEXT_TARGET = re.compile(rf"""[ \t]*+["']?{_NAME}["']?(?:[ \t]++=(?!=)|=["']|:\s)""")
_SETTING = re.compile(
    r"""(?<![\w-])(?P<name>[\w-]++)=(?P<value>[^\s;&"']++)|://[^\s:/@]*+:(?P<login>[^\s/@]++)@"""
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SYNTAX = re.compile(r"[=:]|</")

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, name: string, score: double>>"


class Secret(NamedTuple):
    """A secret's code point span and, if the lexer found it, the name it flows into."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


@dataclass(frozen=True, eq=False)
class _Value:
    """A literal's span, or a concatenation of earlier values that is never materialised."""

    length: int
    characters: frozenset[str]
    span: tuple[int, int] | None = None
    parts: tuple["_Value", ...] = ()


def _concat_values(parts: list[_Value]) -> _Value:
    characters = frozenset().union(*(part.characters for part in parts))
    return _Value(
        min(sum(part.length for part in parts), 1 << 31), characters, None, tuple(parts)
    )


class _AssignmentLexer:
    """Parses a text's assignments in order, tracking the latest value of each name."""

    def __init__(self, text: str):
        self._text = text
        self._constants: dict[str, _Value] = {}

    def assignments(self) -> Iterator[tuple[str, _Value]]:
        """Yield (name, value) pairs. Lines without assignment syntax are not tokenised."""
        text, position = self._text, 0
        while match := _SYNTAX.search(text, position):
            start = max(text.rfind("\n", position, match.start()) + 1, position)
            end = text.find("\n", match.end())
            position = yield from self._read_line(start, len(text) if end < 0 else end)

    def _read_line(self, position: int, end: int):
        target = None
        while token := _TOKEN.search(self._text, position, end):
            kind, position = token.lastgroup, token.end()
            if kind == "operator" and target:
                parts, position, literal_spans = self._read_expression(position)
                if token[0] == "+=" and target in self._constants:
                    parts.insert(0, self._constants[target])
                self._constants[target] = _concat_values(parts)
                yield target, self._constants[target]
                for span in literal_spans:
                    yield from self._read_inside(*span)
            elif kind == "string":
                yield from self._read_inside(*token.span("quoted"))
            elif kind == "login":
                yield "password", _concat_values(
                    self._interpolated(*token.span("login_password"))
                )
            elif kind == "element":
                yield token["tag"], _concat_values(
                    self._interpolated(*token.span("content"))
                )
            target = (token["name"] or token["quoted"] or "").lstrip("$")
        return max(position, end)

    def _read_inside(self, start: int, end: int) -> Iterator[tuple[str, _Value]]:
        """Yield the (name, value) settings embedded in a URL or connection string."""
        for setting in _SETTING.finditer(self._text, start, end):
            span = setting.span(setting.lastgroup)
            yield setting["name"] or "password", _concat_values(
                self._interpolated(*span)
            )

    def _read_expression(
        self, position: int
    ) -> tuple[list[_Value], int, list[tuple[int, int]]]:
        """Parse a concatenation and return its operands, end position and literal spans."""
        text, parts, spans = self._text, [], []
        start = position
        while not _NEXT_TARGET.match(text, start):
            identifier = _IDENTIFIER.match(text, start)
            if identifier and identifier[1] in self._constants:
                parts.append(self._constants[identifier[1]])
                position = identifier.end()
            elif operand := _OPERAND.match(text, start):
                position = operand.end()
                if operand["call"] or (operand["bare"] and parts):
                    break
                spans.append(operand.span("bare" if operand["bare"] else "quoted"))
                parts += self._interpolated(*spans[-1])
            else:
                break
            if not (concat_op := _CONCATENATION.match(text, position)):
                break
            start = concat_op.end()
        return parts, position, spans

    def _interpolated(self, start: int, end: int) -> list[_Value]:
        """Split a string into its literal segments and the known constants it interpolates."""
        parts = []
        for reference in _INTERPOLATION.finditer(self._text, start, end):
            constant = self._constants.get(reference[1] or reference[2])
            if constant or reference[1] or reference.span() == (start, end):
                parts += self._literal(start, reference.start()) + (
                    [constant] if constant else []
                )
                start = reference.end()
        return parts + self._literal(start, end)

    def _literal(self, start: int, end: int) -> list[_Value]:
        if start == end or _PLACEHOLDER.fullmatch(self._text, start, end):
            return []
        return [_Value(end - start, frozenset(self._text[start:end]), (start, end))]


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    # On its own, "pass" is a common word. As the suffix of a longer name it means "password".
    base_score = _STRONG if len(words) > 1 and words[-1] == "pass" else 0.0
    return max(base_score, *(_SENSITIVE_WORD_WEIGHTS.get(word, 0.0) for word in words))


def _score_value_plausibility(value: _Value) -> float:
    """Score a value from 0 to 1, favouring longer, non-prose values with mixed character classes."""
    if value.length < 6:
        return 0.0
    characters = value.characters
    score = min(len(characters), 20) / 80 - 0.25 * (" " in characters)
    score += 0.15 * any(map(str.islower, characters)) + 0.15 * any(
        map(str.isupper, characters)
    )
    score += 0.4 * any(map(str.isdigit, characters))
    score += 0.3 * any(not c.isalnum() and c not in " .,_-" for c in characters)
    return min(score, 1.0)


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Secret]:
    visited = set()
    for name, value in _AssignmentLexer(text).assignments():
        score = _score_name_sensitivity(name)
        if score and (score < _STRONG or value.length < _LONG_ENOUGH):
            score *= _score_value_plausibility(value)
        stack = [value] if score >= min_score else []
        while stack:
            value = stack.pop()
            if value not in visited:
                visited.add(value)
                stack += value.parts
                if value.span:
                    yield Secret("literal", *value.span, name, round(score, 3))


def find_secrets(
    text: str, min_score: float = 0.5, whole_matches: bool = False
) -> list[Secret]:
    """Return a text's secrets sorted by start, then in ``SECRET_PATTERNS`` order, literals last."""
    has_syntax = "=" in text or ":" in text or "</" in text
    matches = [
        (kind, match.span(), match.span(group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        if has_syntax or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    secrets = [
        Secret(kind, *(full_span if whole_matches else span))
        for kind, full_span, span in matches
    ]
    if has_syntax:
        seen_spans = {span for *_, span in matches}
        secrets += (
            s
            for s in _find_assigned_secrets(text, min_score)
            if (s.start, s.end) not in seen_spans
        )
    return sorted(secrets, key=lambda secret: secret.start)


def scan_secrets(
    docs: DataFrame,
    *,
    min_score: float = 0.5,
    whole_matches: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the credential spans in each full text, without a shuffle.

    Spans are zero-based, end-exclusive code point offsets. Spans of different kinds may overlap. A
    ``literal`` is reported if its ``score`` is at least ``min_score`` and no pattern matched the
    same span. The score is the sensitivity of the name. For weak names such as ``key``, and for
    values under eight characters, it is multiplied by the plausibility of the value. Null and empty
    texts have no secrets. All rows are preserved, including duplicates. Empty input returns no rows.

    An ``assign`` span covers only the value. With ``whole_matches`` it starts at the keyword.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [
            [
                find_secrets(text or "", min_score, whole_matches)
                for text in texts.to_pylist()
            ]
        ]

    return with_arrow_columns(
        docs, scan_batch, _SECRETS_SCHEMA, make_valid_utf8(string_column(text_col))
    )


def redact_secrets(
    docs: DataFrame,
    *,
    mask: str = "<secret>",
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``.

    Null and empty texts are unchanged, and all rows are preserved. Empty input returns no rows.
    """

    def redact_text(text: str) -> str:
        segments, position = [], 0
        for secret in find_secrets(text, min_score):
            if secret.start >= position:
                segments += text[position : secret.start], mask
            position = max(position, secret.end)
        return "".join(segments) + text[position:]

    def redact_batch(texts: pa.Array) -> list:
        return [[text and redact_text(text) for text in texts.to_pylist()]]

    wrapped_df = wrap_columns(docs, text=make_valid_utf8(string_column(text_col)))
    return unwrap_columns(
        replace_text(
            with_arrow_columns(wrapped_df, redact_batch, "text string", "text"),
            text_col,
        )
    )
