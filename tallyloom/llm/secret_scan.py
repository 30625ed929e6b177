"""Detect credentials using three regex patterns and literals assigned to sensitive names, directly or via constants.

Only texts containing a sensitive name stem are tokenized, since no others can have such a literal. No shuffle is needed.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyloom.llm.assignments import Token, parse_assignments

# Finding kinds, in tie-break order for findings with the same start. The last kind comes from the lexer.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Confidence that a name holds a credential, keyed by one name part or two adjacent parts.
SENSITIVE_NAMES = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "secret", "privatekey", "secretkey"), 1.0
    ),
    **dict.fromkeys(
        ("token", "credential", "credentials", "apikey", "accesskey", "authkey"), 0.9
    ),
    **dict.fromkeys(
        ("signingkey", "encryptionkey", "masterkey", "accountkey", "pwd"), 0.8
    ),
    **dict.fromkeys(("pass", "auth", "authorization"), 0.7),
}
# Names with these suffixes hold credential metadata rather than the credential itself.
_NON_SECRET_SUFFIXES = frozenset(
    "count dir endpoint env expiry field file header hint label length name path policy prompt type uri url".split()
)
_NAME_PART_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NAME_STEMS = ("pass", "pwd", "secret", "token", "credential", "key", "auth")

_INTERPOLATION_PATTERN = re.compile(
    r"\$?\{\{? ?([\w.-]++) ?\}\}?|\$([A-Z_]\w*+)|%\((\w++)\)s"
)
_IDENTIFIER_PATTERN = re.compile(r"\$\w+|[^\W\d]+(?:[.-][^\W\d]*)*")
_PLACEHOLDER_PATTERN = re.compile(r"(?i)<.*>|none|null|true|false|todo")
_PLACEHOLDER_WORD_PATTERN = re.compile(
    r"(?i)change_?me|example|placeholder|redacted|your[_ -]"
)

# Entropy, estimated from length and distinct characters, at which plausibility reaches 1. Ten distinct
# characters always meet this threshold, so there is no need to track more.
_PLAUSIBLE_ENTROPY_BITS = 32
_PLAUSIBLE_CHAR_COUNT = 10

FINDINGS_TYPE = (
    "array<struct<start:bigint,end:bigint,kind:string,name:string,score:double>>"
)


class Finding(NamedTuple):
    start: int
    end: int
    kind: str
    name: str | None = None
    score: float = 1.0


@dataclass(slots=True)
class _Constant:
    """A value stored as its literals and referenced constants. Never expanded, since it could double on every line."""

    name: str
    literals: list[Token] = field(default_factory=list)
    sources: list["_Constant"] = field(default_factory=list)
    length: int = 0
    characters: str = ""
    is_reported: bool = False

    def add_source(self, source: "_Constant") -> None:
        self.sources.append(source)
        self._extend(source.length, source.characters)

    def add_literal(self, token: Token, literal_text: str) -> None:
        self.literals.append(token)
        self._extend(len(literal_text), literal_text)

    def _extend(self, length: int, characters: str) -> None:
        self.length = min(self.length + length, _PLAUSIBLE_ENTROPY_BITS)
        if len(self.characters) < _PLAUSIBLE_CHAR_COUNT:
            self.characters = "".join(
                islice({*self.characters, *characters}, _PLAUSIBLE_CHAR_COUNT)
            )

    def plausibility(self) -> float:
        return min(
            1.0,
            self.length
            * math.log2(max(len(self.characters), 1))
            / _PLAUSIBLE_ENTROPY_BITS,
        )


def name_sensitivity(name: str) -> float:
    parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
    if not parts or parts[-1] in _NON_SECRET_SUFFIXES:
        return 0.0
    return max(
        SENSITIVE_NAMES.get(part, 0.0)
        for part in [*parts, *map(str.__add__, parts, parts[1:])]
    )


def _may_be_secret(term: Token, literal_text: str) -> bool:
    """Check whether a term could be a secret, excluding placeholders, prose and unresolved bare identifiers."""
    is_identifier = term.kind == "bare" and _IDENTIFIER_PATTERN.fullmatch(literal_text)
    is_prose = literal_text.count(" ") >= 2 and not any(map(str.isdigit, literal_text))
    is_placeholder = "\n" not in literal_text and (
        _PLACEHOLDER_PATTERN.fullmatch(literal_text)
        or _PLACEHOLDER_WORD_PATTERN.search(literal_text)
    )
    return any(map(str.isalnum, literal_text)) and not (
        is_identifier or is_prose or is_placeholder
    )


def _resolve_constants(text: str) -> Iterator[_Constant]:
    """Yield the value of each assignment, resolving references to their most recent preceding definitions."""
    symbol_table = {}
    for name, terms, is_append in parse_assignments(text):
        constant = _Constant(name)
        references = [name] if is_append else []
        for term in terms:
            operands = term.text.lstrip("$").split("+")
            if term.kind == "bare" and all(
                operand in symbol_table for operand in operands
            ):
                references += operands
                continue
            references += [
                "".join(groups) for groups in _INTERPOLATION_PATTERN.findall(term.text)
            ]
            literal_text = _INTERPOLATION_PATTERN.sub("", term.text)
            if _may_be_secret(term, literal_text):
                constant.add_literal(term, literal_text)
        for source in filter(None, map(symbol_table.get, references)):
            constant.add_source(source)
        symbol_table[name] = constant
        yield constant


def find_sensitive_literals(text: str) -> Iterator[Finding]:
    """Yield each literal that flows into a sensitive name, scored by its highest sensitivity * plausibility."""
    scored = (
        (name_sensitivity(value.name) * value.plausibility(), value.name, value)
        for value in _resolve_constants(text)
    )
    for score, name, *pending in sorted(
        filter(itemgetter(0), scored), key=itemgetter(0, 1), reverse=True
    ):
        while pending:
            if not (constant := pending.pop()).is_reported:
                constant.is_reported = True
                pending += constant.sources
                yield from (
                    Finding(token.start, token.end, "literal", name, score)
                    for token in constant.literals
                )


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    findings = [
        Finding(*match.span(), kind)
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    if any(map(text.lower().__contains__, _NAME_STEMS)):
        assignment_matches = (
            match
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        )
        findings += [
            Finding(*match.span(), "assign", match[1]) for match in assignment_matches
        ]
        findings += [
            literal
            for literal in find_sensitive_literals(text)
            if literal.score >= min_score
        ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def scan_secrets(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and the ``findings`` in its full text, sorted by start and then ``KINDS`` order.

    A finding has a ``start`` and exclusive ``end`` in code points, a ``kind``, the assignment target ``name`` and a
    ``score``. It never includes the secret itself. The kinds are ``assign`` (a sensitive keyword with a value of at
    least 12 characters), ``access`` (a cloud access key), ``hex`` (at least 16 hexadecimal digits) and ``literal`` (a
    lexer finding scoring at least ``min_score``). Null and empty texts have no findings, duplicate rows are scanned
    independently, and empty input returns no rows. Time and memory are at most linear in the text length.
    """
    if min_score <= 0:
        raise ValueError(f"The least score must be above 0, got {min_score}")
    fields = [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("kind", pa.string()),
        ("name", pa.string()),
    ]
    findings_type = pa.list_(pa.struct([*fields, ("score", pa.float64())]))

    @arrow_udf(FINDINGS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py() or "", min_score) for text in texts],
            findings_type,
        )

    return docs.select("doc_id", scan(make_valid_utf8("text")).alias("findings"))
