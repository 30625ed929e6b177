"""A lexer that extracts assignments from source code, configuration files and surrounding prose.

It supports the syntax common to most languages: ``name = value``, ``name: value``, ``"name": "value"``, ``:=``, ``=>``,
``+=``, ``table["name"] = value``, type annotations, ``#define``, simple XML elements, ``name`` and ``value`` given as
separate settings, concatenation, and ``${name}`` or ``{name}`` interpolation inside a value.
"""

import re
from collections import deque
from collections.abc import Iterator
from itertools import chain, islice, pairwise, tee
from typing import NamedTuple

_UNQUOTED_CHAR = r"""[^\s"'`=:,;+()\[\]{}<>\\]"""
_TOKEN_PATTERN = re.compile(
    rf"""
      <(?P<tag>[\w.-]++)>(?P<content>[^<>\n]++)</(?P=tag)>
    | (?<!\w)[bfru]{{0,2}}(?P<fence>\"\"\"|''')(?P<block>[\s\S]*?)(?P=fence)
    | (?<!\w)[bfru]{{0,2}}(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<other>[=!<>]=+|::|\\.)
    | (?P<assign>:=|=>|\+=|=|:)
    | (?P<bare>(?:\$\{{[\w.-]++\}}|{_UNQUOTED_CHAR}|://|(?<=\w)\+(?=\w))++)
    | (?P<mark>[^\x20\t\r])
    """,
    re.VERBOSE,
)
_VALUE_KINDS = ("content", "block", "quoted", "bare")


class Token(NamedTuple):
    kind: str
    text: str
    start: int
    end: int

    def is_mark(self, chars: str) -> bool:
        return self.kind == "mark" and self.text in chars


class Assignment(NamedTuple):
    """A parsed assignment. ``terms`` concatenate to form the value; the list is empty for computed values like calls."""

    name: str
    terms: list[Token]
    appends: bool


_END_TOKEN = Token("end", "", 0, 0)
_IMPLICIT_ASSIGN_TOKEN = Token("assign", "=", 0, 0)


def _tokenise(text: str) -> Iterator[Token]:
    """Yield tokens, rewriting XML elements and macro definitions as ordinary assignments."""
    previous = _END_TOKEN
    for match in _TOKEN_PATTERN.finditer(text):
        token = Token(
            match.lastgroup, match[match.lastgroup], *match.span(match.lastgroup)
        )
        if token.kind == "content":
            yield from (
                Token("bare", match["tag"], *match.span("tag")),
                _IMPLICIT_ASSIGN_TOKEN,
                token,
                _END_TOKEN,
            )
        else:
            yield from (
                (token, _IMPLICIT_ASSIGN_TOKEN)
                if previous.text == "#define"
                else (token,)
            )
        previous = token


def _parse_concatenation(tokens: Iterator[Token], in_parens: bool) -> list[Token]:
    """Return the operands of the leading concatenation in ``tokens``. Inside parentheses it may span multiple lines."""
    terms, expects_operand = [], True
    for token, next_token in pairwise(islice(tokens, in_parens, None)):
        if token.is_mark("+") or (
            token.is_mark("\n") and (in_parens or (expects_operand and terms))
        ):
            expects_operand = expects_operand or token.text == "+"
        elif token.kind not in _VALUE_KINDS or not (
            expects_operand or token.kind == terms[-1].kind == "quoted"
        ):
            break
        elif (
            token.kind == "bare"
            and next_token.is_mark("([")
            and next_token.start == token.end
        ):
            return []
        else:
            terms.append(token)
            expects_operand = False
    return terms


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield every assignment in ``text``, in order. Only the tokens around the current one are buffered."""
    tokens = chain(_tokenise(text), [_END_TOKEN, _END_TOKEN])
    lookbehind = deque([_END_TOKEN] * 3, maxlen=3)
    pending_name = None
    while token := next(tokens, None):
        if token.kind == "assign":
            tokens, parsed = _parse_assignment(token, tuple(lookbehind), tokens)
            if parsed:
                yield (
                    parsed._replace(name=pending_name)
                    if pending_name and parsed.name.lower() == "value"
                    else parsed
                )
                pending_name = (
                    parsed.terms[0].text
                    if parsed.terms and parsed.name.lower() in ("name", "key")
                    else None
                )
        lookbehind.append(token)


def _parse_assignment(
    op: Token, lookbehind: tuple[Token, ...], tokens: Iterator[Token]
) -> tuple[Iterator[Token], Assignment | None]:
    """Return the remaining ``tokens``, unconsumed, and the assignment at operator ``op``, if any."""
    tokens, lookahead, value_tokens = tee(tokens, 3)
    first, second = islice(lookahead, 2)
    target = (
        lookbehind[0]
        if _is_type_annotation(*lookbehind[1:], op)
        else lookbehind[1] if lookbehind[2].is_mark("]") else lookbehind[2]
    )
    if _is_type_annotation(op, first, second) or target.kind not in _VALUE_KINDS:
        return tokens, None
    return tokens, Assignment(
        target.text.lstrip("$-"),
        _parse_concatenation(value_tokens, first.is_mark("(")),
        op.text == "+=",
    )


def _is_type_annotation(colon: Token, type_name: Token, op: Token) -> bool:
    return (
        colon.text == ":"
        and type_name.text.lower() in ("str", "&str", "string", "bytes", "final")
        and op.text == "="
    )
