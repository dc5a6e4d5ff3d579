"""A small template language for chat formats, compiled to Python closures.

    {% for m in messages %}{{ m.role }}: {% generation %}{{ m.text | trim }}{% endgeneration %}
    {% endfor %}

Tags are ``for``, ``if`` / ``elif`` / ``else`` and ``generation``, which marks text that
a model is to learn to write. ``{{ ... }}`` writes a value and ``{# ... #}`` is a comment; a
dash inside a tag's brackets removes the white space next to it. Expressions have
strings, whole numbers, ``true``, ``false``, ``none``, variables, items (``m.role`` or
``m['role']``), ``==``, ``!=``, ``in``, ``+``, ``~``, ``not``, ``and``, ``or`` and filters.

Templates may come from outside: they reach nothing but the variables and filters they
are given, can't call anything and always end. Items are looked up in mappings only;
whatever doesn't exist is none, and none is written as nothing.

A template is parsed into a syntax tree. Parts that no variable can change are worked
out once, and each remaining node becomes a closure.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """A template that can't be understood."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter on values."""
    name: str
    of: tuple


@dataclass(frozen=True)
class Write:
    value: Any


@dataclass(frozen=True)
class Choice:
    condition: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(of: Any, key: Any) -> Any:
    return of.get(key) if isinstance(of, Mapping) else None


#: What expressions can do with values. The names in the second part can be used as filters.
OPERATORS: dict[str, Callable] = {
    "item": _item, "==": operator.eq, "!=": operator.ne, "in": lambda a, b: b is not None and a in b,
    "+": operator.add, "~": lambda a, b: _text(a) + _text(b), "not": operator.not_,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}
FILTERS: dict[str, Callable] = {
    "trim": lambda a: _text(a).strip(), "lower": lambda a: _text(a).lower(), "upper": lambda a: _text(a).upper(),
}

_INSIDE = r"""((?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"])*?)"""
_TAG = re.compile(r"\{%(-?)" + _INSIDE + r"(-?)%\}|\{\{(-?)" + _INSIDE + r"(-?)\}\}|\{#.*?#\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[-+~|.()\[\]]))""")
_ESCAPES = {"n": "\n", "t": "\t"}
#: Binary operators from the loosest to the tightest.
_BINDING = (("or",), ("and",), ("==", "!=", "in"), ("+", "~"))


class _Expression:
    """Reads one expression from the inside of a tag."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.tokens: list[tuple[str, Any]] = []
        self.filters = filters
        at, source = 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            text, number, name, sign = m.groups()
            if text is not None:
                self.tokens.append(("value", re.sub(r"\\(.)", lambda e: _ESCAPES.get(e[1], e[1]), text[1:-1], flags=re.S)))
            elif number is not None:
                self.tokens.append(("value", int(number)))
            else:
                self.tokens.append(("name" if name else "sign", name or sign))
            at = m.end()

    def next_is(self, *words: str) -> str | None:
        """Take the next token if it is one of ``words``."""
        if self.tokens and self.tokens[0][0] != "value" and self.tokens[0][1] in words:
            return self.tokens.pop(0)[1]
        return None

    def take(self, kind: str, word: str | None = None) -> Any:
        if not self.tokens or self.tokens[0][0] != kind or word not in (None, self.tokens[0][1]):
            raise TemplateError(f"expected {word or kind}, found {self.tokens[0][1] if self.tokens else 'the end'!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> Any:
        """The expression that all remaining tokens make up."""
        found = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return found

    def binary(self, level: int) -> Any:
        if level == len(_BINDING):
            return self.filtered()
        if level == 2 and self.next_is("not"):
            return Apply("not", (self.binary(level),))
        left = self.binary(level + 1)
        while sign := self.next_is(*_BINDING[level]):
            left = Apply(sign, (left, self.binary(level + 1)))
        return left

    def filtered(self) -> Any:
        value = self.single()
        while True:
            if self.next_is("."):
                value = Apply("item", (value, Constant(self.take("name"))))
            elif self.next_is("["):
                value = Apply("item", (value, self.binary(0)))
                self.take("sign", "]")
            elif self.next_is("|"):
                name = self.take("name")
                if name not in self.filters:
                    raise TemplateError(f"unknown filter {name!r}")
                value = Apply(name, (value,))
            else:
                return value

    def single(self) -> Any:
        if self.next_is("("):
            value = self.binary(0)
            self.take("sign", ")")
            return value
        if self.tokens and self.tokens[0][0] == "value":
            return Constant(self.take("value"))
        name = self.take("name")
        known = {"true": True, "false": False, "none": None}
        return Constant(known[name]) if name in known else Variable(name)


class _Parser:
    """Reads a template into a syntax tree."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.filters = filters
        self.parts: list[tuple[str, str]] = []
        at, strip = 0, False
        for m in _TAG.finditer(source):
            tag, value = m[2] is not None, m[5] is not None
            text = source[at:m.start()]
            text = text.lstrip() if strip else text
            self.parts.append(("text", text.rstrip() if m[1] or m[4] else text))
            if tag or value:
                self.parts.append(("tag", m[2].strip()) if tag else ("value", m[5]))
            at, strip = m.end(), bool(m[3] or m[6])
        self.parts.append(("text", source[at:].lstrip() if strip else source[at:]))

    def expression(self, source: str) -> Any:
        return _Expression(source, self.filters).whole()

    def body(self, *ends: str) -> tuple[tuple, str]:
        """The nodes up to a tag that starts with one of ``ends``, and that tag; without ends, up to the end."""
        nodes: list[Any] = []
        while self.parts:
            kind, inside = self.parts.pop(0)
            word, _, rest = inside.partition(" ")
            if kind == "text":
                nodes.append(Write(Constant(inside)))
            elif kind == "value":
                nodes.append(Write(self.expression(inside)))
            elif word in ends:
                return tuple(nodes), inside
            elif word == "if":
                nodes.append(self.choice(rest))
            elif word == "for":
                head = _Expression(rest, self.filters)
                name = head.take("name")
                head.take("name", "in")
                nodes.append(Loop(name, head.whole(), self.body("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(self.body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {inside!r}")
        if ends:
            raise TemplateError(f"no {ends[-1]}")
        return tuple(nodes), ""

    def choice(self, condition: str) -> Choice:
        then, end = self.body("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        otherwise: tuple = ()
        if word == "elif":
            otherwise = (self.choice(rest),)
        elif word == "else":
            otherwise, _ = self.body("endif")
        return Choice(self.expression(condition), then, otherwise)


def _fold(node: Any, functions: Mapping[str, Callable]) -> Any:
    """Work out the values that depend on no variable."""
    if isinstance(node, Apply):
        of = tuple(_fold(x, functions) for x in node.of)
        if all(isinstance(x, Constant) for x in of):
            try:
                return Constant(functions[node.name](*(x.value for x in of)))
            except TypeError as e:
                raise TemplateError(f"{node.name!r} doesn't work on these values: {e}") from e
        return Apply(node.name, of)
    return node


def _fold_body(body: tuple, functions: Mapping[str, Callable]) -> tuple:
    """Fold every node, take decided branches and join neighbouring texts."""
    nodes: list[Any] = []
    for node in body:
        if isinstance(node, Write):
            found: tuple = (Write(_fold(node.value, functions)),)
        elif isinstance(node, Choice):
            condition = _fold(node.condition, functions)
            then, otherwise = _fold_body(node.then, functions), _fold_body(node.otherwise, functions)
            decided = isinstance(condition, Constant)
            found = (then if condition.value else otherwise) if decided else (Choice(condition, then, otherwise),)
        elif isinstance(node, Loop):
            found = (Loop(node.name, _fold(node.over, functions), _fold_body(node.body, functions)),)
        else:
            found = (Generation(_fold_body(node.body, functions)),)
        for n in found:
            if isinstance(n, Write) and isinstance(n.value, Constant):
                text = _text(n.value.value)
                if nodes and isinstance(nodes[-1], Write) and isinstance(nodes[-1].value, Constant):
                    text = nodes.pop().value.value + text
                n = Write(Constant(text))
                if not text:
                    continue
            nodes.append(n)
    return tuple(nodes)


def parse(source: str, filters: Mapping[str, Callable] | None = None) -> tuple:
    """The folded syntax tree of a template."""
    usable = {**FILTERS, **(filters or {})}
    return _fold_body(_Parser(source, usable).body()[0], {**OPERATORS, **usable})


def _value(node: Any, functions: Mapping[str, Callable]) -> Callable[[dict], Any]:
    """A closure that works out an expression."""
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Variable):
        return lambda scope: scope.get(node.name)
    function, of = functions[node.name], [_value(x, functions) for x in node.of]
    if len(of) == 1:
        only, = of
        return lambda scope: function(only(scope))
    left, right = of
    return lambda scope: function(left(scope), right(scope))


Pieces = Iterator[tuple[str, bool]]


def _writer(body: tuple, functions: Mapping[str, Callable], generated: bool = False) -> Callable[[dict], Pieces]:
    """A closure that writes nodes in order."""
    steps = [_step(node, functions, generated) for node in body]

    def write(scope: dict) -> Pieces:
        for step in steps:
            yield from step(scope)

    return steps[0] if len(steps) == 1 else write


def _step(node: Any, functions: Mapping[str, Callable], generated: bool) -> Callable[[dict], Pieces]:
    if isinstance(node, Write):
        value = _value(node.value, functions)
        return lambda scope: ((_text(value(scope)), generated),)
    if isinstance(node, Generation):
        return _writer(node.body, functions, True)
    if isinstance(node, Choice):
        condition = _value(node.condition, functions)
        then, otherwise = (_writer(b, functions, generated) for b in (node.then, node.otherwise))
        return lambda scope: then(scope) if condition(scope) else otherwise(scope)
    over, each = _value(node.over, functions), _writer(node.body, functions, generated)

    def loop(scope: dict) -> Pieces:
        for value in over(scope) or ():
            yield from each({**scope, node.name: value})

    return loop


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[[dict], Pieces]:
    """A function from variables to the pieces of text that a template writes, each with whether it is generated.

    Values that are looped over are read once and one at a time, so a conversation of
    any length can be given as an iterator.
    """
    return _writer(parse(source, filters), {**OPERATORS, **FILTERS, **(filters or {})})
