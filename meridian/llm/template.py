"""A small, sandboxed template language, compiled to Python closures.

A template holds plain text and

* ``{{ value }}``: a string, a name with fields (``message.role``), ``a ~ b`` to join,
  ``a == b`` and ``a != b`` to compare, and ``value | filter``;
* ``{% for x in xs %} ... {% endfor %}``, ``{% if value %} ... {% else %} ... {% endif %}``;
* ``{% generation %} ... {% endgeneration %}`` around text that a model should learn.

It reaches only the names and filters it is given: there are no calls, no attributes
of Python objects and no loops without end. A rendered template is a stream of
``(text, generated)`` parts, and a loop takes its items one by one, so the whole
never has to be in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

PARTS = re.compile(r"({{.*?}}|{%.*?%})", re.S)
SYMBOLS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_]\w*(?:\.\w+)*)|(==|!=|~|\|)|(\S))""")

Render = Callable[[Mapping], Iterator[tuple[str, bool]]]


class TemplateError(ValueError):
    """A template that does not follow the language."""


@dataclass(frozen=True)
class Constant:
    value: str | bool


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """A filter or operator, applied to values."""

    function: Callable
    values: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    condition: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATORS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": lambda a, b: f"{a}{b}"}


def parse_value(source: str, filters: Mapping[str, Callable]):
    """The tree of one value; operators and filters apply from left to right."""
    symbols = [match.groups() for match in SYMBOLS.finditer(source.strip())]

    def operand(at: int):
        string, name, _, _ = symbols[at] if at < len(symbols) else (None,) * 4
        if string:
            return Constant(string[1:-1])
        if name:
            return Name(tuple(name.split(".")))
        raise TemplateError(f"a value is missing in {source!r}")

    tree = operand(0)
    for at in range(1, len(symbols), 2):
        operator = symbols[at][2]
        if operator == "|":
            name = symbols[at + 1][1] if at + 1 < len(symbols) else None
            if name not in filters:
                raise TemplateError(f"no filter {name!r}")
            tree = Apply(filters[name], (tree,))
        elif operator:
            tree = Apply(OPERATORS[operator], (tree, operand(at + 1)))
        else:
            raise TemplateError(f"an operator is missing in {source!r}")
    return tree


def parse(source: str, filters: Mapping[str, Callable]) -> tuple:
    """The syntax tree of a template."""
    parts = iter(PARTS.split(source))

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        for part in parts:
            if part.startswith("{{"):
                nodes.append(Output(parse_value(part[2:-2], filters)))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes), word
                if word == "for" and (loop := re.fullmatch(r"(\w+) in (.+)", rest.strip())):
                    nodes.append(Loop(loop[1], parse_value(loop[2], filters), block("endfor")[0]))
                elif word == "if":
                    then, end = block("else", "endif")
                    otherwise = block("endif")[0] if end == "else" else ()
                    nodes.append(Choice(parse_value(rest, filters), then, otherwise))
                elif word == "generation":
                    nodes.append(Generation(block("endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected {part!r}")
            elif part:
                nodes.append(Output(Constant(part)))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), ""

    return block()[0]


def fold(node):
    """Work out what doesn't depend on names, and join neighbouring text."""
    match node:
        case Apply(function, values):
            values = tuple(map(fold, values))
            if all(isinstance(value, Constant) for value in values):
                return Constant(function(*(value.value for value in values)))
            return Apply(function, values)
        case Output(value):
            return Output(fold(value))
        case Loop(name, items, body):
            return Loop(name, fold(items), fold(body))
        case Generation(body):
            return Generation(fold(body))
        case Choice(condition, then, otherwise):
            return Choice(fold(condition), fold(then), fold(otherwise))
        case tuple():
            nodes: list = []
            for part in map(fold, node):
                if isinstance(part, Choice) and isinstance(part.condition, Constant):
                    nodes.extend(part.then if part.condition.value else part.otherwise)
                else:
                    nodes.append(part)
            joined: list = []
            for part in nodes:
                texts = [n.value.value for n in (*joined[-1:], part) if isinstance(n, Output) and isinstance(n.value, Constant)]
                if len(texts) == 2:
                    joined[-1] = Output(Constant(f"{texts[0]}{texts[1]}"))
                else:
                    joined.append(part)
            return tuple(joined)
    return node


def _value(node) -> Callable[[Mapping], object]:
    match node:
        case Constant(value):
            return lambda names: value
        case Name(path):

            def look_up(names):
                found = names
                for field in path:
                    found = found.get(field) if isinstance(found, Mapping) else None
                return "" if found is None else found

            return look_up
        case Apply(function, values):
            parts = tuple(map(_value, values))
            return lambda names: function(*(part(names) for part in parts))
    raise TemplateError(f"not a value: {node!r}")


def _closure(node) -> Render:
    match node:
        case Output(value):
            get = _value(value)

            def output(names):
                yield str(get(names)), False

            return output
        case Loop(name, items, body):
            get, inside = _value(items), _closure(body)

            def loop(names):
                for item in get(names):
                    yield from inside({**names, name: item})

            return loop
        case Choice(condition, then, otherwise):
            test, yes, no = _value(condition), _closure(then), _closure(otherwise)
            return lambda names: yes(names) if test(names) else no(names)
        case Generation(body):
            inside = _closure(body)
            return lambda names: ((text, True) for text, _ in inside(names))
        case tuple():
            parts = tuple(map(_closure, node))

            def sequence(names):
                for part in parts:
                    yield from part(names)

            return sequence
    raise TemplateError(f"not a part: {node!r}")


def compile_template(source: str, filters: Mapping[str, Callable]) -> Render:
    """A function from names to the rendered ``(text, generated)`` parts."""
    return _closure(fold(parse(source, filters)))
