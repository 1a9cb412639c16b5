"""A small sandboxed template language for chat formats.

Templates can print values, join strings, loop over messages, branch, apply
named filters, and mark the text a model learns to write with
``{% generation %}``. They reach nothing but the fields of a message, so a
template from an untrusted source can do no harm. A template is parsed into a
syntax tree, constant parts are folded, and the tree becomes Python closures
that render a stream of messages one at a time.

    {% for m in messages %}{{ m.role }}: {% if m.role == 'assistant' %}
    {% generation %}{{ m.text | escape }}{% endgeneration %}{% endif %}{% endfor %}
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|[+|.()]))")
_UNQUOTE = {"n": "\n", "t": "\t"}

Scope = dict[str, Mapping[str, str]]
Filters = Mapping[str, Callable[[str], str]]
Chunks = Iterator[tuple[str, bool]]  # text, and whether a model learns to write it


class TemplateError(ValueError):
    """The template breaks the language's rules."""


@dataclass(frozen=True)
class Const:
    value: str | bool


@dataclass(frozen=True)
class Field:
    name: str
    key: str


@dataclass(frozen=True)
class Call:
    name: str
    of: Expr


@dataclass(frozen=True)
class Binary:
    op: str
    left: Expr
    right: Expr


@dataclass(frozen=True)
class Print:
    of: Expr


@dataclass(frozen=True)
class If:
    test: Expr
    then: list[Node]
    other: list[Node]


@dataclass(frozen=True)
class For:
    name: str
    body: list[Node]


@dataclass(frozen=True)
class Generation:
    body: list[Node]


Expr = Const | Field | Call | Binary
Node = Print | If | For | Generation


class _Expression:
    """Recursive descent over one expression: ``or`` and ``and``, then
    comparisons, then ``+``, then filters."""

    def __init__(self, source: str) -> None:
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.tokens.append(found.group(found.lastindex))
            at = found.end()

    def _take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def whole(self) -> Expr:
        tree = self._binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def _binary(self, level: int) -> Expr:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self._filtered()
        tree = self._binary(level + 1)
        while op := self._take(*levels[level]):
            tree = Binary(op, tree, self._binary(level + 1))
        return tree

    def _filtered(self) -> Expr:
        tree = self._atom()
        while self._take("|"):
            tree = Call(self.tokens.pop(0) if self.tokens else "", tree)
        return tree

    def _atom(self) -> Expr:
        if not self.tokens:
            raise TemplateError("expression ends early")
        token = self.tokens.pop(0)
        if token == "(":
            tree = self._binary(0)
            if not self._take(")"):
                raise TemplateError("missing )")
            return tree
        if token[0] in "'\"":
            return Const(re.sub(r"\\(.)", lambda m: _UNQUOTE.get(m[1], m[1]), token[1:-1], flags=re.S))
        if token.isidentifier() and self._take(".") and self.tokens and self.tokens[0].isidentifier():
            return Field(token, self.tokens.pop(0))
        raise TemplateError(f"unexpected {token!r}")


def parse(source: str) -> list[Node]:
    """The syntax tree of a template."""
    parts = [p for p in _TAG.split(source) if p]

    def block(ends: tuple[str, ...], names: frozenset[str]) -> tuple[list[Node], str]:
        nodes: list[Node] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(Print(checked(_Expression(part[2:-2]).whole(), names)))
            elif not part.startswith("{%"):
                nodes.append(Print(Const(part)))
            else:
                words = part[2:-2].split()
                if words and words[0] in ends:
                    return nodes, words[0]
                if len(words) == 4 and words[0] == "for" and words[2:] == ["in", "messages"] and not names:
                    nodes.append(For(words[1], block(("endfor",), frozenset({words[1]}))[0]))
                elif words[:1] == ["if"]:
                    test = checked(_Expression(part[2:-2].strip()[2:]).whole(), names)
                    then, end = block(("else", "endif"), names)
                    nodes.append(If(test, then, block(("endif",), names)[0] if end == "else" else []))
                elif words == ["generation"]:
                    nodes.append(Generation(block(("endgeneration",), names)[0]))
                else:
                    raise TemplateError(f"unexpected {part!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def checked(tree: Expr, names: frozenset[str]) -> Expr:
        if isinstance(tree, Field) and tree.name not in names:
            raise TemplateError(f"unknown name {tree.name!r}")
        for part in (getattr(tree, "of", None), getattr(tree, "left", None), getattr(tree, "right", None)):
            if part is not None:
                checked(part, names)
        return tree

    return block((), frozenset())[0]


def _apply(op: str, left: str | bool, right: str | bool) -> str | bool:
    if op == "+":
        return str(left) + str(right)
    if op in ("==", "!="):
        return (left == right) == (op == "==")
    return (left and right) if op == "and" else (left or right)


def fold(nodes: list[Node], filters: Filters) -> list[Node]:
    """The same template with its constant parts worked out: constant
    expressions become values, decided branches replace their ``if``, and
    neighbouring constant texts become one."""

    def value(tree: Expr) -> Expr:
        if isinstance(tree, Call):
            if tree.name not in filters:
                raise TemplateError(f"unknown filter {tree.name!r}")
            of = value(tree.of)
            return Const(filters[tree.name](str(of.value))) if isinstance(of, Const) else Call(tree.name, of)
        if isinstance(tree, Binary):
            left, right = value(tree.left), value(tree.right)
            both = isinstance(left, Const) and isinstance(right, Const)
            return Const(_apply(tree.op, left.value, right.value)) if both else Binary(tree.op, left, right)
        return tree

    done: list[Node] = []
    for node in nodes:
        if isinstance(node, Print):
            node = Print(value(node.of))
            before = done[-1] if done else None
            if isinstance(node.of, Const) and isinstance(before, Print) and isinstance(before.of, Const):
                done[-1] = Print(Const(str(before.of.value) + str(node.of.value)))
                continue
        elif isinstance(node, If):
            test = value(node.test)
            then, other = fold(node.then, filters), fold(node.other, filters)
            if isinstance(test, Const):
                done += then if test.value else other
                continue
            node = If(test, then, other)
        elif isinstance(node, For):
            node = For(node.name, fold(node.body, filters))
        else:
            node = Generation(fold(node.body, filters))
        done.append(node)
    return done


def compile_template(source: str, filters: Filters) -> Callable[[Iterable[Mapping[str, str]]], Chunks]:
    """A function that renders messages into chunks of text as they arrive."""

    def value(tree: Expr) -> Callable[[Scope], str | bool]:
        if isinstance(tree, Const):
            return lambda scope, v=tree.value: v
        if isinstance(tree, Field):
            return lambda scope, n=tree.name, k=tree.key: scope[n].get(k, "")
        if isinstance(tree, Call):
            return lambda scope, f=filters[tree.name], of=value(tree.of): f(str(of(scope)))
        return lambda scope, op=tree.op, a=value(tree.left), b=value(tree.right): _apply(op, a(scope), b(scope))

    def block(nodes: list[Node], learnt: bool) -> Callable[[Scope, Iterable[Mapping[str, str]]], Chunks]:
        steps = [step(node, learnt) for node in nodes]

        def run(scope: Scope, messages: Iterable[Mapping[str, str]]) -> Chunks:
            for each in steps:
                yield from each(scope, messages)

        return run

    def step(node: Node, learnt: bool) -> Callable[[Scope, Iterable[Mapping[str, str]]], Chunks]:
        if isinstance(node, Print):
            text = value(node.of)
            return lambda scope, messages: iter(((str(text(scope)), learnt),))
        if isinstance(node, If):
            test, then, other = value(node.test), block(node.then, learnt), block(node.other, learnt)
            return lambda scope, messages: (then if test(scope) else other)(scope, messages)
        if isinstance(node, Generation):
            return block(node.body, True)
        body = block(node.body, learnt)

        def loop(scope: Scope, messages: Iterable[Mapping[str, str]]) -> Chunks:
            for message in messages:
                yield from body({**scope, node.name: message}, messages)

        return loop

    whole = block(fold(parse(source), filters), False)
    return lambda messages: whole({}, messages)
