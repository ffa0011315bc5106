"""Brute-force Python reference implementations of logic SQL cannot express. They share no algorithms with the library."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

WHITE_SPACE = " \t\n\v\f\r"
SQL_VERBS = {
    "select",
    "insert",
    "update",
    "delete",
    "merge",
    "create",
    "alter",
    "drop",
    "truncate",
}

_CLOSING_DELIMITERS = {"'": "'", '"': '"', "$$": "$$", "--": "\n", "/*": "*/"}
_IDENTIFIER_PATTERN = r'(?:(?:"[^"]*"?)+|[^\W\d](?:\w|\$(?!\$))*)'
_TOKEN_PATTERN = re.compile(
    rf"'[^']*'?|\$\$.*?(?:\$\$|$)|{_IDENTIFIER_PATTERN}(?:\s*\.\s*{_IDENTIFIER_PATTERN})*|\S",
    re.DOTALL,
)
_KEYWORDS_BEFORE_TABLE_NAME = {
    "into",
    "from",
    "table",
    "view",
    "if",
    "not",
    "exists",
    "only",
    "or",
    "replace",
    "temp",
    "materialized",
}
_FROM_CLAUSE_TERMINATORS = {
    "where",
    "group",
    "order",
    "union",
    "select",
    "when",
    "set",
    "having",
    "limit",
}


@dataclass
class Statement:
    raw_text: str
    clean_text: str
    error: str | None = None
    verb: str | None = None
    schema: str | None = None
    table: str | None = None
    target: str | None = None
    edges: set[tuple[str, str]] = field(default_factory=set)

    def title(self, ordinal: int) -> str:
        if self.verb:
            return f"{ordinal}. {self.verb} {self.schema or ''}.\n{self.table or ''}"
        return f"{ordinal}. {self.clean_text[:35]} ..."


@cache
def statements(script: str | None) -> list[Statement]:
    """Split a SQL script into parsed statements, scanning one character at a time."""
    parsed, raw_text, clean_text, position, is_unclosed = [], "", "", 0, False
    script = script or ""
    while position <= len(script):
        if position == len(script) or script[position] == ";":
            if clean_text.strip(WHITE_SPACE):
                parsed.append(
                    _parse_statement(
                        raw_text.strip(WHITE_SPACE),
                        clean_text.strip(WHITE_SPACE),
                        is_unclosed,
                    )
                )
            raw_text, clean_text, position = "", "", position + 1
            continue
        opener = next(
            (
                delimiter
                for delimiter in _CLOSING_DELIMITERS
                if script.startswith(delimiter, position)
            ),
            None,
        )
        end = position + 1
        if opener:
            close_index = script.find(
                _CLOSING_DELIMITERS[opener], position + len(opener)
            )
            is_unclosed = close_index < 0 and opener != "--"
            end = (
                len(script)
                if close_index < 0
                else close_index + (0 if opener == "--" else len(opener))
            )
        raw_text += script[position:end]
        clean_text += " " if opener in ("--", "/*") else script[position:end]
        position = end
    return parsed


def extract_lineage_edges(script: str | None) -> set[tuple[str, str]]:
    """Return the distinct (source, target) table pairs in a SQL script."""
    return {edge for statement in statements(script) for edge in statement.edges}


def _parse_statement(raw_text: str, clean_text: str, is_unclosed: bool) -> Statement:
    statement = Statement(raw_text, clean_text)
    tokens = _TOKEN_PATTERN.findall(clean_text)
    stack, has_unmatched_close_paren = [[]], False
    for token in tokens:
        if token == "(":
            stack[-1].append([])
            stack.append(stack[-1][-1])
        elif token != ")":
            stack[-1].append(token)
        elif len(stack) > 1:
            stack.pop()
        else:
            has_unmatched_close_paren = True
    tree = stack[0] or [""]
    words = [_normalize_token(node) for node in tree]
    if is_unclosed:
        statement.error = "unclosed"
    elif has_unmatched_close_paren or len(stack) > 1:
        statement.error = "unbalanced"
    elif tokens[0].lower() in ("do", "execute") or any(
        token.startswith("$$") for token in tokens
    ):
        statement.error = "dynamic"

    index = (
        next((i for i, word in enumerate(words) if word in SQL_VERBS), 0)
        if words[0] == "with"
        else 0
    )
    if words[index] not in SQL_VERBS:
        return statement
    statement.verb, verb = tree[index], words[index]
    if verb == "select":
        index = words.index("from") if "from" in words else len(words)
    index = next(
        (
            i
            for i in range(index + 1, len(words))
            if words[i] not in _KEYWORDS_BEFORE_TABLE_NAME
        ),
        None,
    )
    if index is None or words[index] is None:
        return statement
    statement.schema, statement.table = [None, *_parts(tree[index])][-2:]
    if not statement.error and (
        verb in ("insert", "update", "delete", "merge")
        or verb == "create"
        and "as" in words
    ):
        statement.target = target = (
            f"{statement.schema or '<default>'}.{statement.table}".lower()
        )
        statement.edges = {
            (source, target)
            for source in _iter_source_tables(
                [*tree[:index], "target", *tree[index + 1 :]], True
            )
        }
    return statement


def _normalize_token(node: str | list) -> str | None:
    return node.lower() if isinstance(node, str) else None


def _parts(qualified_name: str) -> list[str]:
    return [part.strip('"') for part in re.findall(_IDENTIFIER_PATTERN, qualified_name)]


def _iter_source_tables(tree: list, is_query: bool) -> Iterator[str]:
    in_from_clause = False
    for prev_node, node, next_node in zip(["", *tree], tree, [*tree[1:], ""]):
        word = _normalize_token(node)
        is_query = is_query or word == "select"
        if word is None:
            yield from _iter_source_tables(node, False)
        elif word in ("from", "using"):
            in_from_clause = (
                in_from_clause or is_query and _normalize_token(prev_node) != "distinct"
            )
        elif word in _FROM_CLAUSE_TERMINATORS:
            in_from_clause = False
        elif (
            in_from_clause
            and _normalize_token(prev_node) in ("from", "join", "using", ",")
            and isinstance(next_node, str)
        ):
            if len(parts := _parts(word)) > 1:
                yield ".".join(parts[-2:])


def compute_shortest_distances(
    edges: Iterable[tuple],
) -> dict[object, dict[object, int]]:
    """Return the shortest path length from each node to every reachable node, including itself."""
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        successors.setdefault(target, [])
    distances_by_node = {}
    for start in successors:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for successor in successors[node]:
                if successor not in distances:
                    distances[successor] = distances[node] + 1
                    queue.append(successor)
        distances_by_node[start] = distances
    return distances_by_node


def units(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its strongly connected component."""
    reachable = compute_shortest_distances(edges)
    return {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }


def compute_topological_levels(edges: list[tuple]) -> dict:
    """Map each node to the longest path length to its strongly connected component in the condensed graph."""
    components = units(edges)
    levels = dict.fromkeys(components.values(), 0)
    component_edges = [
        (components[source], components[target])
        for source, target in edges
        if components[source] != components[target]
    ]
    while edges_to_relax := [
        (source, target)
        for source, target in component_edges
        if levels[target] <= levels[source]
    ]:
        for source, target in edges_to_relax:
            levels[target] = max(levels[target], levels[source] + 1)
    return {node: levels[components[node]] for node in components}


def extract_bigrams(text: str) -> set[str]:
    """Return the distinct character bigrams in a text."""
    return {text[index : index + 2] for index in range(len(text) - 1)}
