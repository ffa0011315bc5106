"""Extract a PostgreSQL statement's target and source tables by applying regexes to ``split_scopes`` output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import (
    SCOPE_PLACEHOLDER,
    WORD_CHARACTER,
    unmasked_name,
)
from tallyhouse.functions.text import null_if_empty

# Placeholder schema for an unqualified target table.
DEFAULT_SCHEMA = "<default>"

VERBS = [
    "select",
    "insert",
    "update",
    "delete",
    "merge",
    "create",
    "alter",
    "drop",
    "truncate",
]


def keyword_pattern(*phrases: str) -> str:
    """Build a regex that matches any of the phrases as whole words, plus trailing whitespace."""
    alternatives = "|".join(phrase.replace(" ", r"\s++") for phrase in phrases)
    first_chars = "".join(sorted({phrase[0] for phrase in phrases}))
    return rf"(?=[{first_chars}])(?<!{WORD_CHARACTER}|\.)(?:{alternatives})(?!{WORD_CHARACTER}|\.)\s*+"


def optional_keywords_pattern(*phrases: str) -> str:
    """Build a regex that matches zero or more of the phrases."""
    return f"(?:{keyword_pattern(*phrases)})*+"


# A qualified name is a dot-separated list of identifiers, each either unquoted or quoted and masked.
IDENTIFIER = rf'(?:(?:"[0-9A-F]*+"?)++|[a-z_\P{{ASCII}}]{WORD_CHARACTER}*+)'
QUALIFIED_NAME = rf"{IDENTIFIER}(?:\s*+\.\s*+{IDENTIFIER})*+"

# CTEs before the verb, e.g. "WITH a (x) AS (...), b AS (...)".
_CTE = (
    rf"{IDENTIFIER}\s*+(?:{SCOPE_PLACEHOLDER}\s*+)?{keyword_pattern('as')}{optional_keywords_pattern('not', 'materialized')}{SCOPE_PLACEHOLDER}\s*+"
    rf"(?:{keyword_pattern('search')}.*?{keyword_pattern('set')}{IDENTIFIER}\s*+)?"
    rf"(?:{keyword_pattern('cycle')}.*?{keyword_pattern('using')}{IDENTIFIER}\s*+)?"
)
_VERB_PREFIX = (
    rf"(?is)\A(?:{keyword_pattern('with recursive', 'with')}{_CTE}(?:,\s*+{_CTE})*+)?+"
)
_VERB = rf"{_VERB_PREFIX}({'|'.join(VERBS)})(?!{WORD_CHARACTER})"

# Keywords from each verb up to its table name.
_TABLE_KINDS = optional_keywords_pattern(
    "or replace",
    "global",
    "local",
    "temporary",
    "temp",
    "unlogged",
    "recursive",
    "materialized",
    "foreign",
)
_TABLE_OR_VIEW = f"{_TABLE_KINDS}{keyword_pattern('table', 'view')}{optional_keywords_pattern('if not exists', 'if exists', 'only')}"
_DML_PREFIX = keyword_pattern(
    "insert into", "update", "delete from", "merge into"
) + optional_keywords_pattern("only")
_CREATE_AS = (
    f"{keyword_pattern('create')}{_TABLE_OR_VIEW}(?=.*?{keyword_pattern('as')})"
)
_DDL_PREFIX = f"{keyword_pattern('create', 'alter', 'drop')}{_TABLE_OR_VIEW}|{keyword_pattern('truncate')}{optional_keywords_pattern('table', 'only')}"

# In a FROM clause, a name followed by parentheses is a function call.
_TABLE_PREFIX = (
    rf"{optional_keywords_pattern('only', 'lateral')}(?!{QUALIFIED_NAME}\s*+[;(])"
)
_FIRST_FROM = (
    f"{keyword_pattern('select')}(?>[^(]*?{keyword_pattern('from')}){_TABLE_PREFIX}"
)

_PRIMARY_TABLE = (
    f"{_VERB_PREFIX}(?:{_DML_PREFIX}|{_DDL_PREFIX}|{_FIRST_FROM})({QUALIFIED_NAME})"
)
WRITE_TARGET = f"{_VERB_PREFIX}(?:{_DML_PREFIX}|{_CREATE_AS})({QUALIFIED_NAME})"

# A FROM clause extends to the next clause. Within it, each table follows a keyword or a comma.
FROM_WITHOUT_TABLE = "(?i)" + keyword_pattern(
    "is distinct from", "is not distinct from", "as from"
)
_QUERY_CLAUSES = [
    "select",
    "where",
    "group by",
    "having",
    "window",
    "order by",
    "limit",
    "offset",
    "fetch",
    "for",
]
_WRITE_CLAUSES = ["returning", "on conflict", "when matched", "when not matched"]
FROM_CLAUSE_TERMINATOR = keyword_pattern(
    *_QUERY_CLAUSES, *_WRITE_CLAUSES, "union", "intersect", "except"
)
FROM_CLAUSE = rf"(?is)(?:{keyword_pattern('from')}|{keyword_pattern('using')}(?={IDENTIFIER}|;))(?:\W++|(?!{FROM_CLAUSE_TERMINATOR})\w++)*+"
BEFORE_TABLE = rf"(?:{keyword_pattern('from', 'join', 'using')}|,\s*+)"
_SOURCE_TABLE = f"(?i){BEFORE_TABLE}{_TABLE_PREFIX}({QUALIFIED_NAME})"

_QUERY_KEYWORD = "(?i)" + keyword_pattern(
    "select", "update", "delete from", "merge into"
)
_JOIN_KEYWORD = "(?i)" + keyword_pattern("join")


def verb(outer_scope: Column) -> Column:
    """Return the statement's verb in its original case, skipping a leading ``WITH``; null if not in ``VERBS``."""
    return null_if_empty(F.regexp_extract(outer_scope, _VERB, 1))


def extract_primary_table(outer_scope: Column) -> Column:
    """Return the name parts of the first table that the statement modifies or, for ``SELECT``, reads."""
    return name_parts(
        F.regexp_extract(
            F.regexp_replace(outer_scope, FROM_WITHOUT_TABLE, "= "), _PRIMARY_TABLE, 1
        )
    )


def extract_target_table(outer_scope: Column) -> Column:
    """Return the name parts of the table that the statement writes rows to or deletes rows from."""
    return name_parts(F.regexp_extract(outer_scope, WRITE_TARGET, 1))


def extract_source_tables(scopes: Column) -> Column:
    """Return the name parts of every table a write statement reads, at any depth of its ``split_scopes`` output.

    ``FROM`` introduces tables only in query scopes, not in expressions such as ``extract(year FROM a.day)``.
    """
    # Strip everything through the target name so "DELETE FROM target" is not mistaken for a source.
    outer_scope = F.regexp_replace(scopes["outer"], WRITE_TARGET, "")
    inner_scopes = F.transform(
        scopes["inner"],
        lambda scope: F.when(scope.rlike(_QUERY_KEYWORD), scope).when(
            scope.rlike(_JOIN_KEYWORD), F.concat(F.lit("from "), scope)
        ),
    )
    # Search all scopes as one string, separated by a keyword that terminates any open clause.
    queries = F.regexp_replace(
        F.concat_ws(" select ", outer_scope, inner_scopes), FROM_WITHOUT_TABLE, "= "
    )
    from_clauses = F.array_join(
        F.regexp_extract_all(queries, F.lit(FROM_CLAUSE), 0), " "
    )
    return F.transform(
        F.regexp_extract_all(from_clauses, F.lit(_SOURCE_TABLE), 1), name_parts
    )


def name_parts(name: Column) -> Column:
    """Split a masked name into unmasked parts in reverse order: the table, then its schema if present."""
    return F.transform(
        F.reverse(F.regexp_extract_all(name, F.lit(r"[^.\s]+"), 0)), unmasked_name
    )


def qualified(parts: Column) -> Column:
    """Convert name parts to a struct of lowercase ``schema`` and ``name``, where ``name`` is ``schema.table``."""
    schema = F.coalesce(F.lower(F.get(parts, 1)), F.lit(DEFAULT_SCHEMA))
    name = F.concat(schema, F.lit("."), F.lower(F.get(parts, 0)))
    return F.struct(name.alias("name"), schema.alias("schema"))
