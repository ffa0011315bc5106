"""Lexical parsing of logged PostgreSQL scripts: statements, comments, quotes and parentheses.

All parsing is left-to-right regex matching. Possessive quantifiers are used throughout to keep
run time linear and JVM stack depth constant on scripts of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.functions.text import trim_whitespace

# As in PostgreSQL, any non-ASCII character is valid in an identifier.
WORD_CHARACTER = r"[\w$\P{ASCII}]"

# An unterminated quote or comment extends to the end of the script.
_LITERAL = r"'[^']*+'?|\$\$(?s:.*?)(?:\$\$|\z)"
_QUOTED_NAME = r'"[^"]*+"?'
_COMMENT = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
_PLAIN = r"""[^;'"$/-]++|\$(?!\$)|/(?!\*)|-(?!-)"""
_CLOSED_QUOTE_OR_COMMENT = (
    r"""'[^']*+'|"[^"]*+"|\$\$(?s:.*?)\$\$|--[^\n]*+|/\*(?s:.*?)\*/"""
)

# Jobs embed their load date in their SQL as a literal.
DATE_LITERAL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

_STATEMENT = f"(?:{_PLAIN}|{_LITERAL}|{_QUOTED_NAME}|{_COMMENT})++"
_UP_TO_COMMENT = rf"\G((?:{_PLAIN}|{_LITERAL}|{_QUOTED_NAME})*+)(?:{_COMMENT})"
_UP_TO_LITERAL = rf"\G((?:{_PLAIN}|{_QUOTED_NAME})*+)(?:{_LITERAL})++"
_UP_TO_DATE = rf"\G((?:{_PLAIN}|;|{_QUOTED_NAME}|{_COMMENT}|(?!{DATE_LITERAL})(?:{_LITERAL}))*+){DATE_LITERAL}"
_ALL_CLOSED = rf"\A(?:{_PLAIN}|{_CLOSED_QUOTE_OR_COMMENT})*+\z"
_NON_PAREN_TEXT = rf"""(?:[^()'"$]++|{_LITERAL}|{_QUOTED_NAME}|\$)++"""
_DYNAMIC_SQL = rf"(?i)\A(?:(?:execute|do)(?!{WORD_CHARACTER})|(?:{_PLAIN}|'[^']*+'|{_QUOTED_NAME})*+\$\$)"
_SPACED_DOT = rf"""("|(?<!{WORD_CHARACTER})(?!\d){WORD_CHARACTER}++)\s*+\.\s*+(?=["*]|(?!\d){WORD_CHARACTER})"""
_ONLY_WITH_PARENS = rf"""(?i)(?<!{WORD_CHARACTER}|\.)(only)\s*+\(\s*+((?:{WORD_CHARACTER}|[".])++)\s*+\)"""
_MAY_NEED_NORMALIZATION = r"(?i)\.\s|\s\.|only\s*+\("
_INNERMOST_PARENS = r"\(([^()]*+)\)"

# Placeholder that ``split_scopes`` substitutes for a nested scope. No statement can contain an unquoted semicolon.
SCOPE_PLACEHOLDER = r";\d++;"


def split_statements(script: Column | str) -> Column:
    """Split a script into statements, returned as an array of (``raw_text``, ``clean_text``) structs.

    The script is split on semicolons outside quotes and comments. In ``clean_text``, each comment is
    replaced with a space. Both fields are trimmed, and empty or comment-only statements are dropped.
    """

    def build_statement(raw: Column) -> Column:
        may_have_comment = raw.contains("--") | raw.contains("/*")
        clean = F.when(
            may_have_comment, F.regexp_replace(raw, _UP_TO_COMMENT, "$1 ")
        ).otherwise(raw)
        return F.struct(
            trim_whitespace(raw).alias("raw_text"),
            trim_whitespace(clean).alias("clean_text"),
        )

    raw_statements = F.regexp_extract_all(script, F.lit(_STATEMENT), 0)
    return F.filter(
        F.transform(raw_statements, build_statement),
        lambda statement: statement["clean_text"] != "",
    )


def mask_date_literals(script: Column) -> Column:
    """Replace a script's date literals with empty literals, leaving each statement's lineage unchanged.

    A simple replace can only corrupt quoted identifiers, so the quote-aware regex runs only on scripts that have them.
    """
    quote_aware = F.regexp_replace(script, _UP_TO_DATE, "$1''")
    fast_path = F.regexp_replace(script, DATE_LITERAL, "''")
    return (
        F.when(~script.contains("'"), script)
        .when(script.contains('"'), quote_aware)
        .otherwise(fast_path)
    )


def get_unparseable_reason(raw_text: Column, clean_text: Column) -> Column:
    """Return why a statement's lineage cannot be parsed (``unclosed``, ``unbalanced`` or ``dynamic``), or null."""
    # The depth stays negative after an unmatched closing parenthesis.
    final_depth = F.aggregate(
        F.regexp_extract_all(
            F.regexp_replace(clean_text, _NON_PAREN_TEXT, ""), F.lit("."), 0
        ),
        F.lit(0),
        lambda depth, paren: F.when((paren == "(") & (depth >= 0), depth + 1).otherwise(
            depth - 1
        ),
    )
    return (
        F.when(~raw_text.rlike(_ALL_CLOSED), "unclosed")
        .when(final_depth != 0, "unbalanced")
        .when(clean_text.rlike(_DYNAMIC_SQL), "dynamic")
    )


def mask_quoted_text(clean_text: Column) -> Column:
    """Mask a statement's quoted text so it cannot be mistaken for SQL syntax.

    Literals are emptied and the contents of quoted identifiers are hex-encoded. Whitespace around the
    dots in qualified names is removed, as are parentheses around a name that follows ``ONLY``.
    """

    def normalize_names(sql: Column) -> Column:
        normalized = F.regexp_replace(
            F.regexp_replace(sql, _SPACED_DOT, "$1."), _ONLY_WITH_PARENS, "$1 $2 "
        )
        return F.when(sql.rlike(_MAY_NEED_NORMALIZATION), normalized).otherwise(sql)

    parts = F.split(F.regexp_replace(clean_text, _UP_TO_LITERAL, "$1''"), '"')
    encoded = F.transform(
        parts, lambda part, index: F.when(index % 2 == 1, F.hex(part)).otherwise(part)
    )
    return let(F.array_join(encoded, '"'), normalize_names)


def unmasked_name(part: Column) -> Column:
    """Restore one part of a masked name to its original text, without the enclosing quotes."""
    hex_digits = F.replace(
        F.regexp_replace(part, '^"|"$', ""), F.lit('""'), F.hex(F.lit('"'))
    )
    return F.when(part.startswith('"'), F.unhex(hex_digits).cast("string")).otherwise(
        part
    )


def split_scopes(masked_sql: Column) -> Column:
    """Split a masked statement into scopes: a struct of ``outer`` text, ``inner`` texts and nesting ``depth``.

    Each pair of parentheses or square brackets is replaced with ``;n;``, where ``inner[n]`` holds its
    contents. Every scope is then flat, so a regex can match it without tracking nesting. Scopes are
    extracted one level at a time, innermost first, to any depth.
    """

    def extract_innermost_scopes(acc: Column, _: Column) -> Column:
        text, inner = acc["outer"], acc["inner"]
        with_placeholders = F.transform(
            F.split(text, _INNERMOST_PARENS),
            lambda part, index: F.when(index == 0, part).otherwise(
                F.concat(
                    F.lit(";"),
                    (F.size(inner) + index - 1).cast("string"),
                    F.lit(";"),
                    part,
                )
            ),
        )
        return F.struct(
            F.array_join(with_placeholders, "").alias("outer"),
            F.concat(
                inner, F.regexp_extract_all(text, F.lit(_INNERMOST_PARENS), 1)
            ).alias("inner"),
            (acc["depth"] + 1).alias("depth"),
        )

    def extract_all_scopes(text: Column) -> Column:
        initial = F.struct(
            text.alias("outer"),
            F.expr("CAST(array() AS array<string>) AS inner"),
            F.expr("0 AS depth"),
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), _max_nesting_depth(text)),
            initial,
            extract_innermost_scopes,
        )

    normalized_sql = F.replace(
        F.replace(masked_sql, F.lit("["), F.lit("(")), F.lit("]"), F.lit(")")
    )
    return let(normalized_sql, extract_all_scopes)


def _max_nesting_depth(sql: Column) -> Column:
    def update_depth(acc: Column, paren: Column) -> Column:
        depth = F.when(paren == "(", acc[0] + 1).otherwise(
            F.greatest(acc[0] - 1, F.lit(0))
        )
        return F.array(depth, F.greatest(depth, acc[1]))

    return F.aggregate(
        F.regexp_extract_all(sql, F.lit("[()]"), 0), F.expr("array(0, 0)"), update_depth
    )[1]
