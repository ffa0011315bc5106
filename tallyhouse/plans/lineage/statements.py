"""Parse logged SQL scripts into the operation, sources and target of each statement.

Jobs run the same scripts every day, so the expensive regexes are evaluated once per distinct script
and the results are joined back to the runs on a hash of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import sql_tables, sql_text
from tallyhouse.functions.binding import let, once
from tallyhouse.functions.text import escape_sql_quotes
from tallyhouse.operators.spread import analyse_distinct_texts

TITLE_EXCERPT_LENGTH = 35


def script_lineage(script: Column) -> Column:
    """Return one struct per statement in a script, with its ``clean_text`` and any ``error`` or ``edges``."""

    def extract_edges(scopes: Column) -> Column:
        sources = F.filter(
            sql_tables.extract_source_tables(scopes), lambda parts: F.size(parts) > 1
        )
        return let(
            sql_tables.qualified(sql_tables.extract_target_table(scopes["outer"])),
            lambda target: F.when(
                target["name"].isNotNull(),
                F.transform(
                    F.array_distinct(F.transform(sources, sql_tables.qualified)),
                    lambda source: F.struct(
                        source["name"].alias("source_table"),
                        source["schema"].alias("source_model"),
                        target["name"].alias("target_table"),
                        target["schema"].alias("target_model"),
                    ),
                ),
            ),
        )

    def parse_statement(statement: Column) -> Column:
        scopes = sql_text.split_scopes(
            sql_text.mask_quoted_text(statement["clean_text"])
        )
        return let(
            sql_text.get_unparseable_reason(
                statement["raw_text"], statement["clean_text"]
            ),
            lambda error: F.struct(
                statement["clean_text"].alias("clean_text"),
                error.alias("error"),
                F.when(error.isNull(), let(scopes, extract_edges)).alias("edges"),
            ),
        )

    return F.transform(sql_text.split_statements(script), parse_statement)


def table_pairs(lineage: Column) -> Column:
    """Return the distinct (``source_table``, ``target_table``) pairs in a ``script_lineage`` result."""
    edges = F.flatten(F.array_compact(lineage["edges"]))
    return F.array_distinct(
        F.transform(edges, lambda edge: edge.dropFields("source_model", "target_model"))
    )


def written_tables(script: Column) -> Column:
    """Return the distinct tables modified by a script's parseable statements, regardless of their sources."""

    def extract_target_name(statement: Column) -> Column:
        outer_scope = sql_text.split_scopes(
            sql_text.mask_quoted_text(statement["clean_text"])
        )["outer"]
        name = let(
            sql_tables.extract_target_table(outer_scope),
            lambda parts: sql_tables.qualified(parts)["name"],
        )
        return F.when(
            sql_text.get_unparseable_reason(
                statement["raw_text"], statement["clean_text"]
            ).isNull(),
            name,
        )

    return F.array_distinct(
        F.array_compact(
            F.transform(sql_text.split_statements(script), extract_target_name)
        )
    )


def script_catalog(script: Column) -> Column:
    """Return a struct of ``verb``, ``schema_name``, ``table_name`` and ``title`` for each statement in a script."""
    return catalog_entries(sql_text.split_statements(script))


def catalog_entries(statements: Column) -> Column:
    """Build the ``script_catalog`` result for a script that is already split into ``statements``."""

    def parse_header(outer_scope: Column) -> Column:
        return F.struct(
            sql_tables.verb(outer_scope).alias("verb"),
            sql_tables.extract_primary_table(outer_scope).alias("parts"),
        )

    def build_entry(header: Column, clean_text: Column, statement_no: Column) -> Column:
        verb = header["verb"]
        schema = F.get(header["parts"], 1)
        table = F.get(header["parts"], 0)
        action = F.concat_ws("", verb, F.lit(" "), schema, F.lit(".\n"), table)
        excerpt = F.concat(
            F.substring(clean_text, 1, TITLE_EXCERPT_LENGTH), F.lit(" ...")
        )
        title = F.concat(
            statement_no.cast("string"),
            F.lit(". "),
            F.when(verb.isNull(), excerpt).otherwise(action),
        )
        return F.struct(
            verb.alias("verb"),
            schema.alias("schema_name"),
            table.alias("table_name"),
            title.alias("title"),
        )

    def describe_statement(statement: Column, index: Column) -> Column:
        outer_scope = sql_text.split_scopes(
            sql_text.mask_quoted_text(statement["clean_text"])
        )["outer"]
        return let(
            let(outer_scope, parse_header),
            lambda header: build_entry(header, statement["clean_text"], index + 1),
        )

    return F.transform(statements, describe_statement)


def with_script_analysis(
    runs: DataFrame,
    output_col: str,
    analysis: Callable[[Column], Column],
    script: Column | None = None,
) -> DataFrame:
    """Filter to runs with SQL and add ``analysis`` as ``output_col``, computed once per distinct ``script``."""
    analysis_col = once(analysis(F.col("text"))).alias(output_col)
    return analyse_distinct_texts(
        runs.where("sql_code IS NOT NULL"),
        F.col("sql_code") if script is None else script,
        "id",
        lambda scripts: scripts.select("text_key", analysis_col),
    )


def with_lineage(
    runs: DataFrame, output_col: str, projection: Callable[[Column], Column]
) -> DataFrame:
    """Add a ``projection`` of ``script_lineage`` via ``with_script_analysis``, ignoring date literal differences."""
    masked_sql = sql_text.mask_date_literals(F.col("sql_code"))
    return with_script_analysis(
        runs,
        output_col,
        lambda script: let(script_lineage(script), projection),
        masked_sql,
    )


def log_statements(log: DataFrame) -> DataFrame:
    """Return one row per logged statement, numbered within its script, with raw and comment-free text."""
    exploded = log.select("id", F.posexplode(sql_text.split_statements("sql_code")))
    return exploded.selectExpr("id", "pos + 1 AS statement_no", "col.*")


def statement_catalog(log: DataFrame) -> DataFrame:
    """Return the SQL verb, primary table and display title of each logged statement."""
    runs = with_script_analysis(log, "catalog", script_catalog)
    return runs.selectExpr("id", "posexplode(catalog)").selectExpr(
        "id", "pos + 1 AS statement_no", "col.*"
    )


def statement_lineage(log: DataFrame) -> DataFrame:
    """Return one row per logged statement and schema-qualified source table, with the target table."""
    return (
        with_lineage(log, "edges", lambda lineage: lineage["edges"])
        .selectExpr("id", "posexplode(edges)")
        .selectExpr("id", "pos + 1 AS statement_no", "inline(col)")
        .select("id", "statement_no", "source_table", "target_table")
    )


def lineage_errors(log: DataFrame) -> DataFrame:
    """Return logged statements that are truncated, have unbalanced brackets or use dynamic SQL."""

    def find_parse_errors(script: Column) -> Column:
        checked_statements = F.transform(
            sql_text.split_statements(script),
            lambda statement, index: F.struct(
                (index + 1).alias("statement_no"),
                sql_text.get_unparseable_reason(
                    statement["raw_text"], statement["clean_text"]
                ).alias("reason"),
                statement["raw_text"].alias("raw_text"),
            ),
        )
        return F.filter(
            checked_statements, lambda statement: statement["reason"].isNotNull()
        )

    return (
        with_script_analysis(log, "defects", find_parse_errors)
        .selectExpr("id", "function_name", "work_id", "inline(defects)")
        .select("id", "statement_no", "function_name", "work_id", "reason", "raw_text")
    )


def lineage_rows(log: DataFrame) -> DataFrame:
    """Return every edge with its originating run and statement, plus an error row per unparseable statement."""
    return (
        with_script_analysis(log, "lineage", script_lineage)
        .selectExpr(
            "id",
            "function_name",
            "work_step",
            "work_id",
            "fun_time",
            "posexplode(lineage)",
        )
        .where("col.error IS NOT NULL OR size(col.edges) > 0")
        .select("*", escape_sql_quotes("col.clean_text").alias("sql_code"))
        .selectExpr("*", "inline_outer(col.edges)")
        .selectExpr(
            "id",
            "source_table",
            "source_model",
            "target_table",
            "target_model",
            "function_name",
            "work_step",
            "sql_code",
            "pos + 1 AS sql_row_number",
            "work_id",
            "col.error AS error",
            "fun_time AS execution_time",
        )
    )


def script_lineage_summary(log: DataFrame) -> DataFrame:
    """Return each logged script's statement and error counts and its source, target and intermediate tables."""

    def summarize_lineage(lineage: Column) -> Column:
        edges = F.flatten(F.array_compact(lineage["edges"]))
        sources = edges["source_table"]
        targets = edges["target_table"]
        return F.struct(
            F.size(lineage).alias("statement_count"),
            F.size(F.filter(lineage["error"], lambda error: error.isNotNull())).alias(
                "error_count"
            ),
            F.sort_array(F.array_except(sources, targets)).alias("source_tables"),
            F.sort_array(F.array_except(targets, sources)).alias("target_tables"),
            F.sort_array(F.array_intersect(sources, targets)).alias(
                "intermediate_tables"
            ),
        )

    runs = with_lineage(log, "summary", summarize_lineage)
    return runs.select("id", "function_name", "work_id", "summary.*")
