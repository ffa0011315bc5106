"""SQL parsing cases with handwritten expected results. All SQL, including malformed statements, is synthetic."""

import pytest

from tallyhouse.plans.lineage import statements
from tallyhouse.sources import schemas
from tests.support import create_df

SPLIT_CASES = {
    "a; b;; ;c": [("a", "a"), ("b", "b"), ("c", "c")],
    "a ';' \";\" $$;$$; b": [("a ';' \";\" $$;$$",) * 2, ("b", "b")],
    "a 'it''s;'; b '\\'; c": [("a 'it''s;'",) * 2, ("b '\\'",) * 2, ("c", "c")],
    "a -- don't; stop\r\nb; c": [("a -- don't; stop\r\nb", "a  \nb"), ("c", "c")],
    "a/* ; /* ' */b */; c": [("a/* ; /* ' */b */", "a b */"), ("c", "c")],
    "a '--' '/*'; b": [("a '--' '/*'",) * 2, ("b", "b")],
    "a /*/ ; */ - -1 / 2 $1": [("a /*/ ; */ - -1 / 2 $1", "a   - -1 / 2 $1")],
    "a; -- tail": [("a", "a")],
    "a; /* never closed; b": [("a", "a")],
    "\v\f\u3000a\u3000\t": [("\u3000a\u3000",) * 2],
    "": [],
}

DEFECT_CASES = {
    "select 'open": "unclosed",
    'select ("open': "unclosed",
    "do $$ begin": "unclosed",
    "select 1 /*/": "unclosed",
    "select 'it''": "unclosed",
    "select (1": "unbalanced",
    "select )(": "unbalanced",
    "execute (x": "unbalanced",
    "/* why */ Execute plan": "dynamic",
    "select $$($$": "dynamic",
    "DO'x'": "dynamic",
    "done; executed; do_it": None,
    "select '$$', \"$$\", '(' /* $$ ) */ -- '": None,
}

STATEMENT_CATALOG_CASES = {
    'Insert Into "My.Schema" . "T ""1"""(a) values (1)': (
        "Insert",
        "My.Schema",
        'T "1"',
    ),
    "with recursive a(x) as (select 1), merge as not materialized (delete from x.y) UPDATE only db.DW.t t set a = 1": (
        "UPDATE",
        "DW",
        "t",
    ),
    "with a as (select 1 from x.y) select * from a": ("select", None, "a"),
    "select (select 1 from x.y), extract(day from a.b), 'from c.d' from dw.t": (
        "select",
        "dw",
        "t",
    ),
    "select a is distinct from b.c from dw.t": ("select", "dw", "t"),
    "select * from (select 1 from x.y) a, dw.t": ("select", None, None),
    "select * from ops.series(1)": ("select", None, None),
    "select (1 from x.y": ("select", None, None),
    "create unlogged table if not exists dw.明细 (a int)": ("create", "dw", "明细"),
    "create or replace temp view v as select 1": ("create", None, "v"),
    "create index i on dw.t (a)": ("create", None, None),
    "drop materialized view if exists dw.a, dw.b": ("drop", "dw", "a"),
    "alter table if exists only dw.t add c int": ("alter", "dw", "t"),
    "truncate table_list": ("truncate", None, "table_list"),
    "truncate table": ("truncate", None, None),
    "drop table temp.t": ("drop", "temp", "t"),
    "insert into dw.t (a, b": ("insert", "dw", "t"),
    "grant select on dw.t to readers": (None, None, None),
    "with a as (select 1": (None, None, None),
    "update only (dw.t) set a = 1": ("update", "dw", "t"),
    "select * from ONLY ( a . window )": ("select", "a", "window"),
    "selection": (None, None, None),
}

TABLE_LINEAGE_CASES = {
    "insert into dw.t select * from a.x, only a.y y left join a.z on y.i = z.i, a.w": "dw.t: a.w a.x a.y a.z",
    "insert into dw.t select * from (a.x join (a.y cross join a.z) using (i)) j, a.w": "dw.t: a.w a.x a.y a.z",
    "insert into dw.t select b.c, d.e from a.x group by b.c, d.e order by f.g using <, h.i": "dw.t: a.x",
    "insert into dw.t select substring(a.b from c.d), trim(from (select 1 from a.y)) from a.x": "dw.t: a.x a.y",
    "insert into dw.t select 1 from a.x join a.y on b.c is not distinct from d.e, a.z": "dw.t: a.x a.y a.z",
    "insert into dw.t select 1 from a.x join a.y on i = any(array[b.c, d.e]) and j = array[f.g, h.i]": "dw.t: a.x a.y",
    "insert into dw.t select 1 from a.f (1) f, lateral a.g(f.x) g, lateral (select 1 from a.x) h": "dw.t: a.x",
    "insert into dw.t select * from a.x on conflict (i) do update set a = 1, b.c = excluded.c": "dw.t: a.x",
    "insert into dw.t (select 1 from a.x) except (select 1 from a.y) returning b.c, d.e": "dw.t: a.x a.y",
    'INSERT INTO"DW"."T"SELECT*FROM"A"/**/."from (x.y",db.a.Z,"b.c"': "dw.t: a.from (x.y a.z",
    "insert into dw.t select a.from, b.c as from, d.e, '' from a.x where n = 'from a.no'": "dw.t: a.x",
    "insert into t select * from a.x, bare": "<default>.t: a.x",
    "insert into dw.t select * from dw.t": "dw.t: dw.t",
    "with m as (delete from a.x returning *) insert into dw.t select * from m": "dw.t: a.x",
    "update dw.t t set a = 1, b = c.d from a.x, a.y where c.i = t.i": "dw.t: a.x a.y",
    "update dw.t set a = 1 where exists (select from a.z for update of b, c)": "dw.t: a.z",
    "delete from only dw.t t using (select 1 from a.x) x, a.y": "dw.t: a.x a.y",
    "merge into dw.t using a.x on true when matched then update set a = 1, b.c = (select 1 from a.y)": "dw.t: a.x a.y",
    "create materialized view dw.v (a) as select 1 from a.x with no data": "dw.v: a.x",
    "insert into dw.t "
    + "select * from (" * 300
    + "select 1 from a.x"
    + ") s" * 300: "dw.t: a.x",
    "insert into dw.t select 1 from a.x where i in ("
    + "f('x'), " * 20_000
    + "(select 1 from a.y))": "dw.t: a.x a.y",
    "insert into dw.t select * from only (a.x)": "dw.t: a.x",
    "update only (dw.t) set a = 1 from a . window w": "dw.t: a.window",
    "insert into dw.t select x. from, y.b from a.x x, a.y y": "dw.t: a.x a.y",
    "insert into dw.t select .5, 1. from a.x": "dw.t: a.x",
    "delete from dw.t where a = 1": None,
    "create table dw.t partition of a.x for values from (1) to (2)": None,
    "select * into dw.t from a.x": None,
    "copy dw.t from a.x": None,
    "insert into dw.t select * from a.x where (": None,
}

# "=" marks a direct copy, "<" a derived column, and "?" an ambiguous source table.
COLUMN_LINEAGE_CASES = {
    "insert into dw.t (p, q) select x.a, x.b + y.c from s.x join s.y on x.i = y.i where x.d > 0": "p=x.a q<x.b q<y.c",
    "insert into dw.t select a, b as p, coalesce(c, round(d)) q, 1 as r, 'e' as s from s.x": "a=x.a p=x.b q<x.c q<x.d",
    "insert into dw.t (p) select a from s.x, s.y": "p=x.a? p=y.a?",
    "insert into dw.t select x.* from s.x join s.y using (i)": "*=x.*",
    "insert into dw.t (p) select a from s.x union all select b from s.y": "p=x.a p=y.b",
    "insert into dw.t (select a from s.x) union (select b as a from s.y)": "a=x.a a=y.b",
    "insert into dw.t (p) select u.a from (select a, c from s.x union select b, d from s.y) u": "p=x.a p=y.b",
    "insert into dw.t (p, q) select * from (select a, -b from s.x) u": "p=x.a q<x.b",
    "insert into dw.t select u.a from (select * from s.x) u, s.y": "a=x.a",
    "with w(m) as (select a from s.x), v as (select m * 2 as n from w) insert into dw.t select n from v": "n<x.a",
    "insert into dw.t with recursive r as (select a from s.x union select a + 1 from r) select a from r": "a<x.a",
    "create view dw.t as select case when a is null then b::numeric end p, extract(year from c) q from s.x": (
        "p<x.a p<x.b q<x.c"
    ),
    "insert into dw.t (p) select (select y.b + x.a from s.y where y.i = x.i) from s.x": "p<x.a p<y.b",
    "insert into dw.t (p) select rank() over (partition by a order by b desc nulls last) from s.x": "p<x.a p<x.b",
    'insert into dw.t ("P") select distinct "X"."金额" from s.x as "X"': "p=x.金额",
    "update dw.t t set p = x.a, q = t.q + 1, r = 0 from s.x where x.i = t.i": "p=x.a q<t.q",
    "with w as (select a, b from s.x) update dw.t set (p, q) = (select b, a from w)": "p=x.b q=x.a",
    "merge into dw.t using s.x u on true when matched then update set p = u.a"
    " when not matched then insert (q, r) values (u.b, lower(u.c))": "p=x.a q=x.b r<x.c",
    "insert into dw.t (p) select sum(a) filter (where b > 0) from s.x": "p<x.a",
    "insert into dw.t (p, q) select a::timestamp without time zone, b::double precision from s.x": "p<x.a q<x.b",
    "insert into dw.t select a + interval '1' day as p, cast(b as character varying) q from s.x": "p<x.a q<x.b",
    "insert into dw.t (p) select sum(a) over (order by range range between 1 preceding and current row) from s.x": (
        "p<x.a p<x.range"
    ),
    "insert into dw.t (p, q) select x.a, y.b from (s.x x join s.y y on x.i = y.i)": "p=x.a q=y.b",
    "insert into dw.t (p, q) values (1, (select max(a) from s.x)), ((select b from s.y), 2)": "p=y.b q<x.a",
    "insert into dw.t (p, q, r) select u.v, v, a from s.x x, lateral unnest(x.arr) u(v)": "p<x.arr q<x.arr r=x.a",
    "insert into dw.t as t (p) select a from s.x on conflict (p) do update set q = t.r + excluded.p": (
        "p=x.a q<t.r q<x.a"
    ),
    "with r as (select x.a, r.* from r, s.x) insert into dw.t select * from r": "a=x.a",
    "insert into dw.t values (1)": "",
    "delete from dw.t using s.x": "",
}

# Scripts that pass columns through temporary tables, mapped to the expected column lineage of dw.t.
SCRIPT_LINEAGE_CASES = {
    "create temp table w as select a, b + 1 as c from s.x; insert into dw.t select w.* from w": "a=x.a c<x.b",
    "create temp table w as select a, b from s.x; insert into dw.t (p, q) select * from w": "p=x.a q=x.b",
    "create table w as select * from s.x; create table v as select -a as m from w; insert into dw.t select m from v": (
        "m<x.a"
    ),
    "insert into w (m) select a from s.x; truncate w; insert into w (m) select b from s.x;"
    " insert into dw.t select m from w; insert into w (m) select c from s.x": "m=x.b",
    "insert into dw.t select a from unknown": "",
}

COLUMNS_BY_TABLE = {"dw.t": ["p", "q", "r"], "s.x": ["a", "b"], "s.y": ["c"], "s.z": []}

SCHEMA_AWARE_LINEAGE_CASES = {
    "insert into dw.t select * from s.x": "p=x.a q=x.b",
    "insert into dw.t select c, x.* from s.x, s.y": "p=y.c q=x.a r=x.b",
    "insert into dw.t (r, p) select * from s.x": "p=x.b r=x.a",
    "insert into dw.t (p) select d from s.x, s.z": "p=z.d?",
    "create temp table w as select b, a from s.x; insert into dw.t select * from w": "p=x.b q=x.a",
    "create table dw.t as select * from s.x": "a=x.a b=x.b",
    "insert into dw.t select 0, b + 1 from s.x": "q<x.b",
    "insert into dw.t select * from s.z": "",
    "create table s.y as select b, 1 as one from s.x; insert into dw.t select * from s.y": "p=y.b q=y.one",
    "create view s.v as select * from s.x; create view s.w as select * from s.v; insert into dw.t select * from s.w": (
        "p=w.a q=w.b"
    ),
    "insert into dw.t select * from s.y; create table s.y as select a from s.x": "p=y.c",
    "create table dw.t as select 1 as m, 2 as n; insert into dw.t select * from s.x": "m=x.a n=x.b",
    "create table dw.t as select * from s.z; insert into dw.t select a from s.x": "",
    "create table w as select a as m from s.x; insert into w select c from s.y; insert into dw.t select m from w": (
        "p=x.a p=y.c"
    ),
}


@pytest.fixture
def findings(spark):
    """Return a function that runs an analysis on SQL scripts and groups the result rows by script."""

    def run_analysis(analysis, scripts) -> dict[str, list]:
        scripts = list(scripts)
        log_df = create_df(
            spark,
            schemas.EXEC_LOG,
            [{"id": run_id, "sql_code": sql} for run_id, sql in enumerate(scripts)],
        )
        rows_by_script = {script: [] for script in scripts}
        for row in analysis(log_df).orderBy("statement_no").collect():
            rows_by_script[scripts[row.id]].append(row)
        return rows_by_script

    return run_analysis


def test_splits_scripts_on_semicolons_outside_quotes_and_comments(findings):
    results = findings(statements.log_statements, SPLIT_CASES)
    assert {
        script: [(row.raw_text, row.clean_text) for row in rows]
        for script, rows in results.items()
    } == SPLIT_CASES


def test_lineage_errors_reports_first_error(findings):
    results = findings(statements.lineage_errors, DEFECT_CASES)
    assert {
        script: rows[0].reason if rows else None for script, rows in results.items()
    } == DEFECT_CASES


def test_statement_catalog_preserves_verb_and_table_case(findings):
    results = findings(statements.statement_catalog, STATEMENT_CATALOG_CASES)
    assert {
        script: (row.verb, row.schema_name, row.table_name)
        for script, (row,) in results.items()
    } == STATEMENT_CATALOG_CASES


def test_extracts_source_tables_at_any_depth_without_false_positives(findings):
    def format_lineage(rows):
        return (
            f"{rows[0].target_table}: {' '.join(sorted(row.source_table for row in rows))}"
            if rows
            else None
        )

    results = findings(statements.statement_lineage, TABLE_LINEAGE_CASES)
    assert {
        script: format_lineage(rows) for script, rows in results.items()
    } == TABLE_LINEAGE_CASES
