"""Generators for small edge-case tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the truncated SQL and the corrupted files. Values are sampled
from short lists, so keys collide often.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

RUN_TIME = datetime(2024, 1, 30, 12)

TABLES = [
    "hot",
    "Hot",
    "dwd_raw",
    "DWD_upper",
    "明细",
    "",
    *(f"t{number}" for number in range(24)),
]
PROJECTS = [f"2101-990001-47-01-00000{number}" for number in range(4)] + [
    "2101-990001-47-01-000009-FS001"
]
WORKS = [f"{project}-{number:04d}" for project in PROJECTS for number in range(12)] + [
    "short",
    "fs-lower",
    "",
]
LICENCE_NUMBERS = ["无", "", "L1 ", "short", *(f"L{number}" for number in range(90))]
SOURCE_NAMES = "coded_1 coded_2 pair_1 pair_2 pair_3 pair_4 override manual_1 manual_2 details".split()
ADDRESSES = ["甲路1号", "乙路2号", ""]
REGISTERED_NUMBERS = ["建字第123456789012345号", "无", "", "987654321098765"]
PERMIT_NUMBERS = [*REGISTERED_NUMBERS, "123456789012345", "建字第 12345678-9012345 号"]
SHORT_NAMES = [
    "厂房",
    "宿舍楼",
    "宿舍楼A",
    "---",
    "***",
    "",
    "一号楼(东)",
    "一号楼东",
    "𠀀𠀁𠀂",
]
REGISTERED_NAMES = [
    *SHORT_NAMES,
    "一二三四五六七八九十",
    "一二三四五六七八九十。",
    "澄江路安置小区一号楼装修工程",
    "澄江路安置小区（一号楼）装修工程",
    "啊" * 12,
]
NAMES = [
    *REGISTERED_NAMES,
    "新建澄江路安置小区一号楼装修工程",
    "澄江路安置小区_Ⅱ号楼装修工程",
    "啊" * 11,
]

STATEMENTS = [
    "insert into {0} select * from {1} a join {2} b using (id) where a.day = '2024-01-0{3}'",
    "INSERT INTO {0}(x, y)\r\nSELECT a.x, extract(year from a.day) FROM/* ; */{1} a, ops.split(a.kind) s, {2}",
    "with fresh as (select * from {1}) update {0} t set (x, y) = (select x, y from fresh) where t.x <> ';'",
    "delete from {0} t using {1} a where t.x is distinct from a.x -- from old.stock",
    "merge into {0} using (select * from {1}) s on true when matched then update set x = s.x, y = s.y",
    "create temp table scratch as select * from {1} where note = 'it''s /* open'",
    "truncate table {0}",
    "select count(*) from {1}",
    "do $$ begin delete from {0}; end $$",
    "analyze {0}",
    "-- nothing but a comment",
    "",
]
SCRIPT_ENDINGS = [""] * 5 + [
    ";",
    "; update dw.t1 set note = 'cut; of",
    "; insert into dw.t2 (a, b",
    "; /* los",
]

PAGE_LINES = [
    "云岫市 第一人民医院综合楼建设项目工程",
    "一期",
    "",
    "2023年3月5日",
    "2023 年 3 月 5 日",
    "一二三四五六七八九十一二",
    "一二三四五六七八九十一二三",
    "本项目符合国土空间规划要求。123456789012345",
    "旧号987654321098765已收回。1234567890123456",
    "1、第一条说明",
    "1、",
    "2、第二条说明",
    "注:本副本由云岫市规划档案馆出具，仅限窗口核验",
    "云岫市云岫市规划档案馆规划档案馆",
    "注意",
    "\ufeff控制\x07字符\u3000与\u2028分隔符号都不打印",
    "𠀀𠀁𠀂𠀃𠀄𠀅𠀆",
    "  两个  空格  ",
]
SCALE_KEYS = [
    *"建筑面积 总建筑面积 建筑层数 地上 建筑高度 用地面积 其中:计容面积 地下室建筑面积 未知".split(),
    "",
]
SCALE_VALUES = [
    *"120.5平方米 0平方米 0.0 -3米 12. 12.5 1.2.3 3.米 7 007 a:b : 12,500 DN100-DN200".split(),
    *"地上3层 地上十层 地上二十层 地下拾贰层 地上叁拾壹层 地上两层 地上零层 地上一百层".split(),
    *"地层 地上二三层 地上1层、2层 地上3层层 地上１层".split(),
    "约 80 ㎡",
    "5\u3000米",
    "1.5\n米",
    "",
]
BARE_NUMBERS = [
    *"12.5 3d 1__0 _1 .5 5. . NaN +Infinity 0x1p3 １２ 1e 2.5.1".split(),
    " -1_000e+3\n",
]


class _RandomSampler(random.Random):
    def hot(self, values, null_rate: float = 0.06):
        """Sample like ``any``, but force the first value a third of the time to simulate a hot key."""
        return self.any(values[:1] if self.random() < 1 / 3 else values, null_rate)

    def any(self, values, null_rate: float = 0.06):
        return None if self.random() < null_rate else self.choice(values)

    def time(self, days_back: int, step: timedelta = timedelta(hours=12)):
        """Sample a timestamp offset from the run time by a multiple of ``step``, with up to a microsecond of jitter."""
        boundary = RUN_TIME - step * self.randrange(
            -2, timedelta(days=days_back) // step
        )
        return self.any(
            [boundary + timedelta.resolution * jitter for jitter in (0, 0, 0, 1, -1)]
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 8)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    draw = _RandomSampler(seed)
    with_unique_ids = {
        "row_snapshots": (_generate_snapshot, 750),
        "exec_log": (_run, 700),
        "permit_files": (_file, 120),
        "certificates": (_generate_certificate, 250),
    }
    with_duplicates = {
        "row_rules": (_generate_rule, len(TABLES)),
        "approval_items": (_generate_approval_item, 150),
        "approval_history": (_generate_approval_action, 300),
        "flow_defs": (_generate_flow_definition, 45),
        "permits": (_permit, 250),
        "permit_sources": (_generate_permit_source, 320),
        "project_registry": (_generate_registry_entry, 45),
        "staff_records": (_generate_staff_record, 500),
    }
    tables = {
        name: [generate_row(draw, number) for number in range(count)]
        for name, (generate_row, count) in (with_unique_ids | with_duplicates).items()
    }
    return tables | {name: draw.with_copies(tables[name]) for name in with_duplicates}


def _generate_snapshot(draw: _RandomSampler, number: int) -> tuple:
    count = draw.hot([100, 100, 0, 70, 150, 50, 130, -1, 2**40])
    taken_at = draw.time(draw.choice([9, 9, 40]))
    return (
        2**33 + number,
        draw.any([1, 2]),
        draw.hot(TABLES),
        count,
        taken_at,
        None,
        draw.any(["note"], 0.8),
    )


def _generate_rule(draw: _RandomSampler, number: int) -> tuple:
    thresholds = [30.0, 50.0, 0.0, -5.0, math.nan, math.inf]
    return (
        [*TABLES[:-3], "t1", "typo", None][number],
        draw.hot(thresholds),
        draw.hot(thresholds),
        draw.any([1, 7]),
    )


def _generate_statement(draw: _RandomSampler) -> str:
    # Edges mostly point to higher-numbered tables; an occasional back edge creates cycles.
    target = draw.randrange(24)
    sources = [
        max(target - draw.choice([1, 2, 2, 3, 4, 5, 0] * 6 + [-1]), 0) for _ in range(2)
    ]
    names = [
        draw.hot(["dw.t{}", 'DW."t{}"', "db.dw . t{}"], 0).format(table)
        for table in [target, *sources]
    ]
    return draw.choice(STATEMENTS).format(*names, draw.randrange(1, 3))


def _run(draw: _RandomSampler, number: int) -> tuple:
    script = ";\n".join(
        _generate_statement(draw) for _ in range(draw.randrange(3))
    ) + draw.choice(SCRIPT_ENDINGS)
    begin_time = draw.time(draw.choice([1, 12]), timedelta(minutes=30))
    return (
        2**33 + number,
        draw.hot(["ops.busy", "OPS.busy", "../escape", "作业/甲", "", "quiet"]),
        draw.hot(["w1", "w2", "w3", "w4", "w5", "w6", "w10", ""]),
        draw.any(["1、load", "10、publish", "2、clean", "audit", "", "１ wide"]),
        draw.hot(
            [
                f"{schema}{name}"
                for name in TABLES[:12]
                for schema in ("dw.", "", "DB.DW.")
            ]
        ),
        draw.any([100, 0, -1, 2**40]),
        begin_time,
        begin_time
        and draw.any(
            [
                begin_time + timedelta(minutes=minutes)
                for minutes in (-30, 0, 30, 90, 720)
            ]
        ),
        draw.hot(
            [1.5, 3.0, 2.25, 0.0, -1.0, 1e-7, 2e23, 12345678.9, math.nan, math.inf]
        ),
        draw.hot(
            [
                script,
                STATEMENTS[0].format("dw.t3", "dw.t2", "dw.t1", draw.randrange(1, 9)),
            ]
        ),
        draw.hot(["成功", "成功", "失败", "失败", "成功 ", "失败 "]),
        draw.any(
            [
                "lock 12 held",
                " lock 7 held\v",
                "Lock 7 held",
                "",
                "超时\n30秒",
                "\u3000disk",
            ]
        ),
        draw.any(["", "补跑"], 0.5),
    )


def _generate_flow_key(draw: _RandomSampler) -> tuple:
    return draw.any(["f1", "f2"]), draw.hot("12")


def _generate_step_key(draw: _RandomSampler) -> tuple:
    return draw.any(["s1", "s2", "s3"]), draw.hot("12")


def _generate_approval_item(draw: _RandomSampler, _number: int) -> tuple:
    item_id = draw.hot([f"i{item}" for item in range(40)])
    department = draw.any(["dept", "Dept", "部门"], 0.3)
    return (
        item_id,
        draw.hot(WORKS[:15]),
        department,
        *_generate_flow_key(draw),
        *_generate_step_key(draw),
    )


def _generate_approval_action(draw: _RandomSampler, number: int) -> tuple:
    item_id = draw.hot([f"i{item}" for item in [*range(30), *range(40, 45)]])
    status = draw.hot(
        ["reviewing", "paused", "approved", "refused", "withdrawn", "Approved"]
    )
    return (
        number,
        item_id,
        status,
        "状态",
        draw.any("ab"),
        "经办",
        draw.time(80),
        f"意见 {number}",
    )


def _generate_flow_definition(draw: _RandomSampler, number: int) -> tuple:
    stage_key = (*_generate_flow_key(draw), draw.any("123"))
    if number % 3 == 0:
        return "stage", *stage_key, draw.any("ab"), draw.any("ab"), draw.any("ab")
    return (
        "step",
        *stage_key,
        None,
        None,
        None,
        *_generate_step_key(draw),
        draw.any("ab"),
        draw.any("ab"),
        draw.any("01"),
    )


def _generate_issue_fields(draw: _RandomSampler) -> tuple:
    prices = [Decimal("0.01"), Decimal("9999999999999999.99")]
    return draw.any([date(2021, 12, 31), date(2022, 1, 1)]), draw.any(prices)


def _permit(draw: _RandomSampler, _number: int) -> tuple:
    codes = (
        draw.any(PROJECTS, 0.5),
        draw.any(WORKS, 0.8),
        draw.any(PROJECTS, 0.8),
        draw.any(WORKS, 0.9),
    )
    site = (
        draw.any(NAMES),
        draw.any(NAMES),
        draw.any(ADDRESSES),
        draw.any(PERMIT_NUMBERS),
    )
    return draw.hot(LICENCE_NUMBERS), *codes, *site, *_generate_issue_fields(draw)


def _generate_permit_source(draw: _RandomSampler, _number: int) -> tuple:
    works_code = (
        draw.any(WORKS)
        if draw.random() < 0.3
        else f"{draw.choice(WORKS)}{draw.randrange(9)}"
    )
    works = draw.any(PROJECTS, 0.3), works_code, draw.any(NAMES), draw.any(ADDRESSES)
    return (
        draw.choice(SOURCE_NAMES),
        draw.any(LICENCE_NUMBERS),
        *works,
        *_generate_issue_fields(draw),
    )


def _generate_registry_entry(draw: _RandomSampler, _number: int) -> tuple:
    works = (
        draw.any(WORKS),
        draw.any(REGISTERED_NAMES),
        draw.any(ADDRESSES),
        draw.any(REGISTERED_NUMBERS),
    )
    return draw.hot(PROJECTS), draw.any(SHORT_NAMES), *works


def _generate_staff_record(draw: _RandomSampler, _number: int) -> tuple:
    record_type = draw.choice(
        "person work_info company_member project_member exam training".split() * 8
        + ["project"]
    )
    person = draw.hot([f"p{number}" for number in range(25)])
    company = draw.hot(["c1", "c2", ""])
    return (
        record_type,
        person,
        company,
        draw.any(PROJECTS),
        draw.hot([0, 0, 1, 2]),
        draw.time(34),
    )


def _generate_page(draw: _RandomSampler) -> str:
    line_endings = ["\n", "\n", "\r\n", "\r", " "]
    lines = [
        draw.choice(PAGE_LINES) + draw.hot(line_endings, 0)
        for _ in range(draw.randrange(10))
    ]
    return "".join(lines) + draw.choice(["", *PAGE_LINES[:4]])


def _file(draw: _RandomSampler, number: int) -> tuple:
    content = "\f".join(_generate_page(draw) for _ in range(draw.randrange(4))).encode()
    corrupted = [content + b"\xe4\xba", b"\xed\xa0\x80", b"\xc0\x80" + content]
    return f"file {number}.txt", RUN_TIME, draw.any([content] * 9 + corrupted)


def _generate_certificate(draw: _RandomSampler, number: int) -> tuple:
    scale_text = "".join(
        draw.choice(SCALE_KEYS)
        + draw.choice("：:")
        + draw.choice(SCALE_VALUES)
        + draw.hot("，,；;（）。\t", 0)
        for _ in range(draw.randrange(7))
    )
    field_names = [
        "证书编号",
        "项目名称",
        "建设单位(个人)",
        "建设单位（个人）",
        "sert_id",
        "SERT_ID",
        "",
    ]
    entries = [
        draw.any([(draw.hot(field_names), draw.any(PERMIT_NUMBERS, 0.2))])
        for _ in range(draw.randrange(6))
    ]
    return (
        number,
        draw.time(9),
        draw.any([scale_text] * 3 + [draw.choice(BARE_NUMBERS)]),
        draw.any([entries]),
    )
