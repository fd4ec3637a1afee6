"""Small edge-case input tables that are far dirtier than production data. All text is synthetic.

They include nulls in every column, unusual whitespace, malformed numbers, invalid codes and corrupt files.
A third of the wage rows are duplicates of a single row.
"""

import csv
import io
import re
from html import escape
from random import Random

from tests.support.documents import build_zip, workbook
from tests.support.tables import timestamp_at_hour, build_landed_file_rows
from wagemill.schemas import SKILL_COLUMNS, SKILL_MEASURES, WAGE_COLUMNS, WAGE_MEASURES

PADDING = [
    " ",
    "\t",
    "\n",
    "\r\n",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x85",
    "\u2028",
]
MISSING_VALUES = [
    None,
    None,
    "",
    "  ",
    "N/A",
    "NaN",
    "-nan",
    "NULL",
    " n/a ",
    "NA",
    "None",
]
NUMERIC_EDGE_CASES = [
    "*",
    "**",
    "#",
    "~",
    "1,200",
    "$9",
    "9d",
    "9F",
    "0x1p3",
    "inf",
    "Infinity",
    "1e999",
    "1e3",
    "1E-2",
    "+5",
    ".5",
    "5.",
    ".",
    "-",
    "0",
    "-0",
    "0.00",
    "-7",
    "1_000",
    "1 2",
    "١٢",
    "\x0112",
    "1e",
    "12\u200b",
]
TEXTS = [
    "Nurses",
    "NURSES",
    "nurses  of old",
    "Äbtissin",
    "Звезда 7",
    "調査 📎",
    'say "hi", twice',
    "a\\b\\",
    "two\nlines",
    "cr\ronly",
    "cr\r\nlf",
    "#first",
    "X",
    "\ufeffmark",
    "z\uffee",
    "z😀",
    "'quote",
    "${x}",
    "٣ and ²",
]
PARENT_CODES = [
    f"{group}-{number:04}"
    for group in (11, 29, 48)
    for number in (0, 10, 11, 12, 21, 22, 31)
]
INVALID_CODES = ["00-0000", "480007", "48–0007", "4-00071", "29-", "AB-1234", "٢٩-0011"]
STATES = ["MD", "MD", "MD", "VA", "VA", "DC", "PA"]
AREAS = [f"{number:07}" for number in range(12)]


class _TestDataGenerator(Random):
    def dirty(self, text: str) -> str | None:
        random_value = self.random()
        if random_value < 0.06:
            return self.choice(MISSING_VALUES)
        if random_value < 0.14:
            return self.choice(
                [self.choice(PADDING) + text, text + self.choice(PADDING)]
            )
        return text.lower() if random_value < 0.2 else text

    def pick(self, choices: list[str]) -> str | None:
        return self.dirty(self.choice(choices))

    def figure(self, low: float, high: float) -> str | None:
        return (
            self.pick(NUMERIC_EDGE_CASES)
            if self.random() < 0.12
            else self.dirty(f"{self.uniform(low, high):.2f}")
        )

    def child(self) -> str:
        parent_code = self.choice([*PARENT_CODES, "99-9999", "480007", "AB-1234", ""])
        return parent_code + self.choice([".00", ".00", ".01", ".1.2", ""])

    def wage(self) -> dict:
        return {
            **{name: self.figure(10, 900) for name in WAGE_MEASURES},
            **{
                name: self.pick(TEXTS)
                for name in ("area_title", "occ_title", "footnote")
            },
            **{
                name: self.pick(["TRUE", "t", "1", "1.0", "Yes", "", "", ""])
                for name in ("annual", "hourly")
            },
            "area": self.pick(AREAS),
            "naics": self.pick(["000000", "541000"]),
            "prim_state": self.pick(STATES),
            "occ_code": self.pick(PARENT_CODES + INVALID_CODES),
            "o_group": self.pick(["detailed"] * 5 + ["Detailed", "major"]),
            "a_mean": self.figure(50_000, 125_000),
            "own_code": "90",
            "pct_total": self.choice(["0.1", ".10", None]),
            "pct_rpt": self.choice([None, "*"]),
        }

    def skill(self) -> dict:
        return {
            **{name: self.pick(TEXTS) for name in SKILL_COLUMNS},
            **{name: self.figure(1, 5) for name in SKILL_MEASURES},
            "onet_soc_code": self.dirty(self.child()),
            "element_id": self.pick(["2.A.1", "2.A.2", "2.B.1", "2.B.2", "it's"]),
            "scale_id": self.pick(["IM", "IM", "LV", "XX"]),
            "rating_date": self.pick(
                ["07/2021", "12/2020", "01/2023", "13/2020", "7/2021", "2023"]
            ),
            "not_relevant": None,
        }

    def revision(self, revision_id: int) -> dict:
        revised_hour = self.randrange(-30, 90)
        hot_key = (
            {"area": AREAS[0], "naics": "000000", "occ_code": PARENT_CODES[2]}
            if revision_id % 3 == 0
            else {}
        )
        return {
            **self.wage(),
            **hot_key,
            "revision_id": revision_id,
            "revised_at": timestamp_at_hour(revised_hour),
            "received_at": timestamp_at_hour(
                revised_hour + self.choice([0, 1, 24, 24.001, 400])
            ),
            "withdrawn": self.random() < 0.25,
            "reason": self.pick(TEXTS),
        }

    def link(self) -> dict:
        tier = self.pick(["Close", "Near", "Near", "Distant", "Distant", "Distant"])
        return {
            "onet_soc_code": self.dirty(self.child()),
            "related_code": self.dirty(self.child()),
            "tier": tier,
        }

    def grid(
        self, make_row, columns: tuple[str, ...], restyle: bool = True
    ) -> list[list]:
        """Generate a header and rows with shuffled columns, sometimes with a missing, extra or duplicate column."""
        names = self.sample(columns, len(columns))
        names = self.choice(
            [names, names, names, names[1:], [*names, "remark"], [*names, names[0]]]
        )
        format_header = (
            self.choice([str.upper, lambda name: f" {name.replace('_', ' / ')} "])
            if restyle
            else str
        )
        rows = [make_row() for _ in range(self.choice([0, 6, 12, 12]))]
        return [
            list(map(format_header, names)),
            *([row.get(name, "Extra") for name in names] for row in rows),
        ]

    def workbook(self, make_row, columns: tuple[str, ...]) -> bytes:
        header, *rows = self.grid(make_row, columns)
        rows = [
            [cell and re.sub("[\x01\x1c\r]", "", cell) for cell in row] for row in rows
        ]
        return workbook(header, *rows[:2], [], [None, ""], *rows[2:])

    def ragged(self, rows: list[list]) -> list[list]:
        return [
            rows[0],
            *(
                self.choice([row, row, row, row, row[:-4], [*row, "more"], []])
                for row in rows[1:]
            ),
        ]

    def csv_file(self) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerows(self.ragged(self.grid(self.wage, WAGE_COLUMNS, restyle=False)))
        return (
            self.choice(["", "\ufeff", "\n"])
            + buffer.getvalue()
            + self.choice(["", "", '1,"cut\noff'])
        )

    def text_file(self) -> str:
        rows = self.ragged(self.grid(self.skill, SKILL_COLUMNS))
        return self.choice(["", "\ufeff"]) + self.choice(["\n", "\r\n"]).join(
            "\t".join(cell or "" for cell in row) for row in rows
        )

    def page(self) -> str:
        columns = (
            "area",
            "prim_state",
            "occ_code",
            "occ_title",
            "tot_emp",
            "h_mean",
            "a_mean",
        )
        closing_tag = self.choice(["</TD>", ""])
        rows = (
            "<tr>"
            + "".join(
                f"<TD><b>{escape((cell or '').replace(chr(10), '@@'))}</b>{closing_tag}"
                for cell in row
            )
            for row in self.ragged(self.grid(self.wage, columns))
        )
        boilerplate = "<!-- <table><td>old --><script>'<table><td>0'</script><table><tr><td>Home<th>&nbsp;</table>"
        return (
            boilerplate + "<table>" + "".join(rows).replace("@@", "<br>") + "</table>"
        )


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _TestDataGenerator(7)
    wages = [generator.wage() for _ in range(400)]
    duplicate_row = {
        **wages[0],
        "occ_code": "48-0011",
        "prim_state": "MD",
        "o_group": "detailed",
        "a_mean": "61000",
    }
    skills = [generator.skill() for _ in range(1200)]
    revisions = [generator.revision(revision_id) for revision_id in range(240)]

    wage_workbooks = [
        generator.workbook(generator.wage, WAGE_COLUMNS) for _ in range(10)
    ]
    extra_members = {"a/": "", "a/é.xlsx.txt": "x"}
    archives = [
        build_zip({**extra_members, "a/b.XLSX": content, "c.xlsx": wage_workbooks[0]})
        for content in wage_workbooks
    ]
    invalid_files = [
        b"",
        b"<html>Too busy</html>",
        archives[0][:200],
        build_zip({}),
        build_zip({"~$lock.xlsx": "locked"}),
    ]
    skill_workbooks = [
        generator.workbook(generator.skill, SKILL_COLUMNS) for _ in range(10)
    ]
    csv_files = [generator.csv_file() for _ in range(16)]
    pages = [None, "", "<p>No table", *(generator.page() for _ in range(10))]
    return {
        "wage_estimates": wages + wages[:15] + [duplicate_row] * 200,
        "skill_ratings": skills + skills[:60],
        "wage_revisions": revisions + revisions[:20] + revisions[3:4] * 100,
        "related_occupations": [generator.link() for _ in range(500)],
        "wage_archives": [
            {**file, "landed_at": timestamp_at_hour(generator.randrange(4))}
            for file in build_landed_file_rows(*archives, *invalid_files, *archives[:4])
        ],
        "skill_workbooks": build_landed_file_rows(
            *skill_workbooks,
            *invalid_files,
            workbook(["%"], ["1"]),
            workbook(),
            *skill_workbooks[:3],
        ),
        "wage_csv_files": build_landed_file_rows(
            *csv_files, "", "\ufeff\r\n", "a,b\nTRUE,1\nfalse, 2", *csv_files[:3]
        ),
        "skill_text_files": build_landed_file_rows(
            *(generator.text_file() for _ in range(12)), "", "Title\t%\na\tb"
        ),
        "wage_pages": [
            {"page_id": n, "url": "", "fetched_at": timestamp_at_hour(n), "html": html}
            for n, html in enumerate(pages)
        ],
        "next_wage_estimates": [
            {**generator.wage(), "release_year": generator.choice([2024, *[2025] * 9])}
            for _ in range(400)
        ],
        "code_crosswalk": [
            {
                "old_code": generator.pick(PARENT_CODES + INVALID_CODES),
                "new_code": generator.pick(PARENT_CODES),
            }
            for _ in range(20)
        ],
    }
