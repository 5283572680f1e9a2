"""Unoptimized standard-library reference parsers for pages and archives, used to verify the Spark jobs."""

import csv
import io
import json
import re
import zipfile
import zlib
from collections import Counter
from html.parser import HTMLParser

from visatide.functions.text import NO_BREAK_SPACE, WHITE_SPACE, ZERO_WIDTH_SPACE
from visatide.plans.quotas.tables import CONTENT_FIELD_ID


class ParsedPage(HTMLParser):
    """Parse HTML into visible ``text``, ``inputs`` and ``tables``. Each table is a list of rows of cells."""

    def __init__(self, html: str | None):
        super().__init__()
        self.text, self.inputs, self.tables = "", [], []
        self._open = []
        self._hidden = 0
        self._in_text = False
        self.feed(html or "")
        self.close()

    def handle_comment(self, data):
        self._in_text = False

    def handle_starttag(self, tag, attrs):
        self._in_text = False
        self._hidden += tag in ("script", "style", "template")
        if tag == "input":
            self.inputs.append(dict(attrs))
        elif self._hidden:
            return
        elif tag == "table":
            self.tables.append([])
            self._open.append({"rows": self.tables[-1], "row": None, "cell": None})
        elif tag == "tr" and self._open:
            self._open[-1].update(row=[], cell=None)
            self._open[-1]["rows"].append(self._open[-1]["row"])
        elif tag in ("td", "th") and self._open and self._open[-1]["row"] is not None:
            self._open[-1]["cell"] = {**dict(attrs), "tag": tag, "pieces": []}
            self._open[-1]["row"].append(self._open[-1]["cell"])

    def handle_endtag(self, tag):
        self._in_text = False
        if self._hidden:
            self._hidden -= tag in ("script", "style", "template")
        elif tag == "table" and self._open:
            self._open.pop()
        elif tag in ("tr", "thead", "tbody") and self._open:
            self._open[-1].update(row=None, cell=None)
        elif tag in ("td", "th") and self._open:
            self._open[-1]["cell"] = None

    def handle_data(self, data):
        if not self._hidden:
            self.text += data
            if self._open and self._open[-1]["cell"]:
                text_nodes = self._open[-1]["cell"]["pieces"]
                text_nodes.append(text_nodes.pop() + data if self._in_text else data)
        self._in_text = True


def texts(table: list) -> list[list[str]]:
    return [
        ["".join(node.strip(WHITE_SPACE) for node in cell["pieces"]) for cell in row]
        for row in table
    ]


def build_cell_grid(table: list) -> dict[tuple[int, int], tuple[str | None, bool]]:
    def parse_span(cell: dict, attribute: str) -> int:
        value = (cell.get(attribute) or "").strip()
        return max(int(value), 1) if value.isdecimal() else 1

    grid = {}
    for top, row in enumerate(table):
        for cell in row:
            left = next(column for column in range(10_000) if (top, column) not in grid)
            text = "".join(cell["pieces"]).strip(WHITE_SPACE) or None
            for r in range(top, min(top + parse_span(cell, "rowspan"), len(table))):
                for c in range(left, left + parse_span(cell, "colspan")):
                    grid.setdefault((r, c), (text, (r, c) != (top, left)))
    return grid


def deduplicate_names(names: list[str]) -> list[str]:
    seen, result = Counter(), []
    for name in names:
        result.append(f"{name}.{seen[name]}" if seen[name] else name)
        seen[name] += 1
    return result


def parse_hidden_content(html: str) -> tuple[str, int | None, str | None]:
    field = next(
        (
            attrs
            for attrs in ParsedPage(html).inputs
            if attrs.get("id") == CONTENT_FIELD_ID
        ),
        {},
    )
    if "value" not in field:
        return "no_field", None, None
    try:
        items = json.loads(field["value"] or "").get("content") or []
    except (ValueError, AttributeError):
        return "bad_json", None, None
    return "ok", len(items), "".join(item.get("block") or "" for item in items)


def parse_quota_table(page: dict) -> tuple[list[str], list[list[str | None]]] | None:
    """Return the column names and data rows of the page's quota table, before any column is dropped or filled."""
    if page["http_status"] != 200:
        return None
    is_national = page["page_kind"] == "national"
    tables = ParsedPage(
        parse_hidden_content(page["html"])[2] if is_national else page["html"]
    ).tables
    if not tables:
        return None

    def clean_text(text: str | None) -> str | None:
        text = (text or "").replace(ZERO_WIDTH_SPACE, "")
        return (text if is_national else text.replace(NO_BREAK_SPACE, " ")).strip(
            WHITE_SPACE
        ) or None

    table = tables[0]
    grid = build_cell_grid(tables[0])
    width = max((column + 1 for _, column in grid), default=0)
    rows = [
        [clean_text(grid.get((r, c), [None])[0]) for c in range(width)]
        for r in range(len(table))
    ]
    first_data_row = next(
        (r for r, row in enumerate(table) if any(cell["tag"] == "td" for cell in row)),
        len(table),
    )
    header_count = max((r + 1 for r in range(first_data_row) if table[r]), default=0)
    return [
        (header_count and rows[header_count - 1][c]) or f"col_{c}" for c in range(width)
    ], rows[header_count:]


def parse_formatted_int(text: str | None) -> int | None:
    digits = (text or "").replace(",", "")
    return int(digits) if re.fullmatch("[0-9]{1,9}", digits) else None


def find_matching_rules(page: dict, rules: list[dict]) -> list[dict]:
    if not is_reachable(page):
        return []
    text = ParsedPage(page["html"]).text.lower()
    return [
        rule
        for rule in sorted(rules, key=lambda rule: rule["priority"])
        if rule["state"] == page["state"]
        and all(phrase in text for phrase in rule["all_of"])
        and (not rule["any_of"] or any(phrase in text for phrase in rule["any_of"]))
    ]


def is_reachable(page: dict) -> bool:
    return page["http_status"] == 200 and page["html"] is not None


def unzip(archive: dict) -> list[tuple[str, bytes]] | None:
    if archive["http_status"] != 200 or archive["body"] is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(archive["body"])) as zip_file:
            return [
                (info.filename, zip_file.read(info))
                for info in zip_file.infolist()
                if not info.is_dir()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def read_csv_members(archive: dict) -> list[tuple[str, list[str], list[dict]]]:
    """Return the path, header and records of each readable CSV member, omitting null values from the records."""
    members = []
    for name, content in unzip(archive) or []:
        try:
            text = io.StringIO(content.decode("utf-8-sig"), newline="")
            header, *records = filter(None, csv.reader(text, strict=True))
        except (ValueError, csv.Error):
            continue
        if name.lower().endswith(".csv"):
            null_values = ("", "NA", "N/A", "NaN", "null", "NULL")
            members.append(
                (
                    name,
                    header,
                    [
                        {k: v for k, v in zip(header, r) if v not in null_values}
                        for r in records
                    ],
                )
            )
    return members
