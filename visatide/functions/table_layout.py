"""Extract the tables from an HTML page and lay out their merged cells.

Both steps need a stack or a cursor over the tags, which is slow to emulate with Spark's built-in functions.
``html_tables`` runs this module on Arrow batches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from operator import itemgetter

from visatide.functions.markup import ATTRIBUTE, EQUALS, MARKUP, NAME_END, VALUE
from visatide.functions.text import WHITE_SPACE
from visatide.functions.unescaping import unescape

# Column indices are 32-bit integers.
_MAX_COLUMNS = 1 << 31

_STRUCTURAL_TAGS = "t[dhr]|table|thead|tbody|tfoot|caption|template"
_TAG = re.compile(
    f"<(?:(/?(?:{_STRUCTURAL_TAGS}))(?:>|{NAME_END}({ATTRIBUTE}*+)>?)|{MARKUP})",
    re.I | re.A,
)
_ATTRIBUTE_PAIR = re.compile(rf"([^\s/>=]++)(?:{EQUALS}({VALUE}))?", re.A)
_POSITIVE_INT = re.compile(r"""["']?\s*0*+([1-9][0-9]*+)\s*["']?""")

# (tag name, raw attribute string, decoded text fragments between tags)
Cell = tuple[str, str | None, list[str]]
Table = list[list[Cell]]


def find_tables(html: str) -> list[Table]:
    """Return a page's tables in the order of their opening tags.

    Rows, cells and text belong to their innermost table. Unclosed cells and rows end where the next one begins.
    """
    tables, stack = [], []
    table = row = fragments = None
    template_depth = 0
    parts = _TAG.split(html)
    for name, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        tag = name.lower() if name else None
        if tag == "template":
            template_depth += 1
        elif tag == "/template":
            template_depth = max(template_depth - 1, 0)
        elif tag is None or template_depth:
            pass
        elif tag in ("td", "th") and row is not None:
            fragments = []
            row.append((tag, attributes, fragments))
        elif tag in ("/td", "/th"):
            fragments = None
        elif tag == "tr" and table is not None:
            row, fragments = [], None
            table.append(row)
        elif tag == "table":
            stack.append((table, row, fragments))
            table, row, fragments = [], None, None
            tables.append(table)
        elif tag == "/table" and stack:
            table, row, fragments = stack.pop()
        else:
            row = fragments = None
        if text and fragments is not None and not template_depth:
            fragments.append(unescape(text) if "&" in text else text)
    return tables


def cell_texts(table: Table) -> list[list[str]]:
    """Return each row's cell values, ignoring spans. Each value concatenates the cell's trimmed text fragments."""
    return [
        [
            "".join([text.strip(WHITE_SPACE) for text in fragments])
            for _, _, fragments in row
        ]
        for row in table
    ]


def grid(table: Table) -> dict:
    """Resolve each row into the column ranges covered by its own cells and by rowspans from earlier rows.

    A cell starts at the first free column, and the earlier cell takes precedence where two overlap. Spans are
    stored as ranges, so their cost does not depend on their width.
    """
    rows, active_spans = [], []
    for row_index, cells in enumerate(table):
        cell_ranges, free = [], [(0, math.inf)]
        active_spans = [span for span in active_spans if span[0] > row_index]
        for _, left, end, value in active_spans:
            cell_ranges += [
                (first, last, value, True)
                for first, last in _allocate_columns(free, left, end)
            ]
        for _, attributes, fragments in cells:
            height, width = _parse_spans(attributes) if attributes else (1, 1)
            left, value = free[0][0], "".join(fragments).strip(WHITE_SPACE) or None
            if left + width > _MAX_COLUMNS:
                return {"failure": "span_too_wide"}
            cell_ranges += [
                (first, last, value, first > left)
                for first, last in _allocate_columns(free, left, left + width)
            ]
            active_spans.append((row_index + height, left, left + width, value))
        rows.append(
            (
                all(tag == "th" for tag, _, _ in cells) if cells else None,
                sorted(cell_ranges),
            )
        )
    return {"rows": rows}


def _allocate_columns(free: list[tuple], left: int, end: int) -> list[tuple[int, int]]:
    """Remove ``[left, end)`` from the sorted ``free`` ranges in place and return the inclusive ranges allocated."""
    low = bisect_right(free, left, key=itemgetter(1))
    high = bisect_left(free, end, key=itemgetter(0))
    overlaps = free[low:high]
    if overlaps:
        free[low:high] = [
            (start, stop)
            for start, stop in ((overlaps[0][0], left), (end, overlaps[-1][1]))
            if start < stop
        ]
    return [(max(start, left), min(stop, end) - 1) for start, stop in overlaps]


def _parse_spans(attributes: str) -> list[int]:
    """Parse rowspan and colspan. Values over ten digits are capped, as they exceed any table's dimensions anyway."""
    values = {
        name.lower(): value
        for name, value in reversed(_ATTRIBUTE_PAIR.findall(attributes))
    }
    matches = (
        _POSITIVE_INT.fullmatch(values.get(name, "")) for name in ("rowspan", "colspan")
    )
    return [
        1 if not match else int(match[1]) if len(match[1]) <= 10 else 10**10
        for match in matches
    ]
