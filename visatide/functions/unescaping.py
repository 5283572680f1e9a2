"""HTML entity decoding for individual strings, run on executors."""

from __future__ import annotations

import html
import re

_LONG_DECIMAL = re.compile(r"&#([0-9]{9,})")


def unescape(text: str) -> str:
    """Decode like ``html.unescape``, but without failing on decimal entities with thousands of digits.

    Eight significant digits already exceed the Unicode range and decode to U+FFFD, so the rest can be truncated.
    """
    return html.unescape(
        _LONG_DECIMAL.sub(lambda entity: f"&#0{entity[1].lstrip('0')[:8]}", text)
    )
