"""Extract visible text and form fields from raw HTML.

The regexes handle quoted attribute values, comments and scripts. They use possessive quantifiers and accept end
of input in place of any closing delimiter, so they run in linear time on malformed pages. The public patterns
behave the same in Java and Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from visatide.functions.arrays import bind
from visatide.functions.entities import decode_entities

NAME_END = r"(?![^\s/>])"
EQUALS = r"\s*+=\s*+"
VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
ATTRIBUTE = rf"(?:[\s/]++|[^>][^\s/>=]*+(?:{EQUALS}{VALUE})?)"


def _raw_element_pattern(tag_name: str) -> str:
    closing_tag = f"/{tag_name}{NAME_END}"
    return f"{tag_name}{NAME_END}{ATTRIBUTE}*+(?:[^<]++|<(?!{closing_tag}))*+{ATTRIBUTE}*+>?"


# Matches what follows the "<" of a comment, an entire script or style element, a tag, or a declaration.
MARKUP = "|".join(
    [
        r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)",
        _raw_element_pattern("script"),
        _raw_element_pattern("style"),
        rf"/?[a-z]++(?:>|[^\s/>]*+{ATTRIBUTE}*+>?)",
        r"[!?/][^>]*+>?",
    ]
)


def extract_page_text(html: Column | str) -> Column:
    """Return a page's visible text in lowercase, preserving whitespace.

    Tags are removed without inserting a separator, so words split by inline tags are rejoined.
    """
    text = F.when(
        F.regexp_like(html, F.lit("<(?i:template)")), _strip_markup_and_templates(html)
    ).otherwise(F.regexp_replace(html, f"(?i)<(?:{MARKUP})", ""))
    return F.lower(decode_entities(text, html))


def _strip_markup_and_templates(html: Column | str) -> Column:
    """Remove markup and the contents of template elements, tracking depth because templates can be nested."""
    # "<!" always starts markup, so after this replacement it only occurs in the inserted markers.
    marked = F.regexp_replace(
        html, f"(?i)<(?:(/?template){NAME_END}{ATTRIBUTE}*+>?|{MARKUP})", "<!$1>"
    )
    # The aggregation copies the text at every marker, so remove the innermost templates first.
    pruned = F.regexp_replace(
        marked, "(?i)<!template>(?:[^<]++|<(?!![/t]))*+<!/template>", "<!>"
    )
    segments = F.split(
        F.concat(F.lit("/>"), F.regexp_replace(pruned, "(?<!<)<!>", "")), "<!"
    )

    def merge_segment(acc: Column, segment: Column) -> Column:
        depth_delta = (
            F.when(segment.startswith("/"), -1)
            .when(segment.startswith(">"), 0)
            .otherwise(1)
        )
        depth = F.greatest(acc["depth"] + depth_delta, F.lit(0))
        text = F.when(depth == 0, F.substr(segment, F.instr(segment, ">") + 1))
        return F.struct(
            depth.alias("depth"), F.concat_ws("", acc["text"], text).alias("text")
        )

    return F.aggregate(
        segments, F.expr("named_struct('depth', 0, 'text', '')"), merge_segment
    )["text"]


def extract_input_value(html: Column | str, element_id: str) -> Column:
    """Return the decoded ``value`` of the first input with this ID; null if the input or attribute is missing."""
    id_pattern = f"(?-i:{re.escape(element_id)})"
    id_attr = rf"""id{EQUALS}(?:"{id_pattern}"|'{id_pattern}'|{id_pattern}(?![^\s>]))"""
    target = rf"input{NAME_END}(?=(?:(?!{id_attr}){ATTRIBUTE})*+{id_attr})"
    prefix = rf"(?:[^<]++|<(?!{target})(?:{MARKUP})?+)*+"
    attr_name = r"value(?![^\s/>=])"
    attribute = F.regexp_extract(
        html,
        rf"(?i)\A{prefix}<{target}(?:(?!{attr_name}){ATTRIBUTE})*+({attr_name}(?:{EQUALS}{VALUE})?)",
        1,
    )
    value_pattern = rf"""(?is)\Avalue(?:{EQUALS}(?:"([^"]*+)"?|'([^']*+)'?|(.*+)))?"""
    value = bind(
        attribute,
        lambda attr: F.when(
            attr != "", F.regexp_replace(attr, value_pattern, "$1$2$3")
        ),
    )
    return decode_entities(value, html)
