"""HTML anchor and URL expressions that run inside the JVM.

Anchors are found with regular expressions over the page text after
comments, scripts and styles are cut out; relative references are resolved
against the page address following RFC 3986 section 5.2, with dot segments
removed by a fold over the path segments.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Comments, scripts and styles hold no anchors; an unterminated one runs to the end.
_HIDDEN = (r"(?is)<!--.*?(?:-->|$)"
           r"|<script\b[^>]*>.*?(?:</script\s*>|$)"
           r"|<style\b[^>]*>.*?(?:</style\s*>|$)")

# An a element's href value: attributes before it are skipped whole, so a
# data-href or a quoted '>' in an earlier attribute cannot mislead the match.
_ATTR = r"""(?:\s+[^\s"'>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?)"""
_HREF = r"(?is)<a" + _ATTR + r"""*?\s+href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""

# A character reference in an attribute value. A named one without its semicolon
# is plain text if a letter, a digit or an equals sign follows, as in ?a=1&copy=2.
_REFERENCE = re.compile(r"&(?:#\d+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=])))")


def visible_html(page: Column) -> Column:
    """Page text without comments, scripts and styles."""
    return F.regexp_replace(page, F.lit(_HIDDEN), F.lit(" "))


def href_values(page: Column) -> Column:
    """Raw href tokens of all anchors in document order (quotes kept)."""
    return F.regexp_extract_all(visible_html(page), F.lit(_HREF), 1)


def unquote_attribute(token: Column) -> Column:
    """Strip the quotes of an attribute token and decode character references."""
    quoted = token.startswith('"') | token.startswith("'")
    value = F.when(quoted, F.regexp_extract(token, r"(?s)^.(.*).$", 1)).otherwise(token)
    return decode_references(value)


@F.pandas_udf(StringType())
def _decode(values: pd.Series) -> pd.Series:
    return values.map(lambda v: v and _REFERENCE.sub(lambda m: html.unescape(m[0]), v))


def decode_references(value: Column) -> Column:
    """Decode every decimal, hexadecimal and named character reference, once.

    HTML names over two thousand characters, so the short attribute values
    (never the page) pass through Python's own table of them.
    """
    return _decode(value)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4: drop '.' segments and let '..' remove its parent."""
    absolute = path.startswith("/")
    segs = F.split(path, "/", -1)
    tail = F.when(absolute, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(1)))).otherwise(segs)
    empty = F.array().cast("array<string>")
    kept = F.aggregate(
        tail, empty,
        lambda acc, s: (F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
                        .when(s == ".", acc)
                        .otherwise(F.concat(acc, F.array(s)))))
    kept = F.when(F.element_at(segs, -1).isin(".", ".."), F.concat(kept, F.array(F.lit(""))))\
        .otherwise(kept)
    joined = F.array_join(kept, "/")
    return F.when(path == "", path).when(absolute, F.concat(F.lit("/"), joined)).otherwise(joined)


def resolve_reference(base: Column, ref: Column) -> Column:
    """Resolve ``ref`` against the absolute address ``base`` (RFC 3986 5.2.2).

    References with a scheme of their own are returned unchanged.
    """
    b_scheme = F.regexp_extract(base, r"^([^:/?#]+):", 1)
    b_auth = F.regexp_extract(base, r"^[^:/?#]+://([^/?#]*)", 1)
    b_path = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    b_no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    b_no_frag = F.regexp_extract(base, r"^([^#]*)", 1)

    r_path = F.regexp_extract(ref, r"^([^?#]*)", 1)
    r_rest = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    origin = F.concat(b_scheme, F.lit("://"), b_auth)

    net_auth = F.regexp_extract(ref, r"^//([^/?#]*)", 1)
    net_path = F.regexp_extract(ref, r"^//[^/?#]*([^?#]*)", 1)
    merged = F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path))\
        .otherwise(F.concat(F.regexp_replace(b_path, r"[^/]*$", ""), r_path))

    return (F.when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), ref)
            .when(ref.startswith("//"),
                  F.concat(b_scheme, F.lit("://"), net_auth, remove_dot_segments(net_path), r_rest))
            .when(ref.startswith("?"), F.concat(b_no_query, ref))
            .when((ref == "") | ref.startswith("#"), F.concat(b_no_frag, ref))
            .when(r_path.startswith("/"), F.concat(origin, remove_dot_segments(r_path), r_rest))
            .otherwise(F.concat(origin, remove_dot_segments(merged), r_rest)))
