"""Text column expressions: Java-style trim, regex splits and replacements.

All are native Spark expressions, so they stay inside whole-stage codegen and
work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 at either end, as Java's String.trim removes them.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Trim control characters and spaces (code points up to U+0020) at both ends."""
    return F.regexp_replace(col_of(c), _JAVA_TRIM, "")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line, as line readers do."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def norm_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text: the usual key for case- and space-insensitive grouping."""
    return F.lower(java_trim(c))


def split_padded(c: Column | str, separator: str, n: int, trim: bool = True) -> list[Column]:
    """Split on a regex into exactly ``n`` parts: trimmed, padded with "", extras dropped.

    A NULL input gives NULL in every part.
    """
    src = col_of(c)
    parts = F.split(src, separator)
    out = []
    for i in range(n):
        part = F.get(parts, i)
        if trim:
            part = java_trim(part)
        out.append(F.when(src.isNotNull(), F.coalesce(part, F.lit(""))))
    return out


def split_limited(c: Column | str, separator: str, n: int) -> list[Column]:
    """Split into at most ``n`` untrimmed parts, the last keeping the remainder; missing parts NULL."""
    parts = F.split(col_of(c), separator, n)
    return [F.get(parts, i) for i in range(n)]


def replace_all_literal(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace every non-overlapping occurrence of a literal text, left to right."""
    return F.replace(col_of(c), F.lit(pattern), F.lit(replacement))


def replace_first_literal(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace only the first occurrence of a literal text; unchanged when absent."""
    src = col_of(c)
    if pattern == "":
        return F.concat(F.lit(replacement), src)
    pos = F.instr(src, pattern)
    return F.when(pos > 0, F.overlay(src, F.lit(replacement), pos, F.lit(len(pattern)))).otherwise(src)


def replace_all_regex(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace every Java-regex match; ``$n`` in the replacement refers to groups."""
    return F.regexp_replace(col_of(c), pattern, replacement)


_PREFIX_GROUP = "cvprefix"


def _shift_groups_in_replacement(replacement: str) -> str:
    out = []
    i = 0
    while i < len(replacement):
        ch = replacement[i]
        if ch == "\\" and i + 1 < len(replacement):
            out.append(replacement[i : i + 2])
            i += 2
        elif ch == "$" and i + 1 < len(replacement) and replacement[i + 1].isdigit():
            j = i + 1
            while j < len(replacement) and replacement[j].isdigit():
                j += 1
            out.append("${" + "g" + replacement[i + 1 : j] + "}")
            i = j
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def _count_groups(pattern: str) -> int:
    return re.compile(pattern).groups


def replace_first_regex(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace only the first Java-regex match.

    Spark has no replace-first, so the pattern is anchored behind a lazy prefix
    group: ``\\A(?<prefix>(?s:.*?))(?:pattern)``.  The user's numbered groups are
    rewritten to named groups so ``$1`` keeps its meaning whatever digits follow.
    """
    n_groups = _count_groups(pattern)
    # Name every capturing group of the user's pattern in order of appearance.
    named = []
    idx = 0
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            named.append(pattern[i : i + 2])
            i += 2
            continue
        if ch == "[":
            j = i + 1
            if j < len(pattern) and pattern[j] == "^":
                j += 1
            if j < len(pattern) and pattern[j] == "]":
                j += 1
            while j < len(pattern) and pattern[j] != "]":
                j += 2 if pattern[j] == "\\" else 1
            named.append(pattern[i : j + 1])
            i = j + 1
            continue
        if ch == "(" and not pattern.startswith("(?", i):
            idx += 1
            named.append(f"(?<g{idx}>")
            i += 1
            continue
        named.append(ch)
        i += 1
    body = "".join(named)
    if idx != n_groups:
        raise ValueError(f"unsupported group syntax in pattern {pattern!r}")
    # Back-references \n in the pattern refer to the renamed groups.
    body = re.sub(r"\\(\d+)", lambda m: "\\k<g" + m.group(1) + ">", body)
    anchored = r"\A(?<" + _PREFIX_GROUP + r">(?s:.*?))(?:" + body + ")"
    repl = "${" + _PREFIX_GROUP + "}" + _shift_groups_in_replacement(replacement).replace("${g0}", "$0")
    if "$0" in repl:
        raise ValueError("$0 is not supported in a replace-first replacement")
    return F.regexp_replace(col_of(c), anchored, repl)
