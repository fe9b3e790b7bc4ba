"""Scalar column expressions: time spans, rounding, categories, text and display fields."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def timestamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or an ISO string."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Negative when ``start`` is later. Calendar midnights are not counted: 23:00 to 00:00
    is 0 days.
    """
    return F.timestamp_diff("DAY", start, end)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """``x`` limited to [lo, hi]; ``x`` must not be NULL (greatest/least skip NULLs)."""
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def round_half_even(x: Column, decimals: int) -> Column:
    """Scale by 10**decimals, round half to even, scale back (double arithmetic)."""
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def category_map() -> Column:
    """Map literal tag -> category label."""
    pairs = []
    for tag, label in config.category_of_tag().items():
        pairs += [F.lit(tag), F.lit(label)]
    return F.create_map(*pairs)


def category(topics: Column) -> Column:
    """Label of the first topic, in the repository's own order, that is a known tag.

    Matching is exact (case and spaces count). No match, an empty list or NULL topics
    give the fallback label.
    """
    labels = F.transform(topics, lambda t: F.try_element_at(category_map(), t))
    first = F.try_element_at(F.filter(labels, lambda x: x.isNotNull()), F.lit(1))
    return F.coalesce(first, F.lit(config.OTHER_CATEGORY))


def topic_index(topic: Column) -> Column:
    """0-based index of a seed topic in search order; NULL for any other topic."""
    pos = F.array_position(F.array(*[F.lit(t) for t in config.SEED_TOPICS]), topic)
    return F.when(pos > 0, (pos - 1).cast("int"))


def description_preview(description: Column) -> Column:
    """Description cut to the preview length with an ellipsis; 'N/A' when NULL or empty."""
    cap = config.PREVIEW_CAP
    cut = F.when(
        F.char_length(description) > cap,
        F.concat(F.substring(description, 1, cap), F.lit("…")),
    ).otherwise(description)
    return F.coalesce(F.nullif(cut, F.lit("")), F.lit("N/A"))


# Relative Markdown images and relative double-quoted <img src> targets, each not starting
# with a lower-case http:// or https:// scheme.
MARKDOWN_IMAGE_PATTERN = r"!\[([^\]]*)\]\((?!https?://)([^)]+)\)"
HTML_IMAGE_PATTERN = r'(<img[^>]*?\bsrc=")(?!https?://)([^"]+)(")'


def raw_file_base(full_name: Column) -> Column:
    return F.concat(F.lit(config.RAW_FILE_PREFIX), full_name, F.lit(config.RAW_FILE_SUFFIX))


def absolutize_images(readme: Column, full_name: Column) -> Column:
    """Prefix relative image targets in Markdown and ``<img src="…">`` with the raw-file base.

    Two passes, Markdown images first. The base is inserted literally ('$' and '\\' in a
    name are escaped for the replacement string).
    """
    base = F.regexp_replace(raw_file_base(full_name), r"([\\$])", r"\\$1")
    md = F.regexp_replace(readme, F.lit(MARKDOWN_IMAGE_PATTERN),
                          F.concat(F.lit("![$1]("), base, F.lit("$2)")))
    return F.regexp_replace(md, F.lit(HTML_IMAGE_PATTERN),
                            F.concat(F.lit("$1"), base, F.lit("$2$3")))


def decode_base64_text(content: Column, cap: int = config.README_CAP) -> Column:
    """Base64 payload -> text capped at ``cap`` code points; '' on any failure.

    Characters outside the base64 alphabet (line breaks, spaces, junk) are dropped first.
    The rest must be non-empty, a multiple of 4 long and padded correctly ('=' only at the
    end, at most two). Invalid UTF-8 is repaired with U+FFFD per maximal invalid subsequence.
    """
    s = F.regexp_replace(content, r"[^A-Za-z0-9+/=]", "")
    core = F.regexp_replace(s, r"=+$", "")
    valid = (
        (F.length(s) > 0)
        & (F.length(s) % 4 == 0)
        & (F.instr(core, "=") == 0)
        & (F.length(s) - F.length(core) <= 2)
    )
    text = F.substring(F.make_valid_utf8(F.try_to_binary(s, F.lit("base64")).cast("string")), 1, cap)
    return F.coalesce(F.when(valid, text), F.lit(""))


def thousands(x: Column) -> Column:
    """Integer with ',' between thousands groups."""
    return F.format_number(x.cast("long"), 0)


def fixed_decimals(x: Column, decimals: int) -> Column:
    """Exact stored value rounded half-even to ``decimals`` places, no grouping; 'N/A' if NULL."""
    text = F.regexp_replace(F.format_number(x.cast("double"), decimals), ",", "")
    return F.coalesce(text, F.lit("N/A"))
