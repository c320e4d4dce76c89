"""Parsing of text and array columns: block names, pass lists, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_NAME_PARTS = ("pit", "zone", "level", "block", "material")

# Origin labels by block prefix: oxide, sulphide, and "not defined" for
# waste/ramp prefixes; a block number starting with a digit is pit material.
OXIDE, SULPHIDE, PIT, UNDEFINED = "OXI", "SUL", "TAJ", "NoDefinido"
UNDEFINED_PREFIXES = ("DE", "RI", "na")

# A number inside a bracketed list: optional sign, digits with an optional
# decimal part (or a bare fraction), optional exponent; or a missing value.
NUMBER_TOKEN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|None|nan|NaN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_block_name(name: Column | str) -> dict[str, Column]:
    """Pit, zone, level, block and material from ``pit-zone-level-block-material``.

    At most five parts: the material keeps any further hyphens; absent parts
    are null; nothing is trimmed or re-cased.
    """
    parts = F.split(_col(name), "-", 5)
    return {label: F.get(parts, i) for i, label in enumerate(BLOCK_NAME_PARTS)}


def classify_origin(block: Column | str) -> Column:
    """Material origin from the block part of a dig-block name (case-sensitive)."""
    b = _col(block)
    undefined = None
    for p in UNDEFINED_PREFIXES:
        cond = b.startswith(p)
        undefined = cond if undefined is None else (undefined | cond)
    return (F.when(b.startswith("OX"), F.lit(OXIDE))
            .when(b.startswith("SU"), F.lit(SULPHIDE))
            .when(undefined, F.lit(UNDEFINED))
            .when(b.rlike("^[0-9]"), F.lit(PIT))
            .otherwise(F.lit(UNDEFINED)))


def parse_number_list(text: Column | str) -> Column:
    """``array<double>`` from bracketed text such as ``[450, 460]`` or ``[450. 460.]``.

    Separators may be commas and/or spaces; ``None`` and ``nan`` become null
    elements (they still count as elements); ``[]`` is empty; null stays null.
    """
    tokens = F.regexp_extract_all(_col(text), F.lit(NUMBER_TOKEN), 0)
    return F.transform(
        tokens,
        lambda tok: F.when(F.lower(tok).isin("none", "nan"), F.lit(None).cast("double"))
        .otherwise(tok.try_cast("double")))


def count_elements(arr: Column | str) -> Column:
    """Number of elements, nulls included; a null array counts 0."""
    a = _col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def sum_non_null(arr: Column | str) -> Column:
    """Sum of the non-null elements; 0.0 for a null or empty array."""
    a = _col(arr)
    total = F.aggregate(F.filter(a, lambda x: x.isNotNull()), F.lit(0.0),
                        lambda acc, x: acc + x)
    return F.coalesce(total, F.lit(0.0))


def pass_tonnes(tonnage_tenths: Column | str) -> Column:
    """Tonnes loaded over a cycle's passes (pass tonnage is in 0.1 t)."""
    return sum_non_null(tonnage_tenths) / F.lit(10.0)


def render_number_list(arr: Column | str, separator: str = ", ",
                       trailing_point: bool = False) -> Column:
    """Text form of an ``array<double>`` as written to text files; null element as ``None``."""
    a = _col(arr)

    def one(x: Column) -> Column:
        whole = (x == F.floor(x))
        txt = F.when(whole, F.floor(x).cast("bigint").cast("string")).otherwise(x.cast("string"))
        if trailing_point:
            txt = F.when(whole, F.concat(txt, F.lit("."))).otherwise(txt)
        return F.when(x.isNull(), F.lit("None")).otherwise(txt)

    body = F.array_join(F.transform(a, one), separator)
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit("["), body, F.lit("]")))


def parse_flag(text: Column | str) -> Column:
    """Boolean from ``True``/``true``/``False``/``false``; anything else is null."""
    t = _col(text)
    return (F.when(t.isin("True", "true"), F.lit(True))
            .when(t.isin("False", "false"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_integral(text: Column | str) -> Column:
    """``bigint`` from integral text, accepting a decimal form such as ``212.0``."""
    t = _col(text)
    as_dec = t.try_cast("decimal(38,10)")
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("bigint"))
