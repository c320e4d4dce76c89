"""Measures derived from a cycle's columns: tonnage, productivity, route, fuel.

Divisions that the source system can feed a zero are written with
``try_divide`` so that a zero denominator yields null instead of an ANSI
error or an infinity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisors that turn the raw sensor units into engineering units: payload in
# 0.1 t -> t, lengths in cm -> m, speeds in m/h -> km/h, coordinates in
# 1e-5 m -> m.
UNIT_DIVISORS = {
    "tonelajevims": 10.0, "tonelajevimsretain": 10.0,
    "tonelajevvanterior": 10.0, "tonelajevvposterior": 10.0,
    "efhcargado": 100.0, "efhvacio": 100.0, "distrealcargado": 100.0,
    "distrealvacio": 100.0, "coorzniveldescarga": 100.0,
    "ancho": 100.0, "largo": 100.0,
    "velocidadvimscargado": 1000.0, "velocidadvimsvacio": 1000.0,
    "velocidadgpscargado": 1000.0, "velocidadgpsvacio": 1000.0,
    "coorxdesc": 100000.0, "coorydesc": 100000.0, "coorzdesc": 100000.0,
}


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_tonnes(raw_payload: Column | str) -> Column:
    """On-board payload is recorded in tenths of a tonne."""
    return col(raw_payload) / F.lit(10.0)


def round_half_even(x: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to even (``rint`` on a scaled value)."""
    if digits == 0:
        return F.rint(col(x))
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def round_to_long(x: Column | str) -> Column:
    """Half-to-even rounding to a whole number; NaN or out-of-range gives null."""
    return F.rint(col(x)).try_cast("bigint")


def dry_tonnes(raw_payload: Column | str, factor: Column | str) -> Column:
    """Dry tonnes: payload in t times the dry-tonnage factor per thousand."""
    return payload_tonnes(raw_payload) * (col(factor).cast("double") / F.lit(1000.0))


def per_hour(tonnes: Column, seconds: Column) -> Column:
    """Tonnes per hour of ``seconds``; null when the time is null or zero."""
    return F.try_divide(tonnes, seconds / F.lit(3600.0))


def haul_productivity(raw_payload: Column | str, ready_seconds: Sequence[Column]) -> Column:
    """Payload t per READY hour over the cycle's phases; null if any phase is null or all sum to 0."""
    total = ready_seconds[0]
    for c in ready_seconds[1:]:
        total = total + c
    return per_hour(payload_tonnes(raw_payload), total)


def load_productivity(raw_payload: Column | str, ready_loading: Column | str,
                      ready_waiting: Column | str) -> Column:
    """Loader productivity: payload t per READY hour spent loading and waiting."""
    return per_hour(payload_tonnes(raw_payload), col(ready_loading) + col(ready_waiting))


def payload_efficiency(payload_t: Column | str, nominal_t: Column | str) -> Column:
    """Payload as a percentage of the truck's nominal tonnage (null on a zero nominal)."""
    return F.try_divide(col(payload_t), col(nominal_t).cast("double")) * F.lit(100.0)


def elevation_change(dump_level: Column | str, load_level: Column | str) -> Column:
    return F.abs(col(dump_level).cast("double") - col(load_level).cast("double"))


def route_factor(efh: Column | str, distance: Column | str) -> Column:
    """Equivalent flat haul per real distance; 0 on a zero distance, null on a null input."""
    e, d = col(efh), col(distance)
    return (F.when(e.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d == 0, F.lit(0.0))
            .otherwise(e / d))


def fuel_gallons(level_pct: Column | str, tank_gallons: Column | str) -> Column:
    return col(level_pct) / F.lit(100.0) * col(tank_gallons).cast("double")


def estimate_passes(payload_t: Column | str, bucket_t: Column | str) -> Column:
    """Passes a payload needs at a bucket capacity, rounded half to even."""
    return round_to_long(F.try_divide(col(payload_t), col(bucket_t)))


def convert_units(columns: dict[str, float] | None = None) -> dict[str, Column]:
    """``withColumns`` mapping that divides each raw column by its unit divisor."""
    divisors = UNIT_DIVISORS if columns is None else columns
    return {name: F.col(name).cast("double") / F.lit(k) for name, k in divisors.items()}
