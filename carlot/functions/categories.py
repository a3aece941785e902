"""Standard classes of fuel, gearbox, body and drive texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carlot import vocab
from carlot.functions.text import col_, utrim


def fuel_class(c, unknown: str | None = vocab.FUEL_UNKNOWN) -> Column:
    """Seven fuel classes, tested in order; ``unknown=None`` keeps the text.

    ``o`` is the text trimmed and lower-cased, ``n`` the same without spaces
    and hyphens.  Blank text is NULL.
    """
    raw = col_(c)
    o = F.lower(utrim(raw))
    n = F.replace(F.replace(o, F.lit(" "), F.lit("")), F.lit("-"), F.lit(""))
    has_hybrid = o.contains("hybrid")
    has_diesel = o.contains("diesel")
    fallback = F.lit(unknown) if unknown is not None else utrim(raw)
    return (F.when(raw.isNull() | (o == ""), F.lit(None).cast("string"))
            .when(n.isin(*vocab.FUEL_ELECTRIC_WORDS), F.lit("Electricity"))
            .when(n.isin(*vocab.FUEL_PETROL_WORDS) & ~has_hybrid, F.lit("Petrol"))
            .when(n.isin(*vocab.FUEL_DIESEL_WORDS) & ~has_hybrid, F.lit("Diesel"))
            .when(n.contains("plugin"),
                  F.when(has_diesel, F.lit("Plug-in Hybrid - Diesel")).otherwise(F.lit("Plug-in Hybrid - Petrol")))
            .when(has_hybrid,
                  F.when(has_diesel, F.lit("Hybrid - Diesel")).otherwise(F.lit("Hybrid - Petrol")))
            .otherwise(fallback))


def transmission_class(c, fuel_cls, unknown: str | None = vocab.TRANSMISSION_UNKNOWN) -> Column:
    """Automatic or Manual; a missing gearbox of an electric car is Automatic."""
    raw = col_(c)
    t = F.lower(utrim(raw))
    fallback = F.lit(unknown) if unknown is not None else utrim(raw)
    return (F.when(raw.isNull() | (t == "") | (t == "-"),
                   F.when(col_(fuel_cls) == "Electricity", F.lit("Automatic")))
            .when(t.isin(*vocab.TRANSMISSION_AUTOMATIC_WORDS), F.lit("Automatic"))
            .when(t.isin(*vocab.TRANSMISSION_MANUAL_WORDS), F.lit("Manual"))
            .otherwise(fallback))


def _lookup(c, mapping: dict) -> Column:
    raw = col_(c)
    trimmed = utrim(raw)
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(table, F.lower(trimmed)), trimmed))


def body_class(c, mapping: dict = vocab.BODY_TYPES) -> Column:
    """Body-type class; unknown text passes through trimmed with its case."""
    return _lookup(c, mapping)


def drive_class(c, mapping: dict = vocab.DRIVE_TYPES) -> Column:
    """Drive-type class; unknown text passes through trimmed with its case."""
    return _lookup(c, mapping)
