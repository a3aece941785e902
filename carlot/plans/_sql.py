"""Small SQL text builders shared by the reference SQL of the jobs.

The reference SQL is written for DuckDB, an independent engine, so tests can
compare each Spark job with a second implementation of the same rule.
"""

from __future__ import annotations

WS = r"[\s\x{0B}\x{85}\pZ]"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean_text(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END)"


def to_decimal(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, '{DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def parse_price(x: str) -> str:
    t = trim(f"replace(replace(replace({x}, ' kr.', ''), '.', ''), ',', '.')")
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE {to_decimal(t)} END)"


def parse_int(x: str, suffix: str = "", pre: tuple = ()) -> str:
    t = x
    for p in pre:
        t = f"replace({t}, '{p}', '')"
    if suffix:
        t = f"replace({t}, '{suffix}', '')"
    for u in ("km/t", "km/h", "kmh", "kg", "cm"):
        t = f"replace({t}, '{u}', '')"
    t = f"replace(replace({trim(t)}, '.', ''), ',', '.')"
    return (f"(CASE WHEN {x} IS NULL OR {x} = '' OR {x} = '-' THEN NULL "
            f"ELSE TRY_CAST(trunc({to_decimal(t)}) AS INTEGER) END)")


def parse_plain_int(x: str) -> str:
    return f"TRY_CAST(trunc({to_decimal(trim(x))}) AS INTEGER)"


def parse_decimal(x: str) -> str:
    t = x
    for u in ("kWh", "kwh", "sek.", "sek", "sec"):
        t = f"replace({t}, '{u}', '')"
    t = trim(f"replace({t}, ',', '.')")
    return f"(CASE WHEN {x} IS NULL OR {x} = '' OR {x} = '-' THEN NULL ELSE {to_decimal(t)} END)"


def parse_bool(x: str) -> str:
    t = f"lower({trim(x)})"
    return (f"(CASE WHEN {t} IN ('ja','yes','true','1') THEN TRUE "
            f"WHEN {t} IN ('nej','no','false','0') THEN FALSE END)")


def fuel_class(x: str) -> str:
    o = f"lower({trim(x)})"
    n = f"replace(replace({o}, ' ', ''), '-', '')"
    return f"""(CASE WHEN {x} IS NULL OR {o} = '' THEN NULL
        WHEN {n} IN ('el','electricity','electric') THEN 'Electricity'
        WHEN {n} IN ('benzin','petrol','gasoline') AND NOT contains({o}, 'hybrid') THEN 'Petrol'
        WHEN {n} = 'diesel' AND NOT contains({o}, 'hybrid') THEN 'Diesel'
        WHEN contains({n}, 'plugin') THEN CASE WHEN contains({o}, 'diesel') THEN 'Plug-in Hybrid - Diesel'
                                              ELSE 'Plug-in Hybrid - Petrol' END
        WHEN contains({o}, 'hybrid') THEN CASE WHEN contains({o}, 'diesel') THEN 'Hybrid - Diesel'
                                              ELSE 'Hybrid - Petrol' END
        ELSE 'Petrol' END)"""


def md5_unit(text: str) -> str:
    """First 8 hex digits of md5 as an unsigned integer."""
    return f"('0x' || substr(md5({text}), 1, 8))::UBIGINT::BIGINT"
