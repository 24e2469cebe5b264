"""Market code classification and exact trade notionals.

The class of a market is read from its code, first match wins, and the test
is case-sensitive: a code containing 'SWAP' is a FUTURE (with cycle SWAP),
'REPO' a REPO, 'SPR' a SPREAD, 'Rate' an INDEX, a code ending in 'USD' is
SPOT, and anything else is a FUTURE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Codes the repair jobs treat as spot although the code rule says otherwise.
SPOT_OVERRIDES = ("FLEX-BCH", "flexUSD-USDT")

# Unit prices are carried as decimal(17,10) and quantities as decimal(20,9), so
# their product is exactly decimal(38,19) (Spark would otherwise round it to
# decimal(38,17) or worse).
UNIT_PRICE = DecimalType(17, 10)
NOTIONAL = DecimalType(38, 19)
QUANTITY_SUM = DecimalType(38, 9)


def _c(code: Column | str) -> Column:
    return F.col(code) if isinstance(code, str) else code


def market_type(code: Column | str) -> Column:
    c = _c(code)
    return (
        F.when(c.contains("SWAP"), F.lit("FUTURE"))
        .when(c.contains("REPO"), F.lit("REPO"))
        .when(c.contains("SPR"), F.lit("SPREAD"))
        .when(c.contains("Rate"), F.lit("INDEX"))
        .when(c.endswith("USD"), F.lit("SPOT"))
        .otherwise(F.lit("FUTURE"))
    )


def repair_type(code: Column | str, spot_overrides: tuple[str, ...] = SPOT_OVERRIDES) -> Column:
    """The market type used by the repair jobs: ``market_type`` with spot overrides."""
    c = _c(code)
    return F.when(c.isin(*spot_overrides), F.lit("SPOT")).otherwise(market_type(c))


def cycle_type(code: Column | str) -> Column:
    c = _c(code)
    return F.when(c.contains("SWAP"), F.lit("SWAP"))


def market_bucket(code: Column | str) -> Column:
    """The six code lists SWAP, REPO, SPR, Rate, USD and ELSE, by the same first-match rule."""
    c = _c(code)
    return (
        F.when(c.contains("SWAP"), F.lit("SWAP"))
        .when(c.contains("REPO"), F.lit("REPO"))
        .when(c.contains("SPR"), F.lit("SPR"))
        .when(c.contains("Rate"), F.lit("Rate"))
        .when(c.endswith("USD"), F.lit("USD"))
        .otherwise(F.lit("ELSE"))
    )


def _zero(col: str, precision: int, scale: int) -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(DecimalType(precision, scale)))


def notional(mtype: Column) -> Column:
    """Exact notional of a trade row, given its market type.

    REPO and SPREAD: abs(leg1 + leg2) * 0.5 * quantity; others abs(price) * quantity.
    Nulls count as zero and the quantity keeps its sign.
    """
    legs = F.abs(_zero("leg1_price", 16, 9) + _zero("leg2_price", 16, 9)) * F.lit(0.5).cast(DecimalType(1, 1))
    unit = F.when(mtype.isin("REPO", "SPREAD"), legs).otherwise(F.abs(_zero("price", 16, 9)))
    return (unit.cast(UNIT_PRICE) * _zero("quantity", 20, 9)).cast(NOTIONAL)


def quantity_or_zero() -> Column:
    return _zero("quantity", 20, 9)
