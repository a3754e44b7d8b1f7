"""Labels the dashboard draws: RSI zones and the colour of a price change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.core import as_column

# RSI zone thresholds drawn on the RSI chart: overbought above 70, oversold below 30.
OVERBOUGHT = 70.0
OVERSOLD = 30.0


def rsi_zone(rsi: str | Column, overbought: float = OVERBOUGHT, oversold: float = OVERSOLD,
             digits: int = 6) -> Column:
    """'overbought' above the upper line, 'oversold' below the lower one,
    'neutral' otherwise (the lines themselves are neutral), NULL for NULL RSI.
    The RSI is rounded first, so values a rounding error away from a line
    fall on the line."""
    r = F.round(as_column(rsi), digits)
    return (F.when(r > F.lit(overbought), F.lit("overbought"))
             .when(r < F.lit(oversold), F.lit("oversold"))
             .when(r.isNotNull(), F.lit("neutral")))


def change_direction(change: str | Column) -> Column:
    """'down' for a negative change, 'up' otherwise (no change is 'up'), NULL for NULL."""
    c = as_column(change)
    return F.when(c < 0, F.lit("down")).when(c >= 0, F.lit("up"))
