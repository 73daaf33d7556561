"""Column-level helpers shared by all jobs (money, ratios, dates, parameters)."""

from sellerlake.functions.money import (
    MONEY,
    dec,
    money,
    nz,
    ratio,
    rnd,
)
