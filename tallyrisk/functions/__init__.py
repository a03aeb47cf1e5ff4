"""Column expressions shared by all jobs (JVM-side, inside whole-stage codegen)."""

from tallyrisk.functions.rounding import r2, r4, round_half_even, round_ticks
from tallyrisk.functions.usage import MB, mb

__all__ = ["MB", "mb", "r2", "r4", "round_half_even", "round_ticks"]
