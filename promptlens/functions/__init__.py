"""Column expressions shared by the operators."""

from promptlens.functions.expr import (
    WS_CLASS,
    export_string,
    flag,
    hundredths,
    mean_hundredths,
    mean_round,
    nan_to_null,
    normalize_text,
    rnd,
    strip_ws,
)
