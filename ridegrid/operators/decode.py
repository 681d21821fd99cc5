"""Decoding of the four coded trip columns into labels, in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.codes import decode, keep_unmapped
from ridegrid.vocab import (PAYMENT_LABELS, RATECODE_LABELS, STORE_FLAG_LABELS,
                            UNKNOWN_VENDOR, VENDOR_LABELS)

# Column -> label dictionary, in the order the columns are decoded.
TRIP_CODE_COLUMNS = {
    "VendorID": VENDOR_LABELS,
    "RatecodeID": RATECODE_LABELS,
    "store_and_fwd_flag": STORE_FLAG_LABELS,
    "payment_type": PAYMENT_LABELS,
}

UNMAPPED_MODES = ("package", "null", "keep")


def decode_trip_codes(trips: DataFrame, unmapped: str = "package") -> DataFrame:
    """Replace the four code columns by their labels, keeping names and places.

    unmapped decides what an unmapped or NULL code becomes:
      "package": vendor 'Unknown', the other three NULL (the published form);
      "null":    NULL in all four columns;
      "keep":    the code's own text, NULL staying NULL.
    A column absent from the input is skipped.
    """
    if unmapped not in UNMAPPED_MODES:
        raise ValueError(f"unmapped must be one of {UNMAPPED_MODES}, not {unmapped!r}")
    present = {c.lower(): c for c in trips.columns}
    exprs = {}
    for name, labels in TRIP_CODE_COLUMNS.items():
        actual = present.get(name.lower())
        if actual is None:
            continue
        col = F.col(actual)
        if unmapped == "keep":
            exprs[actual] = keep_unmapped(col, labels)
        elif unmapped == "package" and name == "VendorID":
            exprs[actual] = decode(col, labels, UNKNOWN_VENDOR)
        else:
            exprs[actual] = decode(col, labels)
    return trips.withColumns(exprs)
