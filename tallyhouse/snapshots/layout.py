"""The extract's file format: headerless, unquoted, tab-separated lines of 31 text fields.

Functions in this package take a DataFrame of raw lines whose `side` column is `old` or `new`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.delimited import split_ragged_tsv

OLD_FILE, NEW_FILE = "old.DETAIL", "new.DETAIL"

# Field names in file order, using the extract supplier's original spelling.
FIELDS = tuple("""
    Period BatchID ShopCode fCrefSuffix FCrefAltCode Description FCrefDecriptionSuffix DeptCode
    DeptDescription SupplierCode SuplierDescription FCrefStatus FDTGroup FsubTag Qty Value
    fslot3 fslot4 fslot5 fslot6 fslot7 fslot8 fslot9 fslot10 fcslot1 fcslot2
    RMS_Retailer_SKU Mercury_Store_ReceiptDescription Mercury_Decoder_Ring_Barcode Barcode URL
    """.split())

# Maps each field to its snake_case column name, e.g. `DeptDescription` to `dept_description`.
FIELD_TO_COLUMN = {
    field: re.sub("(?<=[a-z])(?=[A-Z])", "_", field).lower() for field in FIELDS
}
COLUMNS = tuple(FIELD_TO_COLUMN.values())

# Fields included in every comparison, in report order.
MANDATORY_FIELDS = tuple(
    "Period ShopCode Barcode Description DeptDescription Qty Value".split()
)
MANDATORY_COLUMNS = tuple(FIELD_TO_COLUMN[field] for field in MANDATORY_FIELDS)

KEY_COLUMNS = ("shop_code", "barcode")
ORDER_WITHIN_KEY = ("description", "dept_description", "line_no")


def compared_fields(extra_fields: Sequence[str] = ()) -> list[str]:
    """Return the mandatory fields followed by `extra_fields`, without duplicates."""
    unknown_fields = [field for field in extra_fields if field not in FIELDS]
    if unknown_fields:
        raise ValueError(f"The extract has no field named {', '.join(unknown_fields)}.")
    optional_fields = [field for field in extra_fields if field not in MANDATORY_FIELDS]
    return [*MANDATORY_FIELDS, *sorted(set(optional_fields), key=optional_fields.index)]


def parse_rows(lines: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse `line_text` into `columns`, skipping empty lines and padding or truncating ragged ones."""
    return split_ragged_tsv(lines, COLUMNS, columns)


def select_extract_lines(
    archive: DataFrame, old_file: str = OLD_FILE, new_file: str = NEW_FILE
) -> DataFrame:
    """Select both extracts' lines from a batch or streaming line archive and add a `side` column."""
    side = F.when(F.col("file_name") == old_file, "old").otherwise("new")
    return archive.where(F.col("file_name").isin(old_file, new_file)).withColumn(
        "side", side
    )
