"""Parquet encoding options for id and amount columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def delta_encoding_options(df: DataFrame) -> dict[str, str]:
    """Return writer options to delta-encode ids and amounts, whose cardinality is too high for dictionary encoding."""
    high_cardinality_columns = [
        name for name, dtype in df.dtypes if dtype.startswith(("bigint", "decimal"))
    ]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
    }
    return {"compression": "zstd", "parquet.writer.version": "v2", **dictionary_options}
