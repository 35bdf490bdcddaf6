"""Typed table reads and output writers."""

from basketlab.sources.tables import (KEY_COLUMNS, SCHEMAS, TABLE_NAMES, MissingInputError,
                                      Tables, read_table)

__all__ = ["KEY_COLUMNS", "SCHEMAS", "TABLE_NAMES", "MissingInputError", "Tables", "read_table"]
