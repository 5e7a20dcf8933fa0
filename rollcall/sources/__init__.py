"""Input schemas, readers, profiling and sinks."""

from rollcall.sources.schemas import INPUT_SCHEMAS, INPUT_TABLES
from rollcall.sources.tables import Inputs, SchemaError, profile_inputs, read_table, validate_schema

__all__ = ["INPUT_SCHEMAS", "INPUT_TABLES", "Inputs", "SchemaError", "profile_inputs", "read_table", "validate_schema"]
