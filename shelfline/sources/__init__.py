"""Raw inputs (declared columns, checked reads) and the table store."""

from shelfline.sources.raw import RawTables, SchemaMismatch, read_raw, schema_report
from shelfline.sources.tables import Lakehouse, SchemaConflict, shared_folder

__all__ = ["Lakehouse", "RawTables", "SchemaConflict", "SchemaMismatch", "read_raw", "schema_report", "shared_folder"]
