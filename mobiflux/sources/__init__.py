"""Sources: raw-folder listing and routing, the CSV/ZIP raw-line reader, keyed health
files, the crosswalk and key list, and the stored tables of delivered lines."""

from mobiflux.sources.tables import RawTables

__all__ = ["RawTables"]
