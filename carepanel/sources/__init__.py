"""Input tables with declared schemas, item dictionaries, stored tables and exports."""

from carepanel.sources.tables import SCHEMAS, Inputs, read_table
from carepanel.sources.dictionary import Dictionary, load_dictionary, validate_dictionary

__all__ = ["SCHEMAS", "Inputs", "read_table", "Dictionary", "load_dictionary",
           "validate_dictionary"]
