"""Byte-exact CSV exports of Spark tables, queries and streams."""

import sys

from pyspark import cloudpickle

from rowpress.dialect import Dialect
from rowpress.errors import BrokenDelivery, InvalidOption, UnmappableText
from rowpress.operators.associations import with_children, with_parent
from rowpress.plans.datasets import RECORD_TYPE, Dataset, Interleaved, Verbatim
from rowpress.plans.document import Document
from rowpress.plans.fields import MissingFieldWarning, Spread, csv_line, python_cell
from rowpress.plans.nested_tables import linked_documents
from rowpress.sinks.bulk import write_bulk
from rowpress.sinks.file_set import FileSet, csv_name
from rowpress.sinks.incremental import IncrementalExport
from rowpress.sinks.parts import open_parts, write_parts, write_parts_together
from rowpress.sinks.resumable import write_resumable
from rowpress.sinks.saved_options import export, export_each
from rowpress.sinks.single_file import write_file, write_files_together
from rowpress.sinks.splitting import split_by_bytes, split_by_rows

__all__ = [
    "RECORD_TYPE",
    "BrokenDelivery",
    "Dataset",
    "Dialect",
    "Document",
    "FileSet",
    "IncrementalExport",
    "Interleaved",
    "InvalidOption",
    "MissingFieldWarning",
    "Spread",
    "UnmappableText",
    "Verbatim",
    "csv_line",
    "csv_name",
    "export",
    "export_each",
    "linked_documents",
    "open_parts",
    "python_cell",
    "split_by_bytes",
    "split_by_rows",
    "with_children",
    "with_parent",
    "write_bulk",
    "write_file",
    "write_files_together",
    "write_parts",
    "write_parts_together",
    "write_resumable",
]

# Pickle the small amount of task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
