"""Documents: ``[byte order mark] [separator line] [header] datasets... [footer]``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowpress.dialect import DEFAULT_DIALECT, Dialect
from rowpress.errors import InvalidOption
from rowpress.functions.cells import append_eol
from rowpress.functions.charsets import encode
from rowpress.plans.datasets import Dataset, Verbatim
from rowpress.plans.fields import Field, csv_line

SingleRecord = Sequence[Any] | DataFrame | None


@dataclass(frozen=True)
class Framing:
    """The encoded records before and after a document's data. A record is None if strict encoding fails."""

    mark: bytes = b""
    head: tuple[bytes | None, ...] = ()
    tail: tuple[bytes | None, ...] = ()
    has_header_or_footer: bool = False

    def around(self, n_records: int) -> Framing:
        """Return the framing for ``n_records`` data records. It is empty if there is no data, header or footer."""
        return self if n_records or self.has_header_or_footer else Framing()

    @property
    def fits(self) -> bool:
        """Whether all framing records were encoded successfully."""
        return None not in self.head + self.tail

    @property
    def opening(self) -> bytes:
        """The bytes before the first data record."""
        return self.mark + b"".join(filter(None, self.head))

    @property
    def closing(self) -> bytes:
        """The bytes after the last data record."""
        return b"".join(filter(None, self.tail))


class Document:
    """One or more datasets that share a header, footer and dialect.

    Creating a document validates its datasets, fields and options without reading any data.

    Args:
        datasets: A dataset or DataFrame, or a mapping from names to them. Their column counts and
            types may differ, and they are written consecutively with no separator.
        include: The dataset names to export, in order. Defaults to all, in the mapping's order.
        fields: The default field list for datasets that do not define one.
        header: Literal cells, or a query with exactly one row, written once before the data.
        footer: Like ``header``, but written once after the data. For part files and single files it may
            also be a function that takes the number of data records written and returns the cells.
        dialect: The CSV formatting and encoding options.
    """

    def __init__(
        self,
        datasets: Dataset | DataFrame | Mapping[str, Any],
        *,
        include: str | Sequence[str] | None = None,
        fields: Sequence[Field] | None = None,
        header: SingleRecord = None,
        footer: SingleRecord | Callable[[int], SingleRecord] = None,
        dialect: Dialect = DEFAULT_DIALECT,
    ):
        datasets_by_name = (
            datasets if isinstance(datasets, Mapping) else {"dataset": datasets}
        )
        names = (
            datasets_by_name
            if include is None
            else [include] if isinstance(include, str) else include
        )
        self.datasets = [
            _resolve_dataset(datasets_by_name, name).with_default_fields(fields)
            for name in names
        ]
        self.header = _validate_single_record("header", header)
        self.footer = (
            footer if callable(footer) else _validate_single_record("footer", footer)
        )
        self.dialect = dialect
        self._contents = [dataset.content(dialect) for dataset in self.datasets]

    @classmethod
    def from_layout(
        cls,
        layout: Callable[..., Verbatim],
        datasets: Mapping[str, DataFrame],
        dialect: Dialect = DEFAULT_DIALECT,
    ) -> Document:
        """Create a document from the lines returned by ``layout``, which takes the datasets as keyword arguments."""
        return cls({"layout": layout(**datasets)}, dialect=dialect)

    @property
    def spark(self) -> SparkSession:
        """The datasets' SparkSession, or the active session if there are no datasets."""
        return (
            self.datasets[0].frame.sparkSession
            if self.datasets
            else SparkSession.active()
        )

    @property
    def only_dataset(self) -> Dataset:
        """The document's single dataset, for exports that partition the output by its columns."""
        if len(self.datasets) != 1:
            raise ValueError(
                f"this export takes a document of one dataset, not of {len(self.datasets)}"
            )
        return self.datasets[0]

    def content(self, dataset_index: int = 0) -> Column:
        """Return the row text for the dataset at ``dataset_index``, without the terminator."""
        return self._contents[dataset_index]

    def record(self, dataset_index: int = 0) -> Column:
        """Return the row text for the dataset at ``dataset_index``, including the terminator."""
        return append_eol(self.content(dataset_index), self.dialect)

    def encoded(self, dataset_index: int = 0) -> Column:
        """Return the encoded record for the dataset at ``dataset_index``; null if strict encoding fails."""
        return encode(
            self.record(dataset_index), self.dialect.charset, self.dialect.lenient
        )

    def framing(self, n_records: int | None = None) -> Framing:
        """Encode the records before and after the data. Header and footer queries are executed eagerly."""
        if callable(self.footer) and n_records is None:
            raise InvalidOption(
                "footer",
                "this kind of export cannot tell a footer the number of records",
            )
        header = self._line("header", self.header)
        footer = self._line(
            "footer", self.footer(n_records) if callable(self.footer) else self.footer
        )

        def encode_lines(*lines: str | None) -> tuple[bytes | None, ...]:
            return tuple(
                self.dialect.literal_record(line) for line in lines if line is not None
            )

        has_header_or_footer = header is not None or footer is not None
        return Framing(
            self.dialect.mark,
            encode_lines(self.dialect.separator_line, header),
            encode_lines(footer),
            has_header_or_footer,
        )

    def _line(self, option: str, record: SingleRecord) -> str | None:
        if not isinstance(record, DataFrame):
            if not record:
                return None
            record = [str(cell) if type(cell) is int else cell for cell in record]
            if all(cell is None or isinstance(cell, str) for cell in record):
                return self.dialect.literal_line(record)
            literals = (
                lit(cell).alias(f"cell_{index}") for index, cell in enumerate(record)
            )
            record = self.spark.range(1, numPartitions=1).select(*literals)
        lines = record.select(csv_line(record, dialect=self.dialect)).take(2)
        if len(lines) != 1:
            raise InvalidOption(option, "its query must return exactly one row")
        return lines[0][0]


def _resolve_dataset(datasets_by_name: Mapping[str, Any], name: str) -> Dataset:
    if name not in datasets_by_name:
        raise InvalidOption("include", f"there is no dataset named {name!r}")
    value = datasets_by_name[name]
    if not isinstance(value, (Dataset, DataFrame)):
        raise TypeError(
            f"{name!r} is not a dataset but the {type(value).__name__} {value!r}"
        )
    return value if isinstance(value, Dataset) else Dataset(value)


def _validate_single_record(option: str, record: SingleRecord) -> SingleRecord:
    if record is not None and not isinstance(record, (list, tuple, DataFrame)):
        raise InvalidOption(
            option, f"{record!r} must be a list of cells or a one-row DataFrame"
        )
    return record
