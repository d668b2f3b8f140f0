"""Custom exceptions raised by exports."""

from __future__ import annotations


class InvalidOption(ValueError):
    """An export option has an invalid value. Raised before any data is read."""

    def __init__(self, option: str, problem: str):
        super().__init__(f"invalid option {option!r}: {problem}")
        self.option = option
        self.problem = problem


class UnmappableText(ValueError):
    """Strict transcoding found a character that the document's charset cannot encode."""

    def __init__(self, encoding: str):
        super().__init__(f"the document holds text that {encoding} cannot express")


class BrokenDelivery(RuntimeError):
    """The output files do not contain the expected records."""
