"""Normalisation of codes, names and invoice numbers. Trimming removes spaces only, not tabs or line breaks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(text: Column) -> Column:
    """Check whether `text` is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def canonical(text: Column) -> Column:
    """Trim and uppercase `text` so that codes and names match across source systems."""
    return F.upper(F.trim(text))


def fill_missing(text: Column, default: str) -> Column:
    """Replace missing text with `default`."""
    return F.when(is_missing(text), default).otherwise(text)


def without_cancel_mark(invoice: Column) -> Column:
    """Strip one leading C or c from the invoice number so that a cancellation matches its original invoice."""
    trimmed = F.trim(invoice)
    has_prefix = trimmed.startswith("C") | trimmed.startswith("c")
    return F.when(has_prefix, F.substr(trimmed, F.lit(2))).otherwise(trimmed)


def has_cancel_mark(invoice: Column) -> Column:
    """Check whether the invoice number has the cancellation prefix. Only an uppercase C counts."""
    return F.trim(invoice).startswith("C")
