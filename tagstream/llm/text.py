"""Small column expressions that the text operators share."""

import string

from pyspark.sql import Column, DataFrame, functions as F

#: Runs of ASCII white space, which separate words.
SPACES = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def id_remainder(doc_id: Column, parts: int) -> Column:
    """A stable part (0 to ``parts`` - 1) for each id, for splitting off held-out rows."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(0)) % parts


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
