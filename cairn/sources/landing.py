"""Landed API response pages to typed records.

Connectors land each response as JSON text, a page per row, with its stream,
its number, the time it was fetched and, where records are fetched per parent,
the parent's id (``stream, page_no, fetched_at, parent_id, body``).  A failed
request leaves a body without records, and its page is fetched again later.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.dates import iso_date_prefix
from cairn.functions.text import blank_to_null
from cairn.operators.dedup import latest_per_key

RECORDS = "data"


@dataclass(frozen=True)
class Stream:
    #: Column -> (field of the record, with a dot for a field of an object in it; Spark type).
    fields: Mapping[str, tuple[str, str]]
    #: The column that takes the parent's id, with its type.
    parent: tuple[str, str] | None = None

    def body_schema(self) -> str:
        objects: dict[str, list[str]] = {}
        for path, _ in self.fields.values():
            name, _, inner = path.partition(".")
            objects.setdefault(name, []).extend([inner] if inner else [])
        fields = [f"{name}: " + (f"struct<{', '.join(f'{x}: string' for x in inner)}>" if inner else "string") for name, inner in objects.items()]
        return f"struct<{RECORDS}: array<struct<{', '.join(fields)}>>>"


def _typed(text: Column, kind: str) -> Column:
    """Trimmed text as a value; NULL where it is blank or can't be one."""
    text = blank_to_null(text)
    return text if kind == "string" else iso_date_prefix(text) if kind == "date" else text.try_cast(kind)


def extract_records(pages: DataFrame, name: str, stream: Stream) -> DataFrame:
    """A typed row for each record of a stream, with its page's time of fetch and the parent's id.

    Fields that are not declared are ignored, and missing ones are NULL.  Pages
    whose body has no records, or isn't JSON, give none.
    """
    rows = pages.where(F.col("stream") == name).select("fetched_at", "parent_id", F.explode(F.from_json("body", stream.body_schema())[RECORDS]).alias("record"))
    parent = [_typed(F.col("parent_id"), stream.parent[1]).alias(stream.parent[0])] if stream.parent else []
    fields = [_typed(F.col(f"record.{path}"), kind).alias(column) for column, (path, kind) in stream.fields.items()]
    return rows.where("record is not null").select(*parent, *fields, "fetched_at")


def has_records(body: Column) -> Column:
    return F.coalesce(F.get_json_object(body, f"$.{RECORDS}").startswith("["), F.lit(False))


def last_good_fetches(pages: DataFrame) -> DataFrame:
    """Of each page the latest fetch that has records; failed ones never replace it."""
    return latest_per_key(pages.where(has_records(F.col("body"))), ["stream", "parent_id", "page_no"], [F.col("fetched_at").desc(), F.col("body")])
