"""Event tables with schema evolution: each new field in the change feed adds a column."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.payloads import field_values, scan_object
from tallymart.operators.joins import union_by_name
from tallymart.session import cached, run_concurrently
from tallymart.sources.keyed import KeyedTable
from tallymart.sources.schemas import BIGINT, SCHEMAS, STRING, TIME, columns
from tallymart.streaming.job import StreamingJob, foreach_batch
from tallymart.streaming.landing import EVENT_TABLES

_CDC_SCHEMA = columns(lsn=BIGINT, op=STRING, committed_at=TIME)
_QUARANTINE = "set_aside"

# Each value kind is stored in a separate column of the given SQL type. Numbers other than 64-bit
# integers keep their original text, and objects and arrays are stored as JSON strings.
_SQL_TYPE_BY_KIND = {
    "integer": "bigint",
    "boolean": "boolean",
    "string": "string",
    "number": "string",
    "nested": "string",
}
_FIELD_STRUCT_TYPE = "struct<field_name:string,scalar_value:string,nested_value:string>"

# Maps each field name to its `column` name and the value `kinds` observed so far.
Fields = dict[str, dict]


def _to_field_entry(field: Column) -> Column:
    text = field["text"]
    json_type = field["json_type"]
    is_integer = text.try_cast("bigint").cast("string") == text
    kind = (
        F.when((json_type == "number") & is_integer, "integer")
        .when(json_type.isin("object", "array"), "nested")
        .otherwise(json_type)
    )
    return F.struct(F.concat_ws(":", kind, field["field_name"]), text)


def _evolve_fields(fields: Fields, observed_keys: Iterable[str]) -> Fields:
    """Merge `kind:name` keys into `fields` in place, assigning sanitized, unique column names."""
    used_names = {
        *_CDC_SCHEMA.names,
        *(field["column"].lower() for field in fields.values()),
    }
    for name, kind in sorted(key.split(":", 1)[::-1] for key in observed_keys):
        if name not in fields:
            column = base_name = re.sub(r"\W", "_", name, flags=re.ASCII)[:100] or "_"
            while column.lower() in used_names:
                column = (
                    f"{base_name}_{len(used_names)}"
                    if column == base_name
                    else f"{column}_"
                )
            used_names.add(column.lower())
            fields[name] = {"column": column, "kinds": []}
        if kind in _SQL_TYPE_BY_KIND and kind not in fields[name]["kinds"]:
            fields[name]["kinds"].append(kind)
    return fields


def _stored_name(field: dict, kind: str) -> str:
    return f"{field['column']}__{kind}"


def _as_text(field: dict, kinds: Iterable[str]) -> Column:
    string_columns = (F.col(_stored_name(field, kind)).cast("string") for kind in kinds)
    return F.coalesce(*string_columns, F.lit(None).cast("string"))


class EvolvingEvents(StreamingJob):
    """Writes deduplicated changes to per-source event tables, with a column per payload field.

    Each (field, value kind) pair has its own typed column, so a type change needs no rewrite and
    loses no data. Columns missing from older files are read as null.
    Malformed payloads and changes from other sources go to a quarantine table.
    """

    name = "evolving_events"

    def writer(self) -> DataStreamWriter:
        for source in EVENT_TABLES.values():
            self._table(source).create(_CDC_SCHEMA)
        self._table(_QUARANTINE).create(SCHEMAS["change_feed"])
        return foreach_batch(
            self.first_deliveries(self.feed.stream("change_feed")), self._land
        )

    def event_table(self, source: str) -> DataFrame:
        """Return a source's events with one column per field. Mixed-type fields become strings."""

        def merge_typed_columns(field: dict) -> Column:
            if len(field["kinds"]) == 1:
                return F.col(_stored_name(field, *field["kinds"])).alias(
                    field["column"]
                )
            return _as_text(field, field["kinds"]).alias(field["column"])

        fields = self.fields(source).values()
        return (
            self._table(source)
            .table.read()
            .select(*_CDC_SCHEMA.names, *map(merge_typed_columns, fields))
        )

    def fields(self, source: str) -> Fields:
        """Return the payload fields observed so far for a source."""
        return self._table(source).table.mark("fields") or {}

    def side_table(self) -> DataFrame:
        """Return the quarantined changes in their raw form."""
        return (
            self._table(_QUARANTINE).table.read().select(SCHEMAS["change_feed"].names)
        )

    def result(self) -> DataFrame:
        """Return the event tables unpivoted to one row per non-null field value."""
        return union_by_name(map(self._cells, EVENT_TABLES.values()))

    def _table(self, source: str) -> KeyedTable:
        return self.keyed_table(f"{source}_events", "lsn")

    def _cells(self, source: str) -> DataFrame:
        def to_struct(name: str, field: dict) -> Column:
            nested_kinds = {"nested"}.intersection(field["kinds"])
            scalar_kinds = (kind for kind in field["kinds"] if kind not in nested_kinds)
            return F.struct(
                F.lit(name),
                _as_text(field, scalar_kinds),
                _as_text(field, nested_kinds),
            )

        structs = F.array(
            *(
                to_struct(*field).cast(_FIELD_STRUCT_TYPE)
                for field in self.fields(source).items()
            )
        )
        events_df = self._table(source).table.read()
        return events_df.select(
            F.lit(source).alias("source_table"),
            "lsn",
            F.inline(structs.cast(f"array<{_FIELD_STRUCT_TYPE}>")),
        ).dropna("all", subset=["scalar_value", "nested_value"])

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = batch_df.withColumn("cells", scan_object(F.col("payload")))
        field_map = F.map_from_entries(
            F.transform(field_values(F.col("cells")), _to_field_entry)
        )
        is_routable = F.col("source_table").isin(*EVENT_TABLES.values()) & F.isnotnull(
            "cells"
        )
        destination = F.when(is_routable, F.col("source_table")).otherwise(_QUARANTINE)

        def upsert_events(source: str) -> None:
            table = self._table(source)
            source_df = events_df.where(F.col("destination") == source)
            if table.table.mark("batch") == batch_id:
                return
            if source == _QUARANTINE:
                table.upsert(
                    source_df.select(batch_df.columns), marks={"batch": batch_id}
                )
                return
            observed_keys = (
                source_df.select(F.explode(F.map_keys("cells"))).distinct().collect()
            )
            fields = _evolve_fields(
                self.fields(source), (key for (key,) in observed_keys)
            )
            value_columns = [
                F.col("cells")[f"{kind}:{name}"]
                .cast(_SQL_TYPE_BY_KIND[kind])
                .alias(_stored_name(field, kind))
                for name, field in fields.items()
                for kind in field["kinds"]
            ]
            marks = {"batch": batch_id, "fields": fields}
            table.upsert(
                source_df.select(*_CDC_SCHEMA.names, *value_columns), marks=marks
            )

        with cached(
            parsed_df.withColumns({"cells": field_map, "destination": destination})
        ) as events_df:
            run_concurrently(
                self.warehouse.spark,
                upsert_events,
                [*EVENT_TABLES.values(), _QUARANTINE],
            )
