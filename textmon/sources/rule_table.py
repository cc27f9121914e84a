"""A versioned alert rule table that can be edited while a streaming job reads it."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textmon.functions.clock import Instant, epoch_micros
from textmon.operators.alert_rules import AlertRule
from textmon.operators.logs import LOG_COLUMNS, add_event_fields
from textmon.sources.storage import Location

RULES_SCHEMA = (
    "rule string, valid_from timestamp, revision bigint, selector string, minutes int, "
    "limit bigint, severity string"
)


@dataclass(frozen=True)
class RuleEdit:
    """An edit that upserts ``rules`` by name and deletes ``removed``, effective at ``valid_from``.

    If ``valid_from`` is None, the edit applies from the beginning.
    """

    valid_from: Instant | None = None
    rules: Sequence[AlertRule] = ()
    removed: Sequence[str] = ()


class RuleTable:
    """Stores one row per rule version, with the selector as JSON. A null selector is a tombstone.

    Each edit appends a single Parquet file, so readers see it atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, str(folder)

    def is_new(self) -> bool:
        return Location(self._spark, f"{self._folder}/*.parquet").last_match() is None

    def apply(self, edit: RuleEdit) -> None:
        """Validate and append an edit, rejecting any that would crash streams reading the table."""
        names = [*(rule.name for rule in edit.rules), *edit.removed]
        if len(set(names)) < len(names) or any(rule.minutes < 1 for rule in edit.rules):
            raise ValueError(
                "an edit names each rule once, and a window has a minute at least"
            )
        self._try_selectors(edit.rules)
        max_revision = (
            None if self.is_new() else self._read().agg(F.max("revision")).first()[0]
        )
        valid_from = None if edit.valid_from is None else epoch_micros(edit.valid_from)
        metadata = {"valid_from": valid_from, "revision": (max_revision or 0) + 1}
        rows = [{"rule": name, **metadata} for name in edit.removed]
        for rule in map(asdict, edit.rules):
            selector = json.dumps(rule["selector"], sort_keys=True)
            rows.append(
                {**rule, **metadata, "rule": rule["name"], "selector": selector}
            )
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(RULES_SCHEMA))
        )
        self._spark.createDataFrame(table).coalesce(1).write.parquet(
            self._folder, "append"
        )

    def versions(self) -> DataFrame:
        """Return each rule version with its validity interval ``[valid_from, valid_until)``.

        A null bound is open-ended. If edits to a rule share a ``valid_from``, the highest revision
        is used.
        """
        revision_window = Window.partitionBy("rule", "valid_from").orderBy(
            F.desc("revision")
        )
        rules_df = self._read().repartition("rule")
        ranked_df = rules_df.withColumn("_n", F.row_number().over(revision_window))
        valid_until = F.lead("valid_from").over(
            Window.partitionBy("rule").orderBy("valid_from")
        )
        versions_df = ranked_df.where("_n = 1").withColumn("valid_until", valid_until)
        return versions_df.where("selector IS NOT NULL").drop("_n", "revision")

    def _read(self) -> DataFrame:
        return self._spark.read.schema(RULES_SCHEMA).parquet(self._folder)

    def _try_selectors(self, rules: Sequence[AlertRule]) -> None:
        """Evaluate each selector on a dummy row so that malformed patterns or numbers fail fast."""
        exprs = (
            "id",
            "timestamp_seconds(id)",
            "string(id)",
            "string(id)",
            "string(id)",
        )
        dummy_df = (
            self._spark.range(1, numPartitions=1).selectExpr(*exprs).toDF(*LOG_COLUMNS)
        )
        for selector in {repr(rule.selector): rule.selector for rule in rules}.values():
            parsed_df = add_event_fields(
                dummy_df, selector.event_fields(), selector.field_types()
            )
            parsed_df.select(selector.condition()).collect()
