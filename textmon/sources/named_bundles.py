"""A store of bundles keyed by name, any number of which can be replaced atomically."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.sources.bundles import Bundle, load_bundle, save_bundle
from textmon.sources.upserts import UpsertTable


class NamedBundleStore:
    """Stores entries saved together in one shared bundle, with a ``name`` column on every row.

    A catalogue maps each name to its current bundle. It is updated last, so a failed save leaves
    all entries unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        schema = "name string, bundle string"
        self._catalogue = UpsertTable(spark, f"{folder}/_catalogue", schema, ["name"])

    def exists(self) -> bool:
        return self._catalogue.next_version() > 0

    def save(self, bundle: Bundle, names_df: DataFrame) -> None:
        """Replace the data for every name in ``names_df``, even those with no rows in ``bundle``."""
        bundle_id = f"bundle-{uuid.uuid4().hex[:12]}"
        save_bundle(self._spark, bundle, f"{self._folder}/{bundle_id}")
        self._catalogue.upsert(
            names_df.select("name").distinct().withColumn("bundle", F.lit(bundle_id))
        )

    def save_one(self, bundle: Bundle, name: str) -> None:
        tables = {
            key: df.withColumn("name", F.lit(name)) for key, df in bundle.tables.items()
        }
        names_df = self._spark.range(1, numPartitions=1).select(
            F.lit(name).alias("name")
        )
        self.save(Bundle(tables, bundle.settings), names_df)

    def load(self, name: str) -> Bundle | None:
        entry = self._catalogue.read().filter(F.col("name") == name).first()
        if entry is None:
            return None
        bundle = load_bundle(self._spark, f"{self._folder}/{entry.bundle}")
        tables = {
            key: df.filter(df["name"] == name) for key, df in bundle.tables.items()
        }
        return Bundle(
            {key: df.drop("name") for key, df in tables.items()}, bundle.settings
        )

    def load_all(self) -> list[Bundle]:
        """Load all active bundles, excluding rows for names superseded by a later save."""
        catalogue_df, bundles = self._catalogue.read(), []
        for (bundle_id,) in catalogue_df.select("bundle").distinct().collect():
            bundle = load_bundle(self._spark, f"{self._folder}/{bundle_id}")
            names_df = catalogue_df.filter(F.col("bundle") == bundle_id)
            tables = {
                key: df.join(names_df, "name", "semi")
                for key, df in bundle.tables.items()
            }
            bundles.append(Bundle(tables, bundle.settings))
        return bundles
