"""Text scoring with multiple sentiment packages at once, each loaded from its own artifacts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from textmon.functions.statistics import sigmoid
from textmon.functions.term_batches import count_known_terms, iter_text_slices
from textmon.functions.text import Cleaning, clean_text
from textmon.models.artifacts import DistributedFolder, distribute_folder
from textmon.models.parameters import matrix_to_lists
from textmon.sources.storage import read_latest_manifest

# Each task holds per-package weights over the combined vocabulary; these limits keep them < 256 MB.
MAX_PACKAGES_PER_BATCH = 16
MAX_TERMS_PER_PACKAGE = 60_000


@dataclass(frozen=True)
class ShippedPackage:
    """The settings of a saved ``SentimentModel``, with its ``terms`` distributed to the executors."""

    terms: DistributedFolder
    intercept: float
    cleaning: Cleaning
    ngram_range: tuple[int, int]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ShippedPackage":
        manifest = read_latest_manifest(spark, folder)
        terms = distribute_folder(
            spark, f"{folder}/{manifest['tables']['terms']['path']}"
        )
        settings = manifest["settings"]
        cleaning = Cleaning(**settings["cleaning"]).for_words()
        return cls(
            terms, settings["intercept"], cleaning, tuple(settings["ngram_range"])
        )


def probabilities(text_col: str, packages: Sequence[ShippedPackage]) -> list[Column]:
    """Return one probability column per package for the raw ``text_col``; null for null texts.

    Packages with the same cleaning and n-gram settings share preprocessing, which dominates the cost.
    """
    scores = {}
    for cleaning, ngram_range in dict.fromkeys(
        (p.cleaning, p.ngram_range) for p in packages
    ):
        group = [
            p
            for p in packages
            if (p.cleaning, p.ngram_range) == (cleaning, ngram_range)
        ]
        sums = _compute_weighted_sums(
            clean_text(text_col, cleaning), [p.terms for p in group], ngram_range
        )
        scores |= {p: sigmoid(sums[i] + p.intercept) for i, p in enumerate(group)}
    return [
        F.when(F.col(text_col).isNotNull(), scores[package]) for package in packages
    ]


def _compute_weighted_sums(
    cleaned_text: Column,
    vocabularies: list[DistributedFolder],
    ngram_range: tuple[int, int],
) -> Column:
    """Compute the dot product of TF-IDF features and coefficients for each package.

    Terms are counted once over the combined vocabulary. A package has IDF 0 for terms it lacks.
    """

    @F.arrow_udf("array<double>")
    def compute_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [pq.read_table(folder.local_path()) for folder in vocabularies]
        terms = (
            pa.concat_tables(tables, promote_options="default")["term"].unique().sort()
        )
        aligned = [table.take(pc.index_in(terms, table["term"])) for table in tables]
        idfs, coefficients = (
            [table[name].fill_null(0).to_numpy() for table in aligned]
            for name in ("idf", "coefficient")
        )
        del tables, aligned
        for texts in (chunk for batch in batches for chunk in iter_text_slices(batch)):
            counts = count_known_terms(texts, terms, ngram_range)
            sums = [
                counts.sums(counts.unit_weights(idf) * coef[counts.term_index])
                for idf, coef in zip(idfs, coefficients)
            ]
            yield matrix_to_lists(np.column_stack(sums))

    return compute_sums(cleaned_text)
