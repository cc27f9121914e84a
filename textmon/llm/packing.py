"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum length are split (Ding et al., 2024). Pieces are
hash-partitioned into shards of bounded size, and each shard is packed independently, longest piece
first. Each piece goes into the open sequence with the tightest fit. If none has room, a new one is
opened at the capacity with the lowest estimated cost per token. Finally, every sequence is shrunk
to fit its contents. Planning uses only token counts, so it does not shuffle text.
"""

import bisect
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textmon.functions.expressions import let
from textmon.llm.documents import KEY_FIELD, select_keyed_texts
from textmon.llm.tokens import Tokenizer
from textmon.sources.workspace import checkpoint

_PLAN_COLUMNS = (
    "piece",
    "token_start",
    "n_tokens",
    "sequence_id",
    "sequence_offset",
    "capacity",
)


@dataclass(frozen=True)
class PackingSettings:
    """Allowed sequence lengths and the cost model, in units of dense-layer compute per token.

    ``overhead`` is a fixed cost per sequence. At ``attention_parity`` tokens, attention costs as
    much as the dense layers. Each shard of ``pieces_per_shard`` pieces leaves about one sequence
    partially filled.
    """

    capacities: tuple[int, ...] = (1024, 2048, 4096, 8192)
    overhead: float = 64.0
    attention_parity: float = 65536.0
    pieces_per_shard: int = 4096

    def __post_init__(self) -> None:
        if not self.capacities or min(self.capacities) < 1:
            raise ValueError("capacities must be one or more positive lengths")

    def cost(self, capacity: int) -> float:
        return self.overhead + capacity + capacity**2 / self.attention_parity

    def holding(self, n_tokens: int) -> list[int]:
        return sorted(capacity for capacity in self.capacities if capacity >= n_tokens)


def plan_sequences(
    docs: DataFrame, tokenizer: Tokenizer, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per document piece, with its sequence assignment.

    Columns: ``doc_id``; ``piece`` (zero-based), ``token_start`` and ``n_tokens`` in the document;
    ``sequence_id``, ``sequence_offset`` and ``capacity``. Other input columns are ignored. Null or
    empty text yields one row with 0 tokens and no sequence. Duplicate rows are packed once, and
    pieces of equal length are placed in document order.
    """
    return _build_packing_plan(select_keyed_texts(docs), tokenizer, settings).select(
        "key.doc_id", *_PLAN_COLUMNS
    )


def pack_sequences(
    docs: DataFrame, tokenizer: Tokenizer, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Build the training sequences described by ``plan_sequences``.

    Columns: ``sequence_id``; ``input_ids``, padded to capacity with the end-of-document token ID;
    and the ordered ``doc_ids`` and ``lengths`` of the pieces, for building attention masks.
    """
    texts = select_keyed_texts(docs).dropDuplicates(["key"])
    plan = _build_packing_plan(texts, tokenizer, settings).where("n_tokens > 0")
    assignments = plan.groupBy("key").agg(
        F.collect_list(F.struct(*_PLAN_COLUMNS)).alias("places")
    )
    encoded = texts.join(assignments, "key").withColumn(
        "all_ids", tokenizer.encode("text")
    )
    slices = F.transform(
        "places",
        lambda p: p.withField("ids", F.slice("all_ids", p.token_start + 1, p.n_tokens)),
    )
    parts = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "doc_id", "n_tokens", "ids"))
    )
    sequences = encoded.select("key.doc_id", F.inline(slices)).groupBy(
        "sequence_id", "capacity"
    )
    pad_token = F.lit(tokenizer.end_of_document)
    input_ids = let(
        F.flatten("parts.ids"),
        lambda ids: F.concat(
            ids, F.array_repeat(pad_token, F.col("capacity") - F.size(ids))
        ),
    )
    return sequences.agg(parts.alias("parts")).select(
        "sequence_id",
        input_ids.alias("input_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.n_tokens").alias("lengths"),
    )


def pack_best_fit(
    lengths: Sequence[int], settings: PackingSettings
) -> list[tuple[int, int, int]]:
    """Return (sequence ID, offset, final capacity) per piece. ``lengths`` must be descending."""
    pending = list(reversed(lengths))
    loads = []
    assignments = []
    open_bins = []
    while pending:
        length = pending.pop()
        best_fit = bisect.bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, seq_id = open_bins.pop(best_fit)
        else:
            free_space, seq_id = _choose_cheapest_capacity(
                length, pending, settings
            ), len(loads)
            loads.append(0)
        assignments.append((seq_id, loads[seq_id]))
        loads[seq_id] += length
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, seq_id))
    capacities = [min(settings.holding(load), key=settings.cost) for load in loads]
    return [(seq_id, offset, capacities[seq_id]) for seq_id, offset in assignments]


def _choose_cheapest_capacity(
    length: int, pending: list[int], settings: PackingSettings
) -> int:
    """Return the capacity with the lowest cost per token when filled greedily, longest first."""

    def cost_per_token(capacity: int) -> float:
        free_space, end = capacity - length, len(pending)
        while end := bisect.bisect_right(pending, free_space, hi=end):
            end -= 1
            free_space -= pending[end]
        return settings.cost(capacity) / (capacity - free_space)

    return min(settings.holding(length), key=cost_per_token)


def _build_packing_plan(
    texts: DataFrame, tokenizer: Tokenizer, settings: PackingSettings
) -> DataFrame:
    max_capacity = max(settings.capacities)
    token_counts = texts.select(
        "key", tokenizer.count("text").alias("total")
    ).distinct()
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_capacity)
    )
    exploded = token_counts.select(
        "*", F.posexplode(starts).alias("piece", "token_start")
    )
    n_tokens = F.least(F.col("total") - F.col("token_start"), F.lit(max_capacity)).cast(
        "int"
    )
    pieces = checkpoint(exploded.withColumn("n_tokens", n_tokens).drop("total"))
    schema = StructType.fromDDL(
        f"{KEY_FIELD}, piece int, token_start bigint, n_tokens int, "
        "sequence_id bigint, sequence_offset int, capacity int"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
        order = [
            ("key.doc_id", "ascending"),
            ("key.version", "ascending"),
            ("piece", "ascending"),
        ]
        rows = rows.take(
            pc.sort_indices(rows.flatten(), [("n_tokens", "descending"), *order])
        )
        seq_id, offset, capacity = np.array(
            pack_best_fit(rows["n_tokens"].to_pylist(), settings)
        ).T
        assignments = [(shard_key[0].as_py() << 32) + seq_id, offset, capacity]
        return pa.table(
            [*rows.drop_columns("shard").columns, *assignments], schema=arrow_schema
        )

    non_empty = pieces.where("n_tokens > 0")
    n_shards = max(math.ceil(non_empty.count() / settings.pieces_per_shard), 1)
    sharded = non_empty.withColumn(
        "shard", F.pmod(F.xxhash64("key", "piece"), F.lit(n_shards))
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.unionByName(pieces.where("n_tokens = 0"), allowMissingColumns=True)
