"""Brute-force DuckDB SQL implementations of the embedding jobs, using their default settings."""

_IS_FINITE_EMBEDDING = (
    "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
)


def _build_lloyd_iterations_sql(n_iter: int) -> str:
    """Build CTEs ``final`` and ``assigned`` from long-format ``points`` and ``centres_0``."""

    def build_assign_cte(step: int) -> str:
        return f"""nearest_{step} AS MATERIALIZED (
    SELECT vec_id, part, centre, sum((p.value - c.value) * (p.value - c.value)) AS distance
    FROM points p JOIN centres_{step} c USING (part, place) GROUP BY vec_id, part, centre
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, centre) = 1
)"""

    def build_update_cte(step: int) -> str:
        return f"""centres_{step + 1} AS MATERIALIZED (
    SELECT part, centre, place, coalesce((total - (total % n + n) % n) // n, value) AS value
    FROM centres_{step} LEFT JOIN (
        SELECT part, centre, place, sum(value) AS total, count(*) AS n
        FROM points JOIN nearest_{step} USING (vec_id, part) GROUP BY ALL
    ) USING (part, centre, place)
)"""

    ctes = [
        build(step)
        for step in range(n_iter)
        for build in (build_assign_cte, build_update_cte)
    ]
    aliases = [
        f"final AS (FROM centres_{n_iter})",
        f"assigned AS (FROM nearest_{n_iter})",
    ]
    return ",\n".join([*ctes, build_assign_cte(n_iter), *aliases])


def _build_kmeans_init_sql(scale: int, n_subvectors: int, seed_order: str) -> str:
    return f"""points AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, floor({scale} * x::DOUBLE)::BIGINT AS value
    FROM (SELECT vec_id, len(embedding) // {n_subvectors} AS width, unnest(embedding) AS x,
                 unnest(range(len(embedding))) AS place FROM kept)
),
centres_0 AS (
    SELECT part, centre, place, value FROM points JOIN (
        SELECT vec_id, row_number() OVER (ORDER BY {seed_order}) - 1 AS centre FROM kept
    ) USING (vec_id) WHERE centre < 16
)"""


EMBEDDING_DEDUP = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_IS_FINITE_EMBEDDING} AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE CASE WHEN a.vec_id != b.vec_id AND len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

VECTOR_CODES = f"""
WITH kept AS (FROM embeddings WHERE {_IS_FINITE_EMBEDDING}),
{_build_kmeans_init_sql(4096, 8, "vec_id")},
{_build_lloyd_iterations_sql(6)},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', centre), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM assigned GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(value::VARCHAR, ',' ORDER BY part, centre, place)) FROM final)
       AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""

CENTROID_CLUSTERING = f"""
WITH kept AS (FROM embeddings WHERE {_IS_FINITE_EMBEDDING} AND len(embedding) = 64),
{_build_kmeans_init_sql(64, 1, "sha256('1:' || vec_id)")},
{_build_lloyd_iterations_sql(3)},
digests AS (
    SELECT centre, sha256(string_agg(value::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM final GROUP BY centre
)
SELECT vec_id, centre::INTEGER AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY centre))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (centre)
"""
