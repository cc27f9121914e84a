import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.vector_support import (
    INVALID_VECTORS,
    assert_job_matches_sql,
    collect_sorted_by_vec_id,
    brute_force_k_means,
    brute_force_nearest_centroid,
    random_vectors,
    create_vector_df,
)
from textmon.llm import queries, queries_sql
from textmon.llm.lloyd import QuantizationGrid
from textmon.llm.vector_codes import (
    ProductQuantizationSettings,
    exact_matmul,
    fit_codebooks,
    nearest_entries,
)


@pytest.mark.parametrize(
    ("left_bits", "right_bits", "width"),
    [(12, 12, 8), (29, 29, 8), (31, 31, 1), (55, 3, 8), (25, 25, 1000), (0, 20, 4)],
)
def test_matmul_is_exact_beyond_float_precision(left_bits, right_bits, width):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(1 - 2**b, 2**b, (20, width)) for b in (left_bits, right_bits)
    )
    left[0], right[0] = 2**left_bits - 1, 1 - 2**right_bits
    expected = (left.astype(object) @ right.astype(object).T).tolist()
    assert exact_matmul(left, right).tolist() == expected
    float_product = (
        (left.astype(float) @ right.astype(float).T).astype(np.int64).tolist()
    )
    assert (float_product == expected) == (
        left_bits + right_bits + math.log2(width) <= 53
    )


def test_nearest_entries_breaks_ties_by_lowest_index_at_grid_boundary():
    max_coord = QuantizationGrid(1, 1, 2).reach
    entries = np.array(
        [
            [-max_coord, -max_coord],
            [max_coord - 1, max_coord - 1],
            [max_coord, max_coord - 1],
            [max_coord - 1, max_coord],
        ]
    )
    points = np.array(
        [[max_coord, max_coord], [max_coord, -max_coord], [-max_coord, -max_coord]]
    )
    for codebook in (entries, entries[:1]):
        expected = [
            brute_force_nearest_centroid(point, codebook.tolist())
            for point in points.tolist()
        ]
        assert list(zip(*nearest_entries(points, codebook))) == expected


def test_codebooks_and_codes_match_hand_computed_example(spark):
    # The first subspace's centroids converge to -7 // 2 and 10. In the second subspace, the second
    # centroid starts as a duplicate of the first, loses every tie, and is nearest to 3 after the update.
    vectors_df = create_vector_df(spark, [[-2.5, 3], [10, 3], [-4, 9]])
    codebooks = fit_codebooks(
        vectors_df,
        ProductQuantizationSettings(n_parts=2, n_entries=2, rounds=1, scale=1),
    )
    assert codebooks.entries.tolist() == [[[-4], [10]], [[5], [3]]]
    encoded_rows = collect_sorted_by_vec_id(
        codebooks.encode(vectors_df), "code", "error"
    )
    assert encoded_rows == [(b"\0\1", 1), (b"\1\1", 0), (b"\0\0", 16)]


@pytest.mark.parametrize("size", [0.125, 20_000])
def test_codes_match_brute_force_k_means_per_subspace(spark, size):
    vectors = random_vectors(1, 120, 12, size)
    vectors_df = create_vector_df(spark, vectors)
    codebooks = fit_codebooks(
        vectors_df, ProductQuantizationSettings(n_parts=3, n_entries=5)
    )
    assignments = []
    for subspace, entries in enumerate(codebooks.entries.tolist()):
        points = [
            [math.floor(4096 * x) for x in v[4 * subspace : 4 * subspace + 4]]
            for v in vectors
        ]
        assert entries == brute_force_k_means(points, points[:5], rounds=6)
        assignments.append(
            [brute_force_nearest_centroid(point, entries) for point in points]
        )
    expected = [
        (bytes(n for n, _ in nearest), sum(d for _, d in nearest))
        for nearest in zip(*assignments)
    ]
    assert (
        collect_sorted_by_vec_id(codebooks.encode(vectors_df), "code", "error")
        == expected
    )


def test_decoded_vectors_match_reported_error_and_reencode_to_same_codes(spark):
    vectors_df = create_vector_df(spark, [*random_vectors(2, 60), None])
    codebooks = fit_codebooks(vectors_df)
    decoded_df = codebooks.decode(codebooks.encode(vectors_df), "restored")
    *valid_rows, null_row = collect_sorted_by_vec_id(
        decoded_df, "embedding", "restored", "code", "error"
    )
    assert null_row == (None,) * 4
    for vector, reconstructed, _, error in valid_rows:
        residuals = np.floor(np.multiply(vector, 4096)) - np.multiply(
            reconstructed, 4096
        )
        assert (residuals**2).sum() == error
    reencoded_df = codebooks.encode(
        decoded_df.withColumn("embedding", F.col("restored"))
    )
    assert collect_sorted_by_vec_id(reencoded_df, "code", "error")[:-1] == [
        (code, 0) for *_, code, _ in valid_rows
    ]


def test_encoding_is_one_pass_without_a_shuffle(spark, capsys):
    vectors_df = spark.range(40).selectExpr(
        "id AS vec_id", "array_repeat(id / 7, 8) AS embedding"
    )
    fit_codebooks(vectors_df).encode(vectors_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("assign(") == 1 and "Exchange" not in plan


def test_invalid_vectors_get_null_codes_and_are_excluded_from_training(spark):
    valid_vectors = random_vectors(3, 20)
    invalid_vectors = [*INVALID_VECTORS, [], [1] * 8, [1] * 63, [1e30] * 64]
    vectors_df = create_vector_df(spark, invalid_vectors + valid_vectors).withColumns(
        {"code": F.lit(1), "count": F.lit(2)}
    )
    codebooks = fit_codebooks(vectors_df)
    assert (
        codebooks.entries
        == fit_codebooks(create_vector_df(spark, valid_vectors)).entries
    ).all()
    encoded_rows = collect_sorted_by_vec_id(
        codebooks.encode(vectors_df), "code", "error", "count"
    )
    assert encoded_rows[: len(invalid_vectors)] == [(None, None, 2)] * len(
        invalid_vectors
    )
    assert all(len(code) == 8 for code, *_ in encoded_rows[len(invalid_vectors) :])


def test_centroid_initialization_handles_null_and_duplicate_ids(spark):
    vectors_df = create_vector_df(spark, [[1], [9], [4], [4]], ids=[None, 7, 7, 7])
    codebooks = fit_codebooks(
        vectors_df, ProductQuantizationSettings(n_parts=1, rounds=0, scale=1)
    )
    assert codebooks.entries.tolist() == [[[4], [4], [9], [1]]]


def test_error_is_null_on_int64_overflow(spark):
    max_coord = QuantizationGrid(1, 2, 1).reach
    vectors_df = create_vector_df(
        spark,
        [[max_coord, max_coord], [-max_coord, max_coord], [-max_coord, -max_coord]],
        kind=pa.float64(),
    )
    codebooks = fit_codebooks(
        vectors_df,
        ProductQuantizationSettings(n_parts=2, n_entries=1, rounds=0, scale=1),
    )
    assert collect_sorted_by_vec_id(codebooks.encode(vectors_df), "error") == [
        (0,),
        (4 * max_coord**2,),
        (None,),
    ]


def test_codebooks_fit_on_empty_input_produce_null_codes(spark):
    codebooks = fit_codebooks(create_vector_df(spark, []))
    assert collect_sorted_by_vec_id(
        codebooks.encode(create_vector_df(spark, [[1] * 8])), "code"
    ) == [(None,)]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(
        queries.vector_codes, spark, sample_dir, queries_sql.VECTOR_CODES
    )
