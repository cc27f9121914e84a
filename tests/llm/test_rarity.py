import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.tables import collect_rows
from textmon.llm.rarity import HASH_BITS, MIN_RANKED_COUNT, rank_words
from textmon.llm.scratch import Scratch


def generate_word_sets():
    """Generate sets of 0 to 12 word hashes drawn from a Zipf distribution."""
    rng = random.Random(0)
    vocabulary = [rng.getrandbits(HASH_BITS) for _ in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    return [list(set(rng.choices(vocabulary, weights, k=n % 13))) for n in range(900)]


@pytest.mark.parametrize("max_listed", [0, 25, 1000])
def test_saturated_buckets_fall_back_to_exact_counts(spark, monkeypatch, max_listed):
    monkeypatch.setattr("textmon.llm.rarity.MAX_LISTED_WORDS", max_listed)
    word_sets = generate_word_sets()
    counts = Counter(word for words in word_sets for word in words)

    def encode_token(word):
        level = (
            math.floor(2 * math.log2(counts[word]))
            if counts[word] >= MIN_RANKED_COUNT
            else 0
        )
        return level << HASH_BITS | word

    word_sets_df = spark.createDataFrame(
        pa.table({"id": range(len(word_sets)), "words": word_sets})
    )
    with Scratch(spark, "rarity") as scratch:
        rarity = rank_words(word_sets_df, 1, scratch)
        resolved_df = rarity.settled(
            rarity.with_prefix(word_sets_df, F.lit(3)), F.lit(3), scratch
        )
        prefixes = dict(collect_rows(resolved_df.select("id", "prefix")))
    assert [list(prefixes[n]) for n in range(len(word_sets))] == [
        sorted(map(encode_token, words))[:3] for words in word_sets
    ]
