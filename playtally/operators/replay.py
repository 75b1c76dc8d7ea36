"""Replay historical listings as live feed records for spot checks and backfills."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    lit,
    localtimestamp,
    make_dt_interval,
    md5,
)

from playtally.functions.times import format_timestamp
from playtally.operators.ordering import with_row_index, top_n_per_group
from playtally.schemas import LISTING_SCHEMA
from playtally.storage.folders import materialize

# Typical producer rate: ten records every five seconds.
CHUNK_ROWS = 10
CHUNK_SECONDS = 5

_CANDIDATES_PER_PLACE = 32


def draw_samples(
    listings: DataFrame, seeds: Sequence[int], sample_size: int = CHUNK_ROWS
) -> DataFrame:
    """Sample exactly ``sample_size`` listings per seed, or all listings if there are fewer.

    Each sample takes the smallest MD5 hashes of ``seed:game_rank``, so it is reproducible and
    independent of storage layout. Hashes are uniformly distributed, so only the few below a
    threshold need sorting. If that yields too few rows, it falls back to sorting all listings.
    """
    seeds = sorted(set(seeds))
    row_count = listings.count()
    hashed_df = listings.withColumn("seed", explode(lit(seeds)))
    hashed_df = hashed_df.withColumn("ticket", _sampling_hash(col("seed")))

    def select_samples(candidates: DataFrame) -> DataFrame:
        sampled_df = top_n_per_group(
            candidates, ["seed"], ["ticket", "game_rank"], sample_size
        )
        return sampled_df.select("seed", "pos", *LISTING_SCHEMA.names)

    expected_candidates = _CANDIDATES_PER_PLACE * sample_size
    if row_count > expected_candidates:
        hash_threshold = f"{2**128 * expected_candidates // row_count:032x}"
        samples = materialize(
            select_samples(hashed_df.filter(col("ticket") < hash_threshold))
        )
        if samples.count() == len(seeds) * sample_size:
            return samples
    return select_samples(hashed_df)


def split_into_chunks(
    listings: DataFrame,
    start: datetime,
    chunk_size: int = CHUNK_ROWS,
    interval_seconds: int = CHUNK_SECONDS,
    seed: int | None = None,
) -> DataFrame:
    """Split listings into chunks timestamped at fixed intervals from ``start``.

    Listings are ordered by rank or, if ``seed`` is given, by the same hash as ``draw_samples``.
    """
    if seed is None:
        indexed_df = with_row_index(listings, ["game_rank"])
    else:
        hashed_df = listings.withColumn("ticket", _sampling_hash(lit(seed)))
        indexed_df = with_row_index(
            hashed_df, ["ticket", "game_rank"], keep=LISTING_SCHEMA.names
        )
    chunk_index = expr(f"pos div {chunk_size}")
    time_offset = make_dt_interval(secs=lit(interval_seconds)) * chunk_index
    return indexed_df.select(
        (chunk_index + 1).alias("chunk_no"),
        (col("pos") % chunk_size + 1).cast("int").alias("pos"),
        *LISTING_SCHEMA.names,
        format_timestamp(_timestamp_ntz_literal(start) + time_offset).alias(
            "transaction_time"
        ),
    )


def with_transaction_time(
    listings: DataFrame, time: datetime | None = None
) -> DataFrame:
    """Convert listings to sale records with the same ``transaction_time``, defaulting to now."""
    timestamp = localtimestamp() if time is None else _timestamp_ntz_literal(time)
    return listings.select(
        *LISTING_SCHEMA.names, format_timestamp(timestamp).alias("transaction_time")
    )


def _sampling_hash(seed: Column) -> Column:
    return md5(concat_ws(":", seed, "game_rank"))


def _timestamp_ntz_literal(time: datetime) -> Column:
    return lit(time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
