"""Find and remove duplicates. Comparisons are null-safe, and strings must match exactly.

Every operation is an aggregation, so any number of duplicates is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.numbers import total, has_multiple_values
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate, merge_single_row_frames
from tallywright.sources.checkpoints import materialize, stage


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return aggregate(df, df.columns, copies=F.count("*"))


def deduplicate_profiles(
    df: DataFrame, id_column: str, arrival: str | None = None
) -> DataFrame:
    """Deduplicate rows that match on every column except the id, and count their ``copies``.

    Keeps the lowest id or, if an ``arrival`` column is given, the id of the earliest row. The
    ``arrival`` column is excluded from the comparison and dropped.
    """
    columns = [name for name in df.columns if name != arrival]
    profile_columns = [name for name in columns if name != id_column]
    kept_id = (
        F.min_by(id_column, F.struct(arrival, id_column))
        if arrival
        else F.min(id_column)
    )
    # Aggregating a string requires a sort, and a leading hash key orders rows in one comparison.
    group_keys = [F.xxhash64(*profile_columns), *profile_columns]
    deduplicated = aggregate(
        df, group_keys, **{id_column: kept_id, "copies": F.count("*")}
    )
    return deduplicated.select(*columns, "copies")


def duplicate_id_mapping(df: DataFrame, id_column: str) -> DataFrame:
    """Map each ``dropped_id`` of ``deduplicate_profiles`` to its ``kept_id`` and ``row_count``."""
    profile = F.struct(*[name for name in df.columns if name != id_column]).alias(
        "profile"
    )
    candidates = _filter_duplicate_candidates(df.select(profile, id_column), "profile")
    id_counts = materialize(
        count_copies(candidates).toDF("profile", "dropped_id", "row_count")
    )
    duplicate_profiles = (
        aggregate(id_counts, ["profile"], kept_id=F.min("dropped_id"), ids=F.count("*"))
        .where("ids > 1")
        .drop("ids")
    )
    return (
        Lookup(duplicate_profiles, ["profile"])
        .attach_to(id_counts, "inner")
        .where("dropped_id <> kept_id")
        .select("dropped_id", "kept_id", "row_count")
    )


def count_duplicates(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row with ``row_count`` and the number of duplicates for each named column set."""
    distinct = stage(count_copies(df))

    def count_duplicates_by(name: str, columns: Sequence[str]) -> DataFrame:
        is_whole_row = set(columns) == set(df.columns)
        counts = (
            distinct
            if is_whole_row
            else aggregate(distinct, columns, copies=F.sum("copies"))
        )
        return aggregate(counts, [], **{name: total("copies") - F.count("*")})

    duplicate_counts = [
        count_duplicates_by(name, columns) for name, columns in column_sets.items()
    ]
    return merge_single_row_frames(
        aggregate(distinct, [], row_count=total("copies")), *duplicate_counts
    )


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys whose rows differ, with ``row_count``, ``versions`` and ``differing_columns``."""
    versions = count_copies(_filter_duplicate_candidates(df, key))
    differing_columns = [
        F.when(_has_conflicting_values(name), name)
        for name in df.columns
        if name != key
    ]
    return aggregate(
        versions,
        [key],
        row_count=F.sum("copies"),
        versions=F.count("*"),
        differing_columns=F.concat_ws(",", *differing_columns),
    ).where("versions > 1")


def latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Null versions are treated as oldest."""
    payload = F.struct(*[name for name in df.columns if name != key])
    latest = aggregate(df, [key], latest=F.max_by(payload, F.struct(*version_columns)))
    return latest.select(key, "latest.*").select(df.columns)


def _filter_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Keep only rows whose key hash occurs more than once, which typically excludes most rows."""
    hashed = df.withColumn("_hash", F.xxhash64(key))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    return Lookup(duplicate_hashes, ["_hash"]).attach_to(hashed, "inner").drop("_hash")


def _has_conflicting_values(column: str) -> Column:
    is_partly_null = F.count(column).between(1, F.count("*") - 1)
    return has_multiple_values(column) | is_partly_null
