"""Process the profile change feed: maintain the current table, build its history, and erase deleted users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    percentile_approx,
    struct,
    when,
)

from cardlens.operators.ranks import last_per_key
from cardlens.operators.sequences import (
    with_window_measures,
    lead_value,
    previous,
    running_sum,
)
from cardlens.operators.skew import look_up
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import PROFILE_COLUMNS
from cardlens.storage.layout import HashPartitioner, estimate_partition_count
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics
from cardlens.storage.store import TOMBSTONE_COLUMN, Store

LAST_UPDATE = "profiles.last_update_id"
BUCKETS = "profiles.buckets"
UPDATE_ORDER = ["changed_at", "update_id"]
VERSIONED_COLUMNS = ("address", "yearly_income", "total_debt", "credit_score")

# Dataset name -> (user id column, columns that distinguish rows, row count column in the erasure receipt).
ERASABLE_DATASETS = {
    "user_data": ("id", PROFILE_COLUMNS, "n_profiles"),
    "card_data": ("client_id", ["card_id"], "n_cards"),
    "transactions_data": ("client_id", ["transaction_id"], "n_tx"),
}


def init_profiles(store: Store, users: DataFrame) -> None:
    """Create the initial `profiles` table, hash-partitioned with a bucket count estimated from its size."""
    profiles = users.withColumn("changed_at", lit(None).cast("timestamp_ntz"))
    with store.commit(progress={BUCKETS: estimate_partition_count(users)}) as commit:
        commit.merge(
            "profiles",
            profiles,
            ["id"],
            HashPartitioner("id", commit.progress[BUCKETS]).part(),
            [],
        )


def apply_user_updates(
    store: Store, updates: DataFrame, progress: dict | None = None
) -> None:
    """Merge one batch of updates into `profiles`.

    The `applied_updates` table tracks the latest applied update per id, so an out-of-order update cannot overwrite a
    newer one or restore a deleted user.
    """
    latest_updates = last_per_key(updates, ["id"], UPDATE_ORDER)
    partition_expr = HashPartitioner("id", store.progress[BUCKETS]).part()
    if "applied_updates" in store:
        applied = store.read("applied_updates").select(
            "id", struct(*UPDATE_ORDER).alias("applied")
        )
        is_newer = col("applied").isNull() | (struct(*UPDATE_ORDER) > col("applied"))
        latest_updates = latest_updates.join(applied, "id", "left").filter(is_newer)
    latest_updates, metrics = materialize_with_metrics(
        latest_updates, parts=collect_set(partition_expr)
    )
    changes = latest_updates.select(
        "id", *PROFILE_COLUMNS, "changed_at", col("deleted").alias(TOMBSTONE_COLUMN)
    )
    with store.commit(progress) as commit:
        commit.merge("profiles", changes, ["id"], partition_expr, metrics["parts"])
        commit.merge(
            "applied_updates",
            latest_updates.select("id", *UPDATE_ORDER),
            ["id"],
            partition_expr,
            metrics["parts"],
        )
    discard(latest_updates)


def consume_user_feed(store: Store, feed: DataFrame, n_batches: int) -> None:
    """Apply the feed records after the last applied `update_id`, in batches of roughly equal size."""

    def get_pending_updates() -> DataFrame:
        last_applied_id = store.progress.get(LAST_UPDATE)
        return (
            feed
            if last_applied_id is None
            else feed.filter(col("update_id") > last_applied_id)
        )

    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    end_ids, max_id = (
        get_pending_updates()
        .agg(percentile_approx("update_id", quantiles), F.max("update_id"))
        .first()
    )
    if max_id is None:
        return
    for end_id in sorted({min(end_id, max_id) for end_id in end_ids[:-1]} | {max_id}):
        apply_user_updates(
            store,
            get_pending_updates().filter(col("update_id") <= end_id),
            {LAST_UPDATE: end_id},
        )


def current_profiles(store: Store) -> DataFrame:
    """Return the current profiles, each with the timestamp of its latest update."""
    return store.read("profiles")


def run_merge_user_updates(
    spark: SparkSession, data: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Update the stored profile table from a change feed with late records, duplicates and deletes."""
    datasets = Datasets(spark, data)
    store = Store(spark, output)
    if "profiles" not in store:
        init_profiles(store, datasets.users())
    consume_user_feed(store, datasets.typed("user_updates"), batches)
    return current_profiles(store)


def user_versions(
    users: DataFrame, updates: DataFrame, columns: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a user existed and `columns` were unchanged.

    The initial profile has a null `valid_from`, and the current version has a null `valid_to`.
    """
    tracked_values = struct(*columns)
    changes = updates.select(
        "id", *UPDATE_ORDER, when(~col("deleted"), tracked_values).alias("state")
    )
    changes = last_per_key(changes, ["id", "changed_at"], ["update_id"]).drop(
        "update_id"
    )
    timeline = changes.unionByName(
        users.select("id", tracked_values.alias("state")), allowMissingColumns=True
    )
    with_previous = with_window_measures(
        timeline, ["id"], ["changed_at"], before=previous("state")
    )
    transitions = materialize(
        with_previous.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    )
    user_exists = col("state").isNotNull()
    return (
        with_window_measures(
            transitions,
            ["id"],
            ["changed_at"],
            version=running_sum(user_exists.cast("int")),
            valid_to=lead_value("changed_at"),
        )
        .filter(user_exists)
        .select(
            "id",
            col("version").cast("int"),
            col("changed_at").alias("valid_from"),
            "valid_to",
            "state.*",
        )
    )


def run_user_versions(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's address, income, debt and credit score."""
    datasets = Datasets(spark, data)
    history = user_versions(datasets.users(), datasets.typed("user_updates"))
    return Store(spark, output).publish("user_versions", history)


def deleted_user_ids(updates: DataFrame) -> DataFrame:
    """Return the ids of users whose latest update is a delete."""
    latest_updates = last_per_key(
        updates.select("id", *UPDATE_ORDER, "deleted"), ["id"], UPDATE_ORDER
    )
    return latest_updates.filter("deleted").select("id")


def run_erase_deleted_users(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Write copies of the datasets without deleted users, and return an erasure receipt with row counts per user.

    A receipt guarantees that no copy under the output path contains the user. The copies are committed only after
    they have been read back and verified. If copies from an earlier run contain any of these users, the job fails
    without writing and lists their directories: delete them, or choose a new output path and delete the old one.
    """
    datasets = Datasets(spark, data)
    store = Store(spark, output)
    receipts = deleted_ids = materialize(deleted_user_ids(datasets.raw("user_updates")))

    def contains_deleted_users(df: DataFrame, user_col: str) -> bool:
        return (
            not df.select(col(user_col).alias("id"))
            .distinct()
            .join(deleted_ids, "id")
            .isEmpty()
        )

    stale_paths = [
        path
        for name, (user_col, _, _) in ERASABLE_DATASETS.items()
        for path in store.copies_of(name)
        if contains_deleted_users(
            spark.read.schema(f"{user_col} bigint").parquet(path), user_col
        )
    ]
    if stale_paths:
        raise FileExistsError(
            f"Earlier copies hold users who are to be erased: {', '.join(stale_paths)}"
        )
    with store.commit() as commit:
        for name, (user_col, row_key, count_col) in ERASABLE_DATASETS.items():
            df = datasets.raw(name)
            commit.replace(
                name,
                look_up(
                    df, deleted_ids.toDF(user_col), [user_col], row_key, "left_anti"
                ).select(*df.columns),
            )
            if contains_deleted_users(commit.read(name), user_col):
                raise RuntimeError(
                    f"An erased user remains in the copy of {name}; nothing was committed."
                )
            user_counts = df.groupBy(col(user_col).alias("id")).agg(
                count("*").alias(count_col)
            )
            receipts = receipts.join(user_counts, "id", "left")
        commit.replace("receipts", receipts.fillna(0))
    return store.read("receipts")
