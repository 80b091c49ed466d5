"""Deduplicate versioned records and derive their validity periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions import ColumnOrName, as_column
from starlayer.operators.lanes import PARTITION_SALT, with_partition_salt


def _row_number_latest_first(
    partition_by: Sequence[ColumnOrName],
    order_by: str,
    tiebreak: Sequence[ColumnOrName],
) -> Column:
    return F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(
            F.desc_nulls_last(order_by), *tiebreak
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, tiebreak: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Nulls rank last; ties go to the first by ``tiebreak``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    return (
        df.withColumn("_rank", _row_number_latest_first(keys, order_by, tiebreak))
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_superseded_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, tiebreak: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the rows that ``latest_per_key`` drops, including exact duplicates of the latest row.

    To limit skew, rows are first ranked per key and salt. Only each salt's top row is then ranked across the key.
    """
    salt_ranked_df = with_partition_salt(df).withColumn(
        "_lane_rank",
        _row_number_latest_first([*keys, PARTITION_SALT], order_by, tiebreak),
    )
    superseded_salt = F.when(F.col("_lane_rank") > 1, F.col(PARTITION_SALT))
    ranked_df = salt_ranked_df.withColumn(
        "_rank", _row_number_latest_first([*keys, superseded_salt], order_by, tiebreak)
    )
    return ranked_df.filter("_lane_rank > 1 OR _rank > 1").select(*df.columns)


def derive_validity(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    start: str,
    end: str,
    tiebreak: Sequence[ColumnOrName],
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or to null for its latest version.

    A version followed by another with the same start date and salt is resolved within that salted window. Only the
    last version per date and salt needs the unsalted window, which bounds the rows a hot key sends to one task.
    """
    start_date = F.col(start).cast("date")
    same_day_window = Window.partitionBy(*keys, start_date, PARTITION_SALT).orderBy(
        start, *tiebreak
    )
    flagged_df = with_partition_salt(df).withColumn(
        "_settled", F.lead(F.lit(True), default=False).over(same_day_window)
    )

    has_same_day_successor = F.col("_settled")
    key_window = Window.partitionBy(
        *keys,
        F.when(has_same_day_successor, start_date),
        F.when(has_same_day_successor, F.col(PARTITION_SALT))
    )
    next_start_date = F.when(has_same_day_successor, start_date).otherwise(
        F.lead(start_date).over(key_window.orderBy(start, *tiebreak))
    )
    return flagged_df.withColumn(end, F.date_sub(next_start_date, 1)).drop(
        PARTITION_SALT, "_settled"
    )


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tracked_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the records that change a tracked column, and add ``version_no``, ``valid_from`` and ``valid_to``.

    ``df`` must have at most one row per key and day, which bounds the size of each key's window.
    """
    key_window = Window.partitionBy(*keys).orderBy(date_col)
    tracked_values = F.struct(*[as_column(column) for column in tracked_cols])
    changes_df = df.withColumn(
        "_same", tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window))
    ).filter("NOT _same")
    return changes_df.drop("_same").withColumns(
        {
            "version_no": F.row_number().over(key_window),
            "valid_from": F.col(date_col),
            "valid_to": F.date_sub(F.lead(date_col).over(key_window), 1),
        }
    )
