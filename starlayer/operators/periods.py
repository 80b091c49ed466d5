"""Point-in-time joins that match each row to the version valid on its date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.joins import join_dimension
from starlayer.operators.relational import drop_null_keys
from starlayer.operators.sizing import materialize_if_large
from starlayer.sources.scratch import materialize

PAGE_SIZE = 128


def join_valid_version(
    df: DataFrame,
    key: str,
    day: str,
    versions: DataFrame,
    period: tuple[str, str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Left join each row to its key's latest version starting on or before ``day``, unless that version has expired.

    ``period`` names the inclusive start and end date columns; a null end date is open-ended. Ties on start date
    are resolved by the greatest values in the remaining columns. No rows are dropped or duplicated.

    Each row is compared with at most ``page_size`` versions. If any key has more, rows are first joined to the
    page of their key's timeline that covers their date.
    """
    timeline_df = materialize(_build_timeline(versions, key, period, page_size))
    range_conditions = [F.col(day).between(F.col("_from"), F.col("_until"))]
    join_keys = [key]
    if not timeline_df.filter("_page > 0").isEmpty():
        join_keys.append("_page")
        pages_df = timeline_df.groupBy(*join_keys).agg(
            F.min("_from").alias("_from"), F.max("_until").alias("_until")
        )
        df = materialize_if_large(
            join_dimension(
                df, pages_df, [key], source=df, conditions=range_conditions
            ).drop("_from", "_until")
        )
    return join_dimension(
        df, timeline_df, join_keys, source=df, conditions=range_conditions
    ).drop("_page", "_from", "_until")


def _build_timeline(
    versions: DataFrame, key: str, period: tuple[str, str], page_size: int
) -> DataFrame:
    """Build non-overlapping validity periods. There is at most one per key and day, which bounds the window size."""
    start_col, end_col = period
    end_date = F.coalesce(end_col, F.expr("DATE '9999-12-31'"))
    attribute_cols = [
        name for name in versions.columns if name not in (key, start_col, end_col)
    ]
    valid_df = drop_null_keys(versions, [key]).filter(F.col(start_col) <= end_date)
    deduplicated_df = valid_df.groupBy(key, start_col).agg(
        F.max(F.struct(*attribute_cols, end_col)).alias("winner")
    )
    key_window = Window.partitionBy(key).orderBy(start_col)
    return deduplicated_df.select(key, start_col, "winner.*").withColumns(
        {
            "_from": F.col(start_col),
            "_until": F.least(
                end_date, F.date_sub(F.lead(start_col).over(key_window), 1)
            ),
            "_page": F.floor((F.row_number().over(key_window) - 1) / page_size),
        }
    )
