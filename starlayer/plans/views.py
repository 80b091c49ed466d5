"""Publish the star schema as catalog views that reflect the current silver tables on every read.

A permanent view must be defined in SQL and cannot materialize intermediate results, so the joins in
``starlayer.plans.gold`` are reimplemented here, reusing its column names and sort orders. Every read recomputes
the dimensions. For frequent reads, persist the star schema with ``starlayer.plans.snapshots``.
"""

from collections.abc import Mapping, Sequence

from starlayer.functions.text import UNKNOWN
from starlayer.operators.joins import HOT_KEY_ROWS
from starlayer.plans import gold
from starlayer.plans.gold import StarSchema
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from starlayer.session import run_concurrently
from starlayer.sources.catalog import publish_view

# Views number rows in a few ranges per shuffle partition, and generate keys for duplicates in blocks of KEY_BLOCK_SIZE.
RANGES_PER_PARTITION = 4
MAX_RANGES = 2**14
KEY_BLOCK_SIZE = 65_536
# Maximum number of hot business keys to salt per dimension. Any key beyond this limit has under 1% of the rows.
MAX_SALTED_KEYS = 128


def build_range_bucket_sql(query: str, sort_expr: str, num_ranges: int) -> str:
    """Build SQL that splits the rows of ``query`` into balanced ranges of ``sort_expr`` and adds ``range_no``.

    The range boundaries are the values with the smallest hashes, which gives a deterministic sample. Each row's
    range is found by binary search, unrolled into one column per step because a lambda would not use codegen.
    """
    search_steps, index_expr = [], "0"
    for bit in reversed(range((num_ranges - 1).bit_length())):
        search_steps.append(
            f"if(get(fence, {index_expr} + {2**bit - 1}) <= position, {index_expr} + {2**bit}, {index_expr}) AS at_{bit}"
        )
        index_expr = f"at_{bit}"
    return f"""
        WITH placed AS (
            SELECT *, {sort_expr} AS position FROM ({query})
        ), drawn AS (
            SELECT DISTINCT position FROM placed
            WHERE shiftrightunsigned(xxhash64(position), 1) / pow(2, 63) * (SELECT count(*) FROM placed) < {num_ranges}
        ), posts AS (
            SELECT position FROM drawn ORDER BY xxhash64(position), position LIMIT {num_ranges - 1}
        )
        SELECT *, {", ".join(search_steps)}, {index_expr} AS range_no
        FROM (SELECT *, (SELECT sort_array(collect_list(position)) FROM posts) AS fence FROM placed)"""


def build_row_number_sql(
    query: str,
    counts_query: str,
    key: str,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> str:
    """Build SQL that numbers the rows of ``query`` consecutively from 1 without moving them to a single partition.

    Each row needs a ``range_no`` that is non-decreasing in ``order_by`` order, and a ``copies`` count of the rows it
    represents. ``counts_query`` must give the same total ``copies`` per range, but may be cheaper to run. Each range
    is offset by the row count of the preceding ranges. Only these counts, at most ``MAX_RANGES``, are summed in a
    single task and broadcast.

    ``copy_no`` distinguishes a row's duplicates. They are generated independently of the key, and Spark can infer
    that the key is non-nullable, so queries that do not use the key's value skip both the range bucketing and the sort.
    """
    column_list = ", ".join(columns)
    window_spec = (
        f"PARTITION BY range_no ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    return f"""
        WITH range_starts AS (
            SELECT range_no, sum(sum(copies)) OVER (ORDER BY range_no) - sum(copies) AS rows_before
            FROM ({counts_query}) GROUP BY range_no
        ), counted AS (
            SELECT /*+ BROADCAST(range_starts) */ {column_list}, copies,
                coalesce(rows_before + sum(copies) OVER ({window_spec}) - copies, 0) AS keys_before
            FROM ({query}) LEFT JOIN range_starts USING (range_no)
        )
        SELECT keys_before + copy_no AS {key}, {column_list}, copy_no FROM counted
        LATERAL VIEW explode(sequence(1, copies, {KEY_BLOCK_SIZE})) AS run_start
        LATERAL VIEW explode(sequence(run_start, least(run_start + {KEY_BLOCK_SIZE - 1}, copies))) AS copy_no"""


def _build_select_list(columns: Mapping[str, str], **expressions: str) -> str:
    return ", ".join(
        f"{expressions.get(alias, column)} AS {alias}"
        for column, alias in columns.items()
    )


def _build_deduplicated_lookup_sql(table: str, key: str, value_columns: str) -> str:
    """Build a lookup subquery of distinct ``match`` keys and values with a ``copies`` count, to avoid join skew."""
    return f"(SELECT upper(rtrim({key})) AS match, {value_columns}, count(*) AS copies FROM {table} GROUP BY ALL)"


def build_salted_key_join_sql(
    fact_query: str,
    own_key: str,
    dimension: str,
    key: str,
    business_key: str,
    counted: str,
) -> str:
    """Build SQL that left joins a dimension's surrogate ``key`` onto ``fact_query``, salting hot business keys.

    ``counted`` returns the dimension rows with their ``copies`` count, and may omit keys that occur only once. A hot
    key's dimension rows are spread across salt buckets, and fact rows with that key are replicated to every bucket.
    A hot key always has a match, so replicas that hit an empty bucket are dropped. The shuffle hash join builds on
    the dimension keys, so the fact rows are never sorted.

    ``dimension`` is a ``build_row_number_sql`` query. Neither the salt nor the match depends on the surrogate key's
    value, so the dimension is numbered only for queries that use that value.
    """
    salt_counts_sql = f"""(
        SELECT map_from_entries(collect_list((id, pieces))) FROM (
            SELECT {business_key} AS id, ceil(sum(copies) / {HOT_KEY_ROWS}) AS pieces FROM ({counted})
            GROUP BY ALL HAVING id IS NOT NULL AND pieces > 1 ORDER BY pieces DESC, id LIMIT {MAX_SALTED_KEYS}))"""
    return f"""
        SELECT /*+ SHUFFLE_HASH(keys) */ spread.* EXCEPT (sought, piece),
            if(match IS NULL, NULL, coalesce({key}, 0)) AS {key}
        FROM (
            SELECT *, explode_outer(sequence(1, try_element_at({salt_counts_sql}, sought))) AS piece
            FROM (SELECT *, {own_key} AS sought FROM ({fact_query}))
        ) AS spread LEFT JOIN (
            SELECT {key}, {business_key} AS match,
                pmod(salt, try_element_at({salt_counts_sql}, {business_key})) + 1 AS their_piece
            FROM (SELECT *, hash(* EXCEPT ({key}, copy_no)) + copy_no AS salt FROM ({dimension}))
        ) AS keys ON sought = match AND coalesce(piece, 0) = coalesce(their_piece, 0)
        WHERE piece IS NULL OR match IS NOT NULL"""


def build_view_definitions(warehouse: Warehouse) -> dict[str, str]:
    """Return the SQL for the three gold views, keyed by view name, with the dimensions first."""
    silver_tables = {
        name: warehouse.sql_name("silver", name) for name in SILVER_SCHEMAS
    }
    gender_expr = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"
    num_ranges = min(
        RANGES_PER_PARTITION
        * int(warehouse.spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGES,
    )

    def build_customers_sql(source_query: str) -> str:
        return f"""
            SELECT /*+ SHUFFLE_HASH(born, living) */ range_no, {_build_select_list(gold.CUSTOMER_COLUMNS, gender=gender_expr)},
                coalesce(born.copies, 1) * coalesce(living.copies, 1) AS copies
            FROM ({source_query})
            LEFT JOIN {_build_deduplicated_lookup_sql(silver_tables[DEMOGRAPHICS], "cid", "bdate, gen")} AS born ON upper(rtrim(cst_key)) = born.match
            LEFT JOIN {_build_deduplicated_lookup_sql(silver_tables[LOCATIONS], "cid", "cntry")} AS living ON upper(rtrim(cst_key)) = living.match"""

    def build_customer_counts_sql(source_query: str) -> str:
        """Build SQL for each customer's dimension row count, joining only the few duplicated ERP customer numbers."""
        return f"""
            SELECT /*+ SHUFFLE_HASH(repeated) */ range_no, cst_id AS customer_id, coalesce(copies, 1) AS copies
            FROM ({source_query}) LEFT JOIN (
                SELECT upper(rtrim(cid)) AS match, greatest(sum(born), 1) * greatest(sum(living), 1) AS copies FROM (
                    SELECT cid, 1 AS born, 0 AS living FROM {silver_tables[DEMOGRAPHICS]}
                    UNION ALL SELECT cid, 0, 1 FROM {silver_tables[LOCATIONS]})
                GROUP BY ALL HAVING copies > 1
            ) AS repeated ON upper(rtrim(cst_key)) = match"""

    def build_products_sql(source_query: str) -> str:
        return f"""
            SELECT range_no, {_build_select_list(gold.PRODUCT_COLUMNS)}, coalesce(copies, 1) AS copies FROM ({source_query})
            LEFT JOIN {_build_deduplicated_lookup_sql(silver_tables[CATEGORIES], "id", "cat, subcat, maintenance")} ON upper(rtrim(cat_id)) = match"""

    crm_customers = silver_tables[CUSTOMERS]
    current_products = f"{silver_tables[PRODUCTS]} WHERE prd_end_dt IS NULL"
    bucketed_customers = build_range_bucket_sql(
        f"SELECT * FROM {crm_customers}", "cst_id", num_ranges
    )
    version_sort_expr = "(prd_start_dt, upper(rtrim(prd_key)), prd_id)"
    bucketed_products = build_products_sql(
        build_range_bucket_sql(
            f"SELECT * FROM {current_products}", version_sort_expr, num_ranges
        )
    )
    # Silver has one row per customer, so only products need duplicate rows collapsed before the shuffle. range_no is
    # aggregated because Spark cannot prune a grouping column, even when a query does not use it.
    distinct_products = f"""
        SELECT * EXCEPT (range_no, copies), min(range_no) AS range_no, sum(copies) AS copies
        FROM ({bucketed_products}) GROUP BY ALL"""
    source_query = "SELECT * FROM source"

    def build_numbered_customers_sql(
        query: str, columns: Sequence[str], order_by: Sequence[str]
    ) -> str:
        numbered_query = build_row_number_sql(
            query,
            build_customer_counts_sql(source_query),
            "customer_key",
            columns,
            order_by,
        )
        return f"WITH source AS ({bucketed_customers}) SELECT * FROM ({numbered_query})"

    dim_customers = build_numbered_customers_sql(
        build_customers_sql(source_query),
        gold.CUSTOMER_COLUMNS.values(),
        gold.CUSTOMER_SORT_ORDER,
    )
    # A sale joins to all of its customer's surrogate keys. IDs and row counts determine these, as the ID sorts first.
    customer_keys = build_numbered_customers_sql(
        build_customer_counts_sql(source_query), ["customer_id"], ["customer_id"]
    )
    numbered_products = build_row_number_sql(
        source_query,
        source_query,
        "product_key",
        gold.PRODUCT_COLUMNS.values(),
        gold.PRODUCT_SORT_ORDER,
    )
    dim_products = (
        f"WITH source AS ({distinct_products}) SELECT * FROM ({numbered_products})"
    )
    sales = build_salted_key_join_sql(
        f"SELECT * FROM {silver_tables[SALES]}",
        own_key="upper(rtrim(sls_prd_key))",
        dimension=dim_products,
        key="product_key",
        business_key="upper(rtrim(product_number))",
        counted=build_products_sql(f"SELECT *, 0 AS range_no FROM {current_products}"),
    )
    sales = build_salted_key_join_sql(
        sales,
        own_key="sls_cust_id",
        dimension=customer_keys,
        key="customer_key",
        business_key="customer_id",
        counted=f"SELECT * FROM ({build_customer_counts_sql(f'SELECT *, 0 AS range_no FROM {crm_customers}')}) WHERE copies > 1",
    )
    return {
        "dim_customers": f"SELECT * EXCEPT (copy_no) FROM ({dim_customers})",
        "dim_products": f"SELECT * EXCEPT (copy_no) FROM ({dim_products})",
        "fact_sales": f"SELECT {_build_select_list(gold.FACT_COLUMNS)} FROM ({sales})",
    }


def publish_gold(warehouse: Warehouse) -> None:
    """Create or replace the three gold views. The silver tables need not be loaded yet."""
    warehouse.require_catalog()
    run_concurrently(
        warehouse.spark, [warehouse.silver(name).register for name in SILVER_SCHEMAS]
    )
    for name, query in build_view_definitions(warehouse).items():
        publish_view(warehouse.spark, warehouse.sql_name("gold", name), query)


def read_published_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema from the three published gold views."""
    views = {
        name: warehouse.sql_name("gold", name)
        for name in build_view_definitions(warehouse)
    }
    return StarSchema(
        **{name: warehouse.spark.table(view) for name, view in views.items()}
    )
