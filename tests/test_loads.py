"""Tests for warehouse loads, restarts, publishing and data quality checks."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlayer.plans import queries
from starlayer.plans.bronze import TOO_WIDE, load_bronze, load_bronze_from_tables
from starlayer.plans.from_extracts import flat_sales, star
from starlayer.plans.gold import StarSchema
from starlayer.plans.loading import WriteAttempt, run_load
from starlayer.plans.silver import load_silver
from starlayer.plans.snapshots import store_star, read_latest_star
from starlayer.plans.views import publish_gold, read_published_star
from starlayer.plans.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    trial_warehouse,
)
from starlayer.plans.warehouse_build import build_warehouse
from starlayer.quality.suites import (
    Check,
    CheckExecutionError,
    read_check_findings,
    build_gold_checks,
    raise_on_check_errors,
    run_checks,
)
from starlayer.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    FEED_LINES,
    LOCATIONS,
    PRODUCTS,
    SILVER_SCHEMAS,
)
from starlayer.session import session_settings
from starlayer.sources.extracts import RUN_TIME, read_extract_layer
from tests.made_up import write_extracts, write_feed_file
from tests.support import (
    assert_same_table,
    row_multiset,
    column,
    expected,
    final_plan,
    arrow_to_tuples,
)

SILVER_STATEMENTS = [
    "customers",
    "products",
    "sales",
    "demographics",
    "locations",
    "categories",
]


def statuses(report):
    return [outcome.status for outcome in report.outcomes]


def write_marked_feeds(source_dir, marker, bad_locations=0):
    """Write three synthetic feeds whose rows contain ``marker`` and return the source directory."""
    write_feed_file(source_dir, CUSTOMERS, "customers.csv", [f"1,{marker},,,,,"])
    write_feed_file(source_dir, LOCATIONS, "good.csv", [f"{marker},DE"])
    write_feed_file(
        source_dir, LOCATIONS, "bad.csv", ["too few fields"] * bad_locations
    )
    write_feed_file(source_dir, CATEGORIES, "categories.csv", [f"{marker},,,"])
    return str(source_dir)


def read_bronze_markers(warehouse):
    key_columns = {CUSTOMERS: "cst_key", LOCATIONS: "cid", CATEGORIES: "id"}
    return [
        column(warehouse.read_bronze(name), key) for name, key in key_columns.items()
    ]


def test_bronze_load_stops_at_failed_feed_and_resumes_on_restart(
    spark, warehouse, tmp_path
):
    load_bronze(warehouse, write_marked_feeds(tmp_path / "monday", "old"))
    failed_report = load_bronze(
        warehouse, write_marked_feeds(tmp_path / "tuesday", "new", bad_locations=11)
    )
    assert statuses(failed_report) == ["loaded"] * 3 + ["failed"] + ["skipped"] * 2
    assert "bad.csv has 11 rejected lines" in failed_report.error
    assert read_bronze_markers(warehouse) == [["new"], ["old"], ["old"]]
    assert sorted(
        column(warehouse.rejected_lines(LOCATIONS).read(), "line_no")
    ) == list(range(2, 13))

    reopened = Warehouse(spark, warehouse.root.path)
    restart_report = load_bronze(
        reopened, write_marked_feeds(tmp_path / "resent", "newer"), restart=True
    )
    assert statuses(restart_report) == ["kept"] * 3 + ["loaded"] * 3
    assert read_bronze_markers(reopened) == [["new"], ["newer"], ["newer"]]


def test_failure_cancels_writes_of_later_tables_only(spark, warehouse):
    def write_table(name):
        if name == "broken":
            time.sleep(1)
            raise ValueError("broken on purpose")
        time.sleep(0 if name == "running" else 2)
        num_rows = 10 if name == "earlier" else 10**10
        spark.range(0, num_rows, 1, 2).selectExpr("max(hash(id))").collect()
        finished.append(name)
        return WriteAttempt()

    finished = []
    report = run_load(
        warehouse,
        "bronze",
        ["earlier", "broken", "running", "waiting"],
        write_table,
        restart=False,
    )
    assert statuses(report) == [
        "loaded",
        "failed",
        "skipped",
        "skipped",
    ] and finished == ["earlier"]


def test_trial_warehouse_cleans_up_catalog_but_keeps_table_data(spark, tmp_path):
    databases_before = spark.catalog.listDatabases()
    with trial_warehouse(spark) as warehouse:
        load_bronze(warehouse, write_marked_feeds(tmp_path, "K1"))
    assert (
        spark.catalog.listDatabases() == databases_before
        and read_bronze_markers(warehouse) == [["K1"]] * 3
    )


def test_missing_source_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_bronze(warehouse, str(tmp_path / "nowhere"))


def test_typed_extract_rows_are_loaded_or_quarantined_unchanged(
    spark, warehouse, awkward_extracts
):
    read_raw = read_extract_layer(spark, awkward_extracts)
    report = load_bronze_from_tables(
        warehouse, lambda name: read_raw(name).drop("sls_price")
    )
    assert statuses(report) == ["loaded"] * 2 + ["failed"] + ["skipped"] * 3
    assert "lacks declared columns: sls_price" in report.error
    for name in (CUSTOMERS, PRODUCTS):
        quarantined = row_multiset(warehouse.rejected_rows(name, TOO_WIDE).read())
        assert quarantined and row_multiset(
            warehouse.read_bronze(name)
        ) + quarantined == row_multiset(read_raw(name))


def test_strict_silver_load_fails_and_lenient_restart_loads_remaining_tables(
    spark, warehouse, awkward_extracts
):
    read_raw = read_extract_layer(spark, awkward_extracts)
    strict_report = load_silver(warehouse, RUN_TIME, read_raw, on_invalid="error")
    assert statuses(strict_report) == ["loaded"] * 2 + ["failed"] + ["skipped"] * 3
    assert "is no calendar day" in strict_report.error
    assert [warehouse.read_silver(name).isEmpty() for name in SILVER_SCHEMAS] == [
        False
    ] * 2 + [True] * 4

    files_before_restart = warehouse.read_silver(CUSTOMERS).inputFiles()
    restart_report = load_silver(warehouse, RUN_TIME, read_raw, restart=True)
    assert statuses(restart_report) == ["kept"] * 2 + ["loaded"] * 4
    assert sorted(warehouse.read_silver(CUSTOMERS).inputFiles()) == sorted(
        files_before_restart
    )
    for name, statement in zip(SILVER_SCHEMAS, SILVER_STATEMENTS, strict=True):
        assert_same_table(
            warehouse.read_silver(name).toArrow(),
            expected(awkward_extracts, f"silver_{statement}"),
        )


@pytest.mark.parametrize("extracts", ["small_extracts", "awkward_extracts"])
def test_silver_report_counts_rows_read_and_written(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    read_raw = read_extract_layer(spark, data_dir)
    expected_rows = [
        (
            step,
            name,
            "loaded",
            read_raw(name).count(),
            expected(data_dir, f"silver_{statement}").num_rows,
        )
        for step, (name, statement) in enumerate(
            zip(SILVER_SCHEMAS, SILVER_STATEMENTS, strict=True), 1
        )
    ]
    assert row_multiset(
        queries.load_silver(spark, data_dir).drop("seconds")
    ) == Counter(expected_rows)


def test_restart_report_shows_status_and_row_count_per_run(spark, awkward_extracts):
    counts = [
        expected(awkward_extracts, f"silver_{statement}").num_rows
        for statement in SILVER_STATEMENTS
    ]
    strict = zip(
        SILVER_SCHEMAS,
        ["loaded"] * 2 + ["failed"] + ["skipped"] * 3,
        counts[:2] + [0] * 4,
        strict=True,
    )
    lenient = zip(SILVER_SCHEMAS, ["kept"] * 2 + ["loaded"] * 4, counts, strict=True)
    report = queries.load_silver_restart(spark, awkward_extracts)
    assert report.drop("error").collect() == [
        *[(1, *row) for row in strict],
        *[(2, *row) for row in lenient],
    ]
    assert column(report.dropna(), "status") == ["failed"]


@pytest.mark.parametrize(
    "wanted",
    [
        ["category"],
        ["customer_key", "gender"],
        ["product_key", "subcategory", "last_name"],
        ["customer_id", "country"],
    ],
)
def test_pruning_dimension_columns_does_not_change_facts(
    spark, awkward_extracts, wanted
):
    facts = flat_sales(spark, awkward_extracts, wanted).toArrow()
    assert set(wanted) < set(facts.column_names)
    assert_same_table(
        facts,
        expected(awkward_extracts, "sales_with_dimensions").select(facts.column_names),
    )


def test_views_reflect_new_loads_without_republishing(
    spark, small_extracts, awkward_extracts
):
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    for _ in range(2):
        publish_gold(warehouse)
    for data_dir in (small_extracts, awkward_extracts):
        load_silver(warehouse, RUN_TIME, read_extract_layer(spark, data_dir))
        for name, view in vars(read_published_star(warehouse)).items():
            assert_same_table(view.toArrow(), expected(data_dir, name))


def test_views_assign_surrogate_keys_when_rows_outnumber_ranges(spark, large_extracts):
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    load_silver(warehouse, RUN_TIME, read_extract_layer(spark, large_extracts))
    publish_gold(warehouse)
    # With exchange and subquery reuse disabled, each branch of the view samples independently,
    # and the samples must still agree.
    with session_settings(
        spark,
        {
            "spark.sql.exchange.reuse": "false",
            "spark.sql.execution.reuseSubquery": "false",
        },
    ):
        customers = spark.table(warehouse.sql_name("gold", "dim_customers")).toArrow()
    assert_same_table(customers, expected(large_extracts, "dim_customers"))


@pytest.mark.parametrize("extracts", ["small_extracts", "awkward_extracts"])
def test_star_from_files_matches_star_from_accepted_lines(
    spark, tmp_path, request, extracts
):
    data_dir = request.getfixturevalue(extracts)

    def get_accepted_rows(feed):
        types = [
            field.dataType.simpleString().removesuffix("_ntz")
            for field in BRONZE_SCHEMAS[feed]
        ]
        casts = ", ".join(
            f"fields[{position}]::{type_name}"
            for position, type_name in enumerate(types, 1)
        )
        return arrow_to_tuples(
            expected(
                data_dir,
                "accepted_fields",
                f"SELECT {casts} FROM result WHERE feed = '{feed}'",
            )
        )

    accepted_dir = write_extracts(
        tmp_path, {feed: get_accepted_rows(feed) for feed in BRONZE_SCHEMAS}
    )
    sales = queries.files_to_star(spark, data_dir).toArrow()
    assert sales.num_rows > 0
    assert_same_table(
        sales,
        expected(accepted_dir, "sales_with_dimensions").select(sales.column_names),
    )


def test_rejected_feed_aborts_build(spark, tmp_path):
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    report = build_warehouse(
        warehouse,
        write_marked_feeds(tmp_path / "files", "K1", bad_locations=11),
        RUN_TIME,
    )
    assert [load.layer for load in report.loads] == ["bronze"]
    assert (
        report.error
        and not report.checks
        and warehouse.read_silver(CUSTOMERS).isEmpty()
    )

    feed_lines = [
        ("bad.csv", line_no, LOCATIONS, "too few fields") for line_no in range(1, 13)
    ]
    feed_lines += [
        ("sales.csv", line_no, "crm_sales_details", "O1,P1,1,,,,,,")
        for line_no in (1, 2)
    ]
    assert queries.files_to_star(
        spark, write_extracts(tmp_path / "extracts", {FEED_LINES: feed_lines})
    ).isEmpty()


def test_snapshot_replacement_is_atomic(spark, warehouse, small_extracts):
    gold = star(spark, small_extracts)
    store_star(warehouse, gold)
    failing_df = gold.fact_sales.withColumn(
        "price", F.raise_error("broken").cast("int")
    )
    with pytest.raises(Exception, match="broken"):
        store_star(
            warehouse,
            StarSchema(gold.dim_customers.limit(1), gold.dim_products, failing_df),
        )

    snapshot = read_latest_star(warehouse)
    assert row_multiset(snapshot.dim_customers) == row_multiset(gold.dim_customers)
    sales_2023 = snapshot.fact_sales.filter("order_year = 2023")
    assert "PartitionFilters: [isnotnull(order_year" in final_plan(sales_2023)
    assert row_multiset(sales_2023.drop("order_year")) == row_multiset(
        gold.fact_sales.filter("year(order_date) = 2023")
    )


def test_gold_checks_detect_duplicate_keys_and_orphaned_facts(
    spark, warehouse, small_extracts
):
    gold = star(spark, small_extracts)
    matched_df = gold.fact_sales.dropna(subset=["customer_key", "product_key"])
    valid_results = run_checks(
        warehouse,
        build_gold_checks(
            StarSchema(gold.dim_customers, gold.dim_products, matched_df)
        ),
    )
    assert [result.passed for result in valid_results] == [True, True, True]

    customers = gold.dim_customers.replace(1, 2, "customer_key")
    products = gold.dim_products.union(gold.dim_products.filter("product_key = 5"))
    invalid_results = run_checks(
        warehouse, build_gold_checks(StarSchema(customers, products, matched_df))
    )
    assert [result.passed for result in invalid_results] == [False, False, False]
    assert read_check_findings(warehouse, "customer_key_unique").collect() == [(2, 2)]
    assert read_check_findings(warehouse, "product_key_unique").collect() == [(5, 2)]
    assert set(
        column(read_check_findings(warehouse, "fact_links"), "customer_key")
    ) == {1}


def test_check_execution_error_does_not_stop_other_checks(spark, warehouse):
    suite = [
        Check("broken", lambda: spark.range(1).select("no_such_column")),
        Check("values", lambda: spark.range(2), listing=True),
        Check("clean", lambda: spark.range(0)),
    ]
    results = run_checks(warehouse, suite)
    assert [(r.result_rows, r.passed, bool(r.error)) for r in results] == [
        (None, False, True),
        (2, None, False),
        (0, True, False),
    ]
    with pytest.raises(LookupError, match="no_such_column"):
        read_check_findings(warehouse, "broken")
    with pytest.raises(CheckExecutionError, match="broken: .*no_such_column"):
        raise_on_check_errors(results)
