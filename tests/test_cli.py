"""End-to-end CLI tests, from source files to a merged and validated warehouse. All test data is synthetic."""

import pytest

from starlayer import cli
from starlayer.plans.snapshots import read_latest_star
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import CATEGORIES, CUSTOMERS, PRODUCTS, SALES
from tests.made_up import write_feed_file


def test_build_merge_and_check(spark, tmp_path):
    source = tmp_path / "source"
    delta = tmp_path / "delta"
    write_feed_file(source, CUSTOMERS, "a.csv", ["1,K1,Ann,Lee,S,F,2024-01-01"])
    write_feed_file(source, PRODUCTS, "a.csv", ["1,AA-BB-P1,Tent,5,M ,2024-01-01,"])
    write_feed_file(source, CATEGORIES, "a.csv", ["AA_BB,Shelter,Tents,No"])
    write_feed_file(
        source,
        SALES,
        "a.csv",
        [f"O{n},P1,{n},20240105,20240106,20240107,,2,10" for n in (1, 2)],
    )
    write_feed_file(delta, CUSTOMERS, "b.csv", ["2,K2,Bo,Ek,M,M,2024-02-01"])

    def run(command, *arguments):
        return cli.main(
            [
                command,
                str(tmp_path / "warehouse"),
                *map(str, arguments),
                "--catalog-prefix",
                "cli_",
            ]
        )

    assert run("build", source, "--buckets", 2) == cli.OK
    assert run("check") == cli.CHECKS_FAILED
    assert run("merge", CUSTOMERS, delta) == cli.OK
    assert run("check") == cli.OK
    sales_query = "SELECT first_name, sales_amount FROM cli_gold.fact_sales JOIN cli_gold.dim_customers USING (customer_key)"
    assert sorted(spark.sql(sales_query).collect()) == [("Ann", 20), ("Bo", 20)]


def test_update_restate_gate_and_purge(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    source = tmp_path / "source"
    delta = tmp_path / "delta"
    write_feed_file(source, CUSTOMERS, "a.csv", ["1,K1,Ann,Lee,S,F,2020-01-01"])
    write_feed_file(
        source, SALES, "a.csv", ["O1,P1,2,20240105,20240106,20240107,,2,10"]
    )
    write_feed_file(delta, CUSTOMERS, "b.csv", ["2,K2,Bo,Ek,M,M,2024-02-01"])
    steps = [
        ["load-bronze", source],
        ["load-silver", "--buckets", 2],
        ["store-star"],
        ["restate"],
        ["update", delta],
    ]
    for command, *arguments in [*steps, ["restate"], ["gate"]]:
        assert (
            cli.main(
                [
                    command,
                    warehouse,
                    *map(str, arguments),
                    "--catalog-prefix",
                    "upkeep_",
                ]
            )
            == cli.OK
        )
    assert (
        read_latest_star(Warehouse(spark, warehouse))
        .flat_sales(["first_name"])
        .first()
        .first_name
        == "Bo"
    )
    assert "no_product" in capsys.readouterr().out

    assert (
        cli.main(["purge", warehouse, "2022-01-01", "--catalog-prefix", "upkeep_"])
        == cli.PURGE_INCOMPLETE
    )
    assert f"{warehouse}/gold/snapshots" in capsys.readouterr().out
    assert spark.table(f"upkeep_silver.{CUSTOMERS}").select("cst_id").collect() == [
        (2,)
    ]


def test_individual_commands_load_landing_files_into_star_snapshot(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    landing = tmp_path / "landing"
    write_feed_file(landing, CUSTOMERS, "a.csv", ["7,K7,Ann,Lee,S,F,2024-01-01"])
    write_feed_file(
        landing, SALES, "a.csv", ["O1,P1,7,20240105,20240230,20240107,,2,10"]
    )
    assert cli.main(["ingest", warehouse, str(landing)]) == cli.OK
    assert cli.main(["load-silver", warehouse, "--strict"]) == cli.LOAD_FAILED
    for command in (["load-silver", "--restart"], ["publish-gold"], ["store-star"]):
        assert cli.main([*command, warehouse]) == cli.OK
    fact_df = read_latest_star(Warehouse(spark, warehouse)).fact_sales
    assert fact_df.select(
        "customer_key", "shipping_date", "sales_amount", "order_year"
    ).collect() == [(1, None, 20, 2024)]


def test_rejected_feed_returns_load_failed_exit_code(spark, tmp_path, capsys):
    write_feed_file(tmp_path, CUSTOMERS, "a.csv", ["broken on purpose"])
    arguments = [
        "load-bronze",
        str(tmp_path / "warehouse"),
        str(tmp_path),
        "--max-errors",
        "0",
    ]
    assert cli.main(arguments) == cli.LOAD_FAILED
    assert "a.csv has 1 rejected lines" in capsys.readouterr().out


def test_feed_option_accepts_custom_path_and_raises_if_missing(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "id,cat,subcat,maintenance\nAA_BB,Shelter,Tents,No\n"
    )
    arguments = ["load-bronze", str(tmp_path / "warehouse"), str(tmp_path), "--feed"]
    assert cli.main([*arguments, f"{CATEGORIES}=export.csv"]) == cli.OK
    with pytest.raises(FileNotFoundError):
        cli.main([*arguments, f"{CATEGORIES}=mistyped.csv"])
    bronze_df = Warehouse(spark, str(tmp_path / "warehouse")).read_bronze(CATEGORIES)
    assert bronze_df.collect() == [("AA_BB", "Shelter", "Tents", "No")]


def test_status_shows_last_load_and_unused_folders(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    source = tmp_path / "source"
    write_feed_file(source, CUSTOMERS, "a.csv", ["1,K1,Ann,Lee,S,F,2024-01-01"])
    write_feed_file(source, PRODUCTS, "b.csv", ["broken on purpose"])
    for _ in range(2):
        cli.main(["load-bronze", warehouse, str(source), "--max-errors", "0"])
    capsys.readouterr()

    assert cli.main(["status", warehouse]) == cli.OK
    output = capsys.readouterr().out
    assert "b.csv has 1 rejected lines" in output
    assert (
        output.count("unused: ")
        == output.count(f"unused: {warehouse}/bronze/{CUSTOMERS}/")
        == 1
    )


def test_named_query_result_is_written_as_parquet(spark, tmp_path, small_extracts):
    assert (
        cli.main(
            [
                "query",
                "profile_gender",
                small_extracts,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == cli.OK
    )
    assert {
        row.gen for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {"Female", "Male", "n/a"}
