"""End-to-end CLI tests, from ingesting landed pages to publishing reports."""

import pytest

from missionlake.catalog import JOBS
from missionlake.cli import main
from missionlake.sources.landing import land_pages
from tests.builders import (
    make_df,
    make_launch,
    make_page,
    make_raw_launch_rows,
    write_tables,
)


def test_import_load_follow_and_query(spark, tmp_path, monkeypatch, capsys):
    store_dir = f"{tmp_path}/store"
    pages_dir = f"{tmp_path}/pages"
    write_tables(
        tmp_path,
        raw_launches=make_raw_launch_rows(make_launch("imported", "2020-01-01")),
    )
    main(["import", f"{tmp_path}/raw_launches.parquet", "--store", store_dir])

    monkeypatch.setenv("MISSIONLAKE_PAGES", pages_dir)
    land_pages(
        make_df(
            spark, "api_pages", [make_page(1, 1, [make_launch("loaded", "2021-01-01")])]
        ),
        pages_dir,
    )
    main(["load", "--store", store_dir])
    assert "incremental" in capsys.readouterr().out
    land_pages(
        make_df(
            spark,
            "api_pages",
            [make_page(2, 1, [make_launch("followed", "2022-01-01")])],
        ),
        pages_dir,
    )
    main(["follow", "--store", store_dir])
    main(["refresh", "--store", store_dir])

    main(
        [
            "report",
            "yearly_performance",
            "--store",
            store_dir,
            "--save",
            f"{tmp_path}/years",
            "--format",
            "csv",
        ]
    )
    main(["publish", f"{tmp_path}/reports", "--store", store_dir])
    yearly_rows = spark.read.csv(f"{tmp_path}/years", header=True).collect()
    assert sorted(row.launch_year for row in yearly_rows) == ["2020", "2021", "2022"]
    assert spark.read.parquet(f"{tmp_path}/reports/top_payload_mass").count() == 3

    query_path = tmp_path / "query.sql"
    query_path.write_text(
        "SELECT name || ' of ' || (SELECT total_launches FROM launch_aggregates) FROM raw_launches WHERE id = :id;"
    )
    main(["sql", str(query_path), "--store", store_dir, "--set", "id", "followed"])
    assert "Flight followed of 3" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    main(["run", "refresh_launch_aggregates", awkward_dir, "--out", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).first().total_launches == 160


@pytest.mark.parametrize(
    ("arguments", "complaints"),
    [
        (["load"], ["MISSIONLAKE_PAGES", "MISSIONLAKE_STORE"]),
        (["report", "top_payload_mass", "--store", "nowhere"], ["no store at nowhere"]),
        (["run", "audit_date_fields", "data", "--out", "out"], ["keeps no tables"]),
    ],
)
def test_invalid_usage_exits_with_error_message(
    spark, monkeypatch, capsys, arguments, complaints
):
    for env_var in ("MISSIONLAKE_PAGES", "MISSIONLAKE_STORE"):
        monkeypatch.delenv(env_var, raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    stderr = capsys.readouterr().err
    assert all(expected_error in stderr for expected_error in complaints)
