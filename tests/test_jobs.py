"""End-to-end job tests on synthetic input files, mostly run through the CLI."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from shelfcast.cli import main
from shelfcast.jobs.forecast import forecast_from_csv, forecast_next_day
from shelfcast.operators.forest import (
    ForestSettings,
    get_model_feature_names,
    add_forest_predictions,
)
from shelfcast.operators.sales import build_model_features
from shelfcast.plans import updates_sql
from shelfcast.retail import DATE, FEATURES, ITEM_KEY
from shelfcast.sources.charts import read_series_json
from shelfcast.sources.models import ModelUnavailableError, load_model
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import load_table, load_published_table
from shelfcast.sources.versions import NothingPublishedError, get_published_path
from shelfcast.streaming.inventory import CsvDailyTotals
from tests.odd_tables import INVENTORY_HEADER
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    day,
    fail_before_commit,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=3, depth=3)
SMALL_FOREST_ARGS = ["--trees", "3", "--depth", "3"]


def write_feed(folder, day_offsets):
    lines = [
        f"{day(i)},1,1,{50 + 10 * (i % 7) + i % 3},9.5,5,9.9,{50 + 10 * (i % 7)},Fog,0"
        for i in day_offsets
    ]
    Path(folder, "feed").mkdir()
    Path(folder, "feed", "days.csv").write_text(
        "\n".join([INVENTORY_HEADER, *lines, "not a record"])
    )
    return f"{folder}/feed"


def test_profile_job_writes_every_section(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'kept,tier,who,age\n0,1,"Doe, Sam",30\n2,1,Kim,NA\n'
    )
    (tmp_path / "in" / "b.csv").write_text("kept,tier,who,age\n0,2,Ash,50\n")
    report_dir = f"{tmp_path}/report"
    scatter_args = ["--scatter", "who", "1", "--scatter", "age", "3"]
    main(
        [
            "profile",
            f"{tmp_path}/in",
            report_dir,
            "--charts",
            "kept",
            "tier",
            *scatter_args,
        ]
    )

    def load_section(name):
        return load_published_table(spark, report_dir, name)

    assert collect_column(load_section("columns"), "data_type", "column_no") == [
        "int64",
        "int64",
        "string",
        "float64",
    ]
    assert collect_column(load_section("columns"), "q50", "column_no") == [
        0,
        1,
        None,
        40,
    ]
    assert collect_column(load_section("files"), "n_accepted", "file") == [2, 1]
    assert_rows_equal(
        load_section("value_counts"), [("kept", "0", 2, 1), ("kept", "2", 1, 2)]
    )
    assert_rows_equal(load_section("two_way_counts"), [(1, 0, 1), (1, 2, 1), (2, 0, 1)])
    assert collect_column(load_section("histogram"), "n", "bin_centre") == [2, 0, 1]
    age_points = [
        ("age", 1, 0, None, 30.0),
        ("age", 2, 2, None, None),
        ("age", 3, 0, None, 50.0),
    ]
    assert_rows_equal(
        load_section("scatter_points"), [("who", 1, 0, "Doe, Sam", None), *age_points]
    )
    assert_rows_equal(
        load_section("correlations").where("column_a = 'tier' AND column_b = 'kept'"),
        [("tier", "kept", 3, -0.5)],
    )


def test_ingest_rerun_does_not_duplicate_rows(spark, folder, capsys):
    feed_dir = write_feed(folder, range(4))
    for _ in range(2):
        main(["ingest", feed_dir, f"{folder}/out"])
    assert capsys.readouterr().out.count("4 lines accepted, 1 rejected") == 2
    assert load_published_table(spark, f"{folder}/out", "outcome=accepted").count() == 4
    rejected = load_published_table(spark, f"{folder}/out", "outcome=rejected").first()
    assert (Path(rejected.source_file).name, rejected.line_text) == (
        "days.csv",
        "not a record",
    )

    for command in ("current", "superseded"):
        main([command, f"{folder}/out/"])
    assert sorted(capsys.readouterr().out.split()) == sorted(
        map(str, Path(folder).glob("out/versions/*"))
    )


def test_forecast_job_retry_publishes_one_complete_set_of_outputs(
    spark, odd_tables, folder
):
    output_dir = f"{folder}/out"
    command = [
        "forecast",
        write_feed(folder, range(100)),
        output_dir,
        *SMALL_FOREST_ARGS,
    ]
    with fail_before_commit(), pytest.raises(InterruptedError):
        main(command)
    with pytest.raises(NothingPublishedError):
        get_published_path(spark, output_dir)
    main(command)

    header, *lines = (
        next(Path(get_published_path(spark, output_dir)).glob("comparison/*.csv"))
        .read_text()
        .splitlines()
    )
    assert header == "Date,Actual Sales,Random Forest Forecast,SARIMAX Forecast"
    assert [line.split(",")[0] for line in lines] == [
        str(day(i)) for i in range(70, 100)
    ]
    assert_rows_equal(
        load_published_table(spark, output_dir, "metrics")
        .where("mape < 10")
        .select("model"),
        [("forest",), ("sarima",)],
    )
    assert (
        read_series_json(spark, f"{get_published_path(spark, output_dir)}/chart_series")
        .where("size(y) = 30")
        .count()
        == 3
    )
    main(
        [
            "score",
            f"{odd_tables}/score_requests.parquet",
            f"{folder}/answers",
            "--model",
            output_dir,
        ]
    )
    assert (
        not load_published_table(spark, f"{folder}/answers")
        .where("forecast_units BETWEEN 50 AND 112")
        .isEmpty()
    )


def test_forecast_job_uses_only_forest_when_series_has_gaps(spark, folder):
    outputs = forecast_from_csv(
        spark,
        write_feed(folder, [*range(70), 71]),
        f"{folder}/out",
        SMALL_FOREST_SETTINGS,
    )
    assert (
        outputs.comparison.where(
            "forest_forecast IS NOT NULL AND sarima_forecast IS NULL"
        ).count()
        == 30
    )
    assert collect_column(outputs.metrics, "model", "model") == ["forest"]
    assert collect_column(outputs.chart_series, "series_name", "series_name") == [
        "Actual Sales",
        "Random Forest Forecast",
    ]


def test_forecast_job_skips_deployment_with_insufficient_history(spark, folder):
    outputs = forecast_from_csv(
        spark, write_feed(folder, range(30)), f"{folder}/out", SMALL_FOREST_SETTINGS
    )
    assert [df.count() for df in outputs] == [0, 0, 0]
    assert (
        load_published_table(
            spark, f"{folder}/out", "inventory/outcome=rejected"
        ).count()
        == 1
    )
    with pytest.raises(ModelUnavailableError):
        load_model(spark, f"{folder}/out")


def write_exports(folder, n_days):
    """Write two CSV exports with different column orders and mixed date formats, plus three invalid records."""
    column_names = "Date,Units Sold,Price,Discount,Competitor Pricing,Demand Forecast,Weather Condition,Holiday/Promotion"
    header = ["Region", *column_names.split(",")]
    date_formats = ["%m/%d/%Y", "%Y%m%d", "%Y-%m-%d"]
    rows = [
        f"North,{day(i):{date_formats[i % 3]}},{50 + i % 7},9.5,2,9,50,{['Fog', 'Sun', 'sun'][i % 3]},0".split(
            ","
        )
        for i in range(n_days)
    ]
    edge_case_lines = [
        "North,20210101,7,n/a",
        "North,20210101,1,200,9.5,2,9,50,Fog,0",
        "North,2021-02-30,1,1,1,1,1,Fog,1",
    ]
    Path(folder, "exports").mkdir()
    Path(folder, "exports", "a.csv").write_text(
        "\n".join([*map(",".join, [header, *rows[::2]]), *edge_case_lines])
    )
    Path(folder, "exports", "b.csv").write_text(
        "\n".join(",".join(row[::-1]) for row in [header, *rows[1::2]])
    )
    Path(folder, "exports", "c.csv").write_text("Date,Units Sold\n2021-01-01,5")
    return f"{folder}/exports"


def test_export_forecast_maps_columns_by_header_and_quarantines_invalid_records(
    spark, folder, capsys
):
    main(
        [
            "forecast",
            write_exports(folder, 90),
            f"{folder}/out",
            "--format",
            "export",
            *SMALL_FOREST_ARGS,
        ]
    )
    assert "91 records accepted, 3 rejected" in capsys.readouterr().out
    quarantine = load_published_table(spark, f"{folder}/out", "quarantine")
    assert collect_column(quarantine.where("NOT is_header"), "reason", "reason") == [
        "headings",
        "too long",
        "unreadable Date",
    ]
    expected_totals = [
        (day(0), 2, 57),
        *[(day(i), 1, 50 + i % 7) for i in range(1, 90)],
    ]
    assert_rows_equal(
        load_published_table(spark, f"{folder}/out", "days"), expected_totals
    )
    assert collect_column(
        load_published_table(spark, f"{folder}/out", "metrics"), "n", "model"
    ) == [30, 30]
    main(["explain", "--model", f"{folder}/out"])
    assert "rolling_mean_7" in capsys.readouterr().out


def test_prepare_job_publishes_encoded_features(spark, folder, capsys):
    command = ["prepare", write_exports(folder, 33), f"{folder}/out"]
    main(command)
    features = load_published_table(spark, f"{folder}/out", "features")
    assert features.columns == [
        DATE,
        "units_sold",
        *FEATURES,
        "weather_condition_Sun",
        "weather_condition_sun_",
    ]
    assert_rows_equal(
        features.select("lag_30", *features.columns[-2:]),
        [(57, 0, 0), (51, 1, 0), (52, 0, 1)],
    )
    main([*command, "--date-patterns", "yyyyMMdd", "--missing", ""])
    assert "22 records accepted, 15 rejected" in capsys.readouterr().out


def test_load_job_publishes_table_quarantine_and_report(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("")
    main(["load", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert load_published_table(spark, f"{tmp_path}/out", "table").isEmpty()
    (tmp_path / "in" / "b.csv").write_text("source_file,ok\nx,True\ny\nz,1,2")
    main(["load", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert capsys.readouterr().out.splitlines() == [
        "0 records accepted, 0 rejected",
        "2 records accepted, 1 rejected",
    ]
    loaded = load_published_table(spark, f"{tmp_path}/out", "table")
    assert_rows_equal(loaded.drop("source_file"), [(1, "x", True), (2, "y", None)])
    assert (
        load_published_table(spark, f"{tmp_path}/out", "quarantine").first().text
        == "z,1,2"
    )


@pytest.mark.parametrize(
    ("study", "by"),
    [("item-holdout", None), ("rolling-origin", "fold"), ("inputs", "variant")],
)
def test_validate_job_metrics_match_published_predictions(
    spark, odd_tables, folder, study, by
):
    main(
        [
            "validate",
            f"{odd_tables}/store_inventory.parquet",
            folder,
            "--study",
            study,
            *SMALL_FOREST_ARGS,
        ]
    )
    predictions, metrics = (
        load_published_table(spark, folder, name) for name in ("predictions", "metrics")
    )
    pdf = predictions.toPandas()
    assert sum(row.n for row in metrics.collect()) == len(pdf) > 0
    for row in metrics.collect():
        group = pdf[pdf[by] == row[by]] if by else pdf
        errors = (group.units_sold - group.prediction).abs()
        expected = np.sqrt(np.mean(errors**2)), 100 * np.mean(
            errors / np.maximum(group.units_sold.abs(), 2.0**-52)
        )
        assert (row.rmse, row.mape) == pytest.approx(expected)
    if by is None:
        features = build_model_features(
            load_table(spark, odd_tables, "store_inventory"), ITEM_KEY
        )
        rescored = add_forest_predictions(
            load_model(spark, folder),
            features.join(predictions, [*ITEM_KEY, DATE], "left_semi"),
        )
        assert_rows_equal(rescored.select(predictions.columns), predictions)


def test_item_forecasts_are_published_by_store_product_and_date(
    spark, odd_tables, folder
):
    main(["forecast-items", f"{odd_tables}/store_inventory.parquet", folder])
    models = (
        load_published_table(spark, folder, "models").where("status = 'ok'").collect()
    )
    assert models and all(model.converged for model in models)
    expected = [
        (
            model.store_id,
            model.product_id,
            step,
            model.last_date + timedelta(step),
            value,
        )
        for model in models
        for step, value in enumerate(model.forecasts, 1)
    ]
    assert_rows_equal(load_published_table(spark, folder, "forecasts"), expected)


def test_store_backtest_reports_metrics_for_each_fitted_model(
    spark, odd_tables, folder
):
    main(
        [
            "backtest",
            f"{odd_tables}/store_inventory.parquet",
            folder,
            *SMALL_FOREST_ARGS,
        ]
    )
    metrics = (
        load_published_table(spark, folder, "metrics")
        .where("store_id IN (1, 5)")
        .select("store_id", "model", "n")
    )
    assert_rows_equal(
        metrics, [(1, "forest", 30), (1, "sarima", 30), (5, "forest", 30)]
    )


def test_nightly_job_preserves_previous_forecasts_without_duplicates(
    spark, odd_tables, folder
):
    inventory = load_table(spark, odd_tables, "store_inventory").where(
        "store_id IN (1, 2)"
    )
    inventory.where("store_id = 1 OR sale_date < '2021-03-09'").write.parquet(
        f"{folder}/yesterday"
    )
    main(["nightly", f"{folder}/yesterday", folder, *SMALL_FOREST_ARGS])
    forecasts = forecast_next_day(inventory, folder, SMALL_FOREST_SETTINGS)
    assert_rows_equal(
        forecasts.select("store_id", "sale_date"),
        [(1, day(68)), (2, day(67)), (2, day(68))],
    )
    assert get_model_feature_names(load_model(spark, f"{folder}/model")) == list(
        FEATURES
    )


def test_follow_command_streams_daily_totals(spark, folder):
    main(
        [
            "follow",
            write_feed(folder, range(4)),
            f"{folder}/out",
            "--table",
            "csv-totals",
        ]
    )
    assert collect_column(
        CsvDailyTotals(spark, f"{folder}/out").read(), "units_sold", "sale_date"
    ) == [50, 61, 72, 80]


def test_track_command_computes_kpis_for_logged_forecasts(spark, odd_tables, folder):
    load_table(spark, odd_tables, "store_inventory").write.parquet(f"{folder}/inbox")
    main(
        [
            "track",
            f"{folder}/inbox",
            f"{folder}/out",
            "--log",
            f"{odd_tables}/forecast_log.parquet",
        ]
    )
    scores = StoredTable(spark, f"{folder}/out/scores").read().drop("run_months")
    assert_matches_sql(scores, updates_sql.STREAM_FORECAST_KPIS, odd_tables)
