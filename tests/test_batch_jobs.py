"""Tests for the stored output and rerun behaviour of scoring, publishing and incremental jobs."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.samples import (
    make_request,
    make_df,
    make_incident,
    edge_case_tables,
    write_csv_files,
)
from tocsin.jobs import incremental, publishing, scoring
from tocsin.model.features import SLOTS
from tocsin.plans import reports
from tocsin.plans.common_sql import (
    CLEAN_CTE,
    PARSED_LINES_CTES,
    SCORED_CTES,
    fill_missing_sql,
    scoring_ctes,
)
from tocsin.schema import INCIDENT_SCHEMA
from tocsin.sources.csv_files import read_csv, write_csv
from tocsin.sources.store import read_stored
from tocsin.sources.tables import read_table, table_location


def test_batch_predict_stores_input_and_all_probabilities(spark, odd_data, tmp_path):
    incidents = read_table(spark, odd_data, "incidents").selectExpr(
        "*", "1 AS `extra.column`"
    )
    scoring.batch_predict(spark, incidents, odd_data, str(tmp_path))
    stored_df = read_stored(spark, str(tmp_path))
    added_columns = ["prediction", "predicted_label", "confidence", "probabilities"]
    assert_same_rows(stored_df.drop(*added_columns), incidents)
    for (probabilities,) in stored_df.select("probabilities").collect():
        assert (len(probabilities), sum(probabilities)) == (4, pytest.approx(1))


def test_predict_records_scores_valid_and_flags_invalid_records(spark, odd_data):
    records = [
        make_request(nkill=0),
        make_request(nkill=-3),
        make_request(city="never seen"),
        make_request(city=None),
    ]
    predictions = scoring.predict_records(spark, records, odd_data)
    zero, negative, unseen, invalid = sorted(predictions.collect())
    assert zero[1:] == negative[1:]
    assert unseen.valid and unseen.confidence != zero.confidence
    assert (invalid.errors, invalid.predicted_label) == ("city:missing", None)
    assert unseen.features[:4] == [2024, 1, 1, 0] and sum(
        unseen.probabilities
    ) == pytest.approx(1)
    assert invalid.features is invalid.probabilities is None


def test_export_writes_correct_predictions_with_flattened_columns(
    spark, odd_data, tmp_path
):
    csv_dir = write_csv_files(tmp_path / "in", edge_case_tables()["incident_lines"])
    run_export = partial(
        scoring.export_correct_predictions,
        spark,
        csv_dir,
        odd_data,
        str(tmp_path / "out"),
    )
    export = run_export(input_format="deliveries", single_file=True)
    expected = run_sql(
        odd_data,
        f"""WITH {PARSED_LINES_CTES}, records AS ({fill_missing_sql("(FROM parsed_lines WHERE NOT malformed)")}),
        {scoring_ctes("records")} SELECT incident_id, attacktype1_txt, prediction, confidence
        FROM scored WHERE predicted_label = attacktype1_txt""",
    )
    assert 0 < expected.num_rows <= scoring.PREVIEW_ROWS
    preview = scoring.preview(export)
    assert_same_rows(preview.drop("features", "probabilities"), expected)
    for row in preview.collect():
        assert (len(row.features), max(row.probabilities)) == (16, row.confidence)
    (file,) = tmp_path.glob("out/*.csv")
    header = set(file.read_text().splitlines()[0].split(","))
    assert header >= {
        *INCIDENT_SCHEMA.names,
        *SLOTS,
        "prediction",
        "probability_0",
        "probability_3",
    }
    with pytest.raises(AnalysisException, match="already exists"):
        run_export(input_format="deliveries")
    assert list(tmp_path.glob("out/*.csv")) == [file]


def test_export_accepts_any_csv_column_layout(spark, odd_data, tmp_path):
    incidents = (
        read_table(spark, odd_data, "incidents").replace("", None).drop("incident_id")
    )
    reordered_df = incidents.select(sorted(incidents.columns))
    csv_dir, first_output, second_output = (
        str(tmp_path / name) for name in ("files", "first", "second")
    )
    write_csv(reordered_df, csv_dir)
    export = scoring.export_correct_predictions(
        spark, csv_dir, odd_data, first_output, input_format="csv-multiline"
    )
    assert_same_rows(
        export,
        scoring.export_correct_predictions(
            spark, reordered_df, odd_data, second_output
        ),
    )
    assert scoring.preview(export).count() == scoring.PREVIEW_ROWS


def test_batch_predict_reports_missing_feature_columns(spark, odd_data, tmp_path):
    df = make_df(spark, [make_incident(1)]).drop("city", "nkill")
    with pytest.raises(ValueError, match="lacks the feature columns city, nkill"):
        scoring.batch_predict(spark, df, odd_data, str(tmp_path))


def test_rerun_overwrites_training_reports(spark, small_data, odd_data, tmp_path):
    for data_dir in (small_data, odd_data):
        source = table_location(data_dir, "training_incidents")
        summary = publishing.publish_training_reports(spark, source, str(tmp_path))
    names = sorted(row.report for row in summary.collect())
    assert names == sorted(path.name for path in tmp_path.iterdir())
    for name in names:
        stored_df = read_stored(spark, str(tmp_path / name))
        assert_same_rows(stored_df, getattr(reports, name)(spark, odd_data))


def test_dataset_reports_match_for_csv_and_dataframe_input(spark, odd_data, tmp_path):
    incidents = read_table(spark, odd_data, "incidents").replace("", None)
    csv_dir = str(tmp_path / "files")
    output = str(tmp_path / "reports")
    write_csv(incidents, csv_dir)
    assert_same_rows(
        publishing.publish_dataset_reports(
            spark, csv_dir, odd_data, output, input_format="csv-multiline"
        ),
        publishing.publish_dataset_reports(spark, incidents, odd_data, output),
    )


def test_dataset_reports_parse_csv_once(spark, odd_data, tmp_path, monkeypatch):
    csv_dir = str(tmp_path / "files")
    n_parsed = spark.sparkContext.accumulator(0)
    write_csv(make_df(spark, [make_incident(1), make_incident(2)]), csv_dir)

    def count_rows(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    def read_csv_with_counter(*args, **kwargs):
        df = read_csv(*args, **kwargs)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr("tocsin.sources.tables.read_csv", read_csv_with_counter)
    publishing.publish_dataset_reports(
        spark, csv_dir, odd_data, str(tmp_path), input_format="csv"
    )
    assert n_parsed.value == 2


def test_upsert_deduplicates_overlapping_and_repeated_loads(spark, odd_data, tmp_path):
    incidents = read_table(spark, odd_data, "incidents")
    for predicate in ("incident_id >= 100", "incident_id < 150", "incident_id >= 100"):
        incremental.upsert_predictions(
            spark, incidents.filter(predicate), odd_data, str(tmp_path)
        )
    columns = "incident_id, received_at, predicted_label, confidence"
    expected = run_sql(
        odd_data, f"WITH {SCORED_CTES} SELECT DISTINCT {columns} FROM scored"
    )
    assert_same_rows(read_stored(spark, str(tmp_path)), expected)


def test_upsert_with_new_model_updates_only_matching_rows(
    spark, odd_data, small_data, tmp_path
):
    df = make_df(spark, [make_incident(1), make_incident(2)])
    incremental.upsert_predictions(spark, df, odd_data, str(tmp_path))
    before = sorted_rows(read_stored(spark, str(tmp_path)))
    incremental.upsert_predictions(
        spark, df.filter("incident_id = 2"), small_data, str(tmp_path)
    )
    after = sorted_rows(read_stored(spark, str(tmp_path)))
    assert [old == new for old, new in zip(before, after, strict=True)] == [True, False]


def test_rescore_is_atomic_and_idempotent(spark, odd_data, small_data, tmp_path, crash):
    incidents = read_table(spark, odd_data, "incidents")
    table_path = str(tmp_path)
    incremental.upsert_predictions(spark, incidents, odd_data, table_path)
    before = read_stored(spark, table_path).toArrow()
    rescore = partial(
        incremental.rescore_predictions, spark, incidents, small_data, table_path
    )
    with crash("before"):
        rescore()
    with pytest.raises(ValueError, match="lacks stored incidents"):
        incremental.rescore_predictions(
            spark, incidents.filter("incident_id > 0"), small_data, table_path
        )
    assert_same_rows(read_stored(spark, table_path), before)

    first_result = rescore().toArrow()
    previous_labels = first_result.select(
        ["incident_id", "previous_label"]
    ).rename_columns(["incident_id", "predicted_label"])
    assert_same_rows(previous_labels, before.select(["incident_id", "predicted_label"]))
    assert_same_rows(rescore(), first_result)
    assert len(list(tmp_path.glob("_commits/0*"))) == 2


def test_merge_totals_distinguishes_loads_containing_duplicate_ids(spark, tmp_path):
    for incident_id in (1, 2):
        incremental.merge_report_totals(
            spark, make_df(spark, [make_incident(incident_id)] * 2), str(tmp_path)
        )
    assert read_stored(spark, str(tmp_path)).first().n == 4


def test_merge_totals_is_idempotent_across_reruns_and_crashes(
    spark, odd_data, tmp_path, crash
):
    incidents = read_table(spark, odd_data, "training_incidents")
    first_load = incidents.filter("incident_id < 1100")
    second_load = incidents.filter("incident_id >= 1100")
    incremental.merge_report_totals(spark, first_load, str(tmp_path))
    with crash("before"):
        incremental.merge_report_totals(spark, second_load, str(tmp_path))
    for load in (
        second_load,
        first_load.repartition(3),
        incidents.filter("false"),
        second_load,
    ):
        incremental.merge_report_totals(spark, load, str(tmp_path))
    expected = run_sql(
        odd_data,
        f"""WITH {CLEAN_CTE} SELECT iyear, region_txt, country_txt, attacktype1_txt, count(*) AS n,
        sum(nkill) AS nkill, sum(nwound) AS nwound FROM clean GROUP BY ALL""",
    )
    assert_same_rows(read_stored(spark, str(tmp_path)), expected)
