"""Streaming jobs match the batch results across micro-batches, restarts and crashes."""

import datetime
import os
import random

import pytest

from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.samples import (
    make_df,
    make_incident,
    edge_case_tables,
    write_csv_files,
    write_parquet,
)
from tocsin.model.anomaly import fit_anomaly_profile, score_anomalies
from tocsin.model.storage import load_model
from tocsin.plans import reports_sql, streams, streams_sql
from tocsin.plans.common_sql import PARSED_LINES_CTES, VALIDATED_CTE
from tocsin.reports import dataset
from tocsin.schema import TABLES
from tocsin.sources.filesystem import Location
from tocsin.sources.scratch import shared_folder
from tocsin.sources.store import read_stored, replace_table
from tocsin.sources.tables import read_table, table_location
from tocsin.streaming import (
    alerts,
    ingest,
    learning,
    monitors,
    predictions,
    service,
    totals,
)
from tocsin.streaming.runtime import Pace, await_all


class StreamHarness:
    """Writes files to a source directory and restarts a streaming job to process them."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.n_files = 0

    def deliver(self, rows, table="incidents"):
        self.n_files += 1
        return write_parquet(
            self.inbox / f"{self.n_files}.parquet", rows, TABLES[table]
        )

    def run(self, job, *inputs, pace=Pace(max_files=1), **options):
        queries = job(
            self.spark, str(self.inbox), *inputs, str(self.output), pace=pace, **options
        )
        await_all(*(queries if isinstance(queries, list) else [queries]))

    def result(self, name=""):
        return read_stored(self.spark, str(self.output / name))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def run_through_a_crash(feed, crash):
    """Run a job on an edge-case table split into three files, injecting a crash on the second."""

    def run(crash_point, table, job, *inputs):
        rows = edge_case_tables()[table]
        feed.deliver(rows[0::3], table)
        feed.run(job, *inputs)
        feed.deliver(rows[1::3], table)
        with crash(crash_point):
            feed.run(job, *inputs)
        feed.deliver(rows[2::3], table)
        feed.run(job, *inputs)

    return run


@pytest.fixture
def assert_matches(odd_data):
    def check(actual_df, expected_sql):
        expected = run_sql(odd_data, expected_sql)
        assert expected.num_rows
        assert_same_rows(actual_df, expected)

    return check


def test_each_request_is_scored_or_rejected_exactly_once(
    feed, odd_data, run_through_a_crash, assert_matches
):
    run_through_a_crash("after", "form_requests", predictions.stream_predict, odd_data)
    assert_matches(feed.result("answers"), streams_sql.STREAM_PREDICT)
    assert_matches(
        feed.result("rejects").drop("n_errors"),
        f"WITH {VALIDATED_CTE} SELECT * EXCLUDE (valid) FROM validated WHERE NOT valid",
    )


def test_live_reports_match_batch_reports(feed, run_through_a_crash, assert_matches):
    run_through_a_crash("after", "incidents", totals.stream_reports)
    for name in totals.LIVE_REPORTS:
        assert_matches(feed.result(name), getattr(reports_sql, name.upper()))


def test_live_correlation_handles_extreme_values(feed):
    for batch in ([("1e200", "0"), ("0", "5")], [("1", "6")]):
        feed.deliver(
            [
                make_incident(0, nkill=killed, nwound=wounded)
                for killed, wounded in batch
            ]
        )
        feed.run(totals.stream_reports)
    row = (
        feed.result("casualty_correlation")
        .where("col_a = 'nkill' AND col_b = 'nwound'")
        .first()
    )
    assert row.corr == pytest.approx(-0.988, abs=1e-3)


def test_backlog_is_processed_in_batches_without_leaking_scratch_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    feed = StreamHarness(session, tmp_path)
    scratch_dir = Location(spark, shared_folder(spark))
    for incident_id in range(20):
        file = feed.deliver([make_incident(incident_id)])
    entries_before = scratch_dir.names()
    feed.run(alerts.stream_country_surges, pace=Pace(max_bytes=os.path.getsize(file)))
    assert len(list(feed.output.glob("_checkpoint/commits/[0-9]*"))) == 20
    assert scratch_dir.names() == entries_before


def test_live_service_recovers_from_crash_without_loss_or_duplicates(
    feed, odd_data, crash
):
    lines = edge_case_tables()["incident_lines"]
    inputs = (odd_data, table_location(odd_data, "watch_rules"))
    write_csv_files(feed.inbox, [line for line in lines if line["file_id"] == 1])
    feed.run(service.stream_live_service, *inputs)
    write_csv_files(feed.inbox, [line for line in lines if line["file_id"] > 1])
    feed.run(ingest.stream_csv_ingest, pace=Pace())
    with crash("after"):
        feed.run(service.stream_live_service, *inputs, pace=Pace())
    feed.run(service.stream_live_service, *inputs, pace=Pace())

    accepted_df = feed.result("incidents")
    predictions_df = service.read_predictions_with_alert_counts(
        feed.spark, str(feed.output)
    )
    key_cols = ["file", "incident_id", "received_at"]
    assert accepted_df.where("received_at IS NULL").isEmpty()
    assert_same_rows(predictions_df.select(key_cols), accepted_df.select(key_cols))
    alerts_df = feed.result("alerts")
    assert (
        0
        < alerts_df.count()
        == alerts_df.distinct().count()
        == predictions_df.toPandas().n_alerts.sum()
    )
    assert_same_rows(
        feed.result("reports/top_attack_types"), dataset.top_attack_types(accepted_df)
    )


@pytest.mark.parametrize("moment", ["before", "after"])
def test_daily_totals_count_each_incident_once(
    feed, run_through_a_crash, assert_matches, moment
):
    run_through_a_crash(moment, "incidents", totals.stream_daily_casualties)
    assert_matches(feed.result(), streams_sql.STREAM_DAILY_CASUALTIES)


def test_accuracy_windows_include_late_data(
    feed, odd_data, run_through_a_crash, assert_matches
):
    run_through_a_crash(
        "after", "incidents", monitors.stream_accuracy_monitor, odd_data
    )
    assert_matches(feed.result(), streams_sql.STREAM_ACCURACY_MONITOR)


def test_request_counts_are_exact_after_crash(
    feed, odd_data, run_through_a_crash, assert_matches
):
    run_through_a_crash(
        "before", "form_requests", monitors.stream_request_health, odd_data
    )
    assert_matches(feed.result(), streams_sql.STREAM_REQUEST_HEALTH)


def test_surges_are_independent_of_batch_boundaries(
    feed, run_through_a_crash, assert_matches
):
    run_through_a_crash("after", "incidents", alerts.stream_country_surges)
    assert_matches(feed.result(), streams_sql.STREAM_COUNTRY_SURGES)


def test_late_data_retracts_surge_alert(feed):
    def detect_surges():
        feed.run(alerts.stream_country_surges, min_count=2, factor=1.5, weeks=1)
        return sorted_rows(feed.result())

    feed.deliver(
        [make_incident(1, iday=1), make_incident(2, iday=8), make_incident(3, iday=14)]
    )
    assert detect_surges() == [("a", datetime.date(2024, 1, 8), 2, 1.0)]
    backdated_file = feed.deliver([make_incident(4, iday=7), make_incident(2, iday=8)])
    os.utime(backdated_file, (86_400, 86_400))
    assert detect_surges() == []


def test_redelivered_rows_do_not_duplicate_rule_alerts(feed, odd_data, assert_matches):
    rows = edge_case_tables()["incidents"]
    for batch in (rows[:300], rows[200:]):
        feed.deliver(batch)
        feed.run(alerts.stream_rule_alerts, table_location(odd_data, "watch_rules"))
    assert_matches(feed.result(), streams_sql.STREAM_RULE_ALERTS)


def test_outlier_thresholds_ignore_history_changes(
    feed, odd_data, empty_data, assert_matches
):
    rows = edge_case_tables()["incidents"]
    for batch, history_dir in ((rows[:300], odd_data), (rows[200:], empty_data)):
        feed.deliver(batch)
        feed.run(
            alerts.stream_casualty_alerts,
            table_location(history_dir, "training_incidents"),
        )
    assert_matches(feed.result(), streams_sql.STREAM_CASUALTY_ALERTS)


def test_ingest_loads_each_file_once_and_matches_load_log(feed, crash, assert_matches):
    lines = edge_case_tables()["incident_lines"]
    feed.inbox.mkdir()
    feed.run(ingest.stream_csv_ingest)
    assert feed.result("load_log").isEmpty()
    write_csv_files(feed.inbox, [line for line in lines if line["file_id"] == 1])
    with crash("after"):
        feed.run(ingest.stream_csv_ingest)
    write_csv_files(feed.inbox, [line for line in lines if line["file_id"] > 1])
    feed.run(ingest.stream_csv_ingest)

    accepted_df = feed.result("incidents")
    rejected_df = feed.result("quarantine")
    assert_matches(
        accepted_df.drop("file", "received_at"),
        f"""WITH {PARSED_LINES_CTES}
        SELECT * EXCLUDE (file_id, fields, malformed) FROM parsed_lines WHERE NOT malformed""",
    )
    assert {row.line_text for row in rejected_df.collect()} < {
        line["line_text"] for line in lines
    }
    load_log = feed.result("load_log").collect()
    assert sorted(entry.file[-5:] for entry in load_log) == [
        "1.csv",
        "2.csv",
        "4.csv",
        "5.csv",
    ]
    for file, n_accepted, n_rejected, min_id, max_id in load_log:
        file_df = accepted_df.where(accepted_df.file == file)
        stats = file_df.selectExpr(
            "count(*)", "min(incident_id)", "max(incident_id)"
        ).first()
        assert stats == (n_accepted, min_id, max_id)
        assert rejected_df.where(rejected_df.file == file).count() == n_rejected


def make_baseline_incidents(ids):
    rng = random.Random(ids.start)
    attack_weapon_pairs = [("raid", "gun"), ("blast", "bomb")]
    country_region_pairs = [("north land", "north"), ("south land", "south")]
    return [
        make_incident(
            incident_id,
            **dict(
                zip(
                    ("attacktype1_txt", "weaptype1_txt"),
                    rng.choice(attack_weapon_pairs),
                )
            ),
            **dict(
                zip(("country_txt", "region_txt"), rng.choice(country_region_pairs))
            ),
            city=f"town {incident_id}",
            nkill=str(int(rng.expovariate(0.5))),
        )
        for incident_id in ids
    ]


def test_injected_anomalies_are_flagged_once_with_reason(spark, feed):
    (baseline,) = make_baseline_incidents(range(1))
    other_weapon = "gun" if baseline["weaptype1_txt"] == "bomb" else "bomb"
    anomalies = {
        "killed_for_weapon": baseline | {"incident_id": -1, "nkill": "900"},
        "weapon_for_attack_type": baseline
        | {"incident_id": -2, "weaptype1_txt": other_weapon},
        "region_for_country": baseline | {"incident_id": -3, "region_txt": "east"},
        "attack_type": baseline | {"incident_id": -4, "attacktype1_txt": "novel"},
    }
    mostly_null_row = {"incident_id": -5, "received_at": baseline["received_at"]}
    history_df = make_df(spark, make_baseline_incidents(range(3000)))
    for ids, train_df in (
        (range(3000, 3500), history_df),
        (range(3500, 4000), history_df.limit(0)),
    ):
        feed.deliver(
            [*make_baseline_incidents(ids), *anomalies.values(), mostly_null_row]
        )
        feed.run(alerts.stream_anomaly_alerts, train_df)
    flagged = sorted_rows(feed.result().select("incident_id", "reason"))
    assert flagged[:4] == sorted(
        (row["incident_id"], reason) for reason, row in anomalies.items()
    )
    assert len(flagged) <= 4 + 0.01 * 1000


def test_alert_rate_matches_target_on_unseen_incidents(spark, medium_data):
    history_df = read_table(spark, medium_data, "training_incidents")
    profile = fit_anomaly_profile(history_df.where("iday <= 20"), alert_rate=0.05)
    scores = (
        score_anomalies(history_df.where("iday > 20"), profile).toPandas().anomaly_score
    )
    assert (scores > profile.threshold).mean() == pytest.approx(0.05, abs=0.02)


def test_unseen_attack_type_is_flagged_as_anomaly(spark, medium_data):
    flagged_ids = (
        streams.learned_anomaly_detection(spark, medium_data).toPandas().incident_id
    )
    incidents = read_table(spark, medium_data, "incidents").toPandas()
    known_types = (
        read_table(spark, medium_data, "training_incidents").toPandas().attacktype1_txt
    )
    unseen_type_ids = set(
        incidents.incident_id[~incidents.attacktype1_txt.isin(known_types)]
    )
    assert unseen_type_ids and unseen_type_ids <= set(flagged_ids)
    assert flagged_ids.is_unique and len(flagged_ids) < 0.02 * len(incidents)


def test_stream_scores_each_batch_before_retraining_on_it(spark, feed, odd_data, crash):
    def make_batch(first_id, labels):
        ids = range(first_id, first_id + 100)
        return [
            make_incident(n, nkill=str(n % 2), attacktype1_txt=labels[n % 2])
            for n in ids
        ]

    feed.deliver(make_batch(0, ["quiet", "deadly"]))
    with crash("after"):
        feed.run(learning.stream_retrain, odd_data, window=1)
    for first_id, labels in (
        (100, [None, None]),
        (200, ["deadly", "quiet"]),
        (300, [None, None]),
    ):
        feed.deliver(make_batch(first_id, labels))
        feed.run(learning.stream_retrain, odd_data, window=1)

    scored = sorted_rows(
        feed.result("predictions").select("incident_id", "predicted_label")
    )
    ids, predicted = map(list, zip(*scored))
    assert ids == list(range(400))
    assert set(predicted[:100]) <= set(load_model(spark, odd_data).classes)
    assert predicted[100:] == ["quiet", "deadly"] * 100 + ["deadly", "quiet"] * 50
    assert sorted(load_model(spark, str(feed.output / "model")).classes) == [
        "deadly",
        "quiet",
    ]


def test_rejects_versioned_table_as_source(spark, feed):
    replace_table(make_df(spark, [make_incident(1)]), str(feed.inbox))
    with pytest.raises(ValueError, match="versioned table"):
        feed.run(totals.stream_daily_casualties)


def test_running_stream_uses_rocksdb_and_restores_session_conf(spark, feed):
    feed.deliver([make_incident(1)])
    source, output = str(feed.inbox), str(feed.output)
    query = totals.stream_daily_casualties(
        spark, source, output, pace=Pace("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert query.isActive and feed.result().first().n == 1
        assert (
            "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
