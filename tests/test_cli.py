"""End-to-end CLI tests that use the output of one command as the input of the next."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from tailwatch.cli import main
from tailwatch.sources.store import Store, Table
from tests.datasets import MAINTENANCE_MESSAGE, make_sensor_file


@pytest.fixture
def run(spark, golden, tmp_path):
    """Return a CLI runner that expands {data} to the golden dataset and {out} to a temp folder."""

    def run_command(command: str) -> int:
        return main(
            [arg.format(data=golden.folder, out=tmp_path) for arg in command.split()]
        )

    return run_command


def test_build_train_promote_and_score(spark, run, tmp_path, capsys):
    for command in (
        "build-table --data {data} --output {out}/table --horizon 3 --strict",
        "merge-history --labeled-days {out}/table --output {out}/history",
        "train --labeled-days {out}/history --output {out}/model --seed 1 --horizon 3",
        "promote --labeled-days {out}/history --recent {out}/table --models {out}/model"
        " --output {out}/serving",
        "score --data {data} --models {out}/serving --save-to {out}/answers",
    ):
        assert run(command) == 0
    assert Store(spark, str(tmp_path / "answers")).read(Table("answers")).count() == 6
    assert "in the next 3 days" in capsys.readouterr().out

    run("show --output {out}/answers")
    table_name, folder = capsys.readouterr().out.split()
    assert table_name == "answers" and spark.read.parquet(folder).count() == 6


def test_export_table_writes_plain_parquet_without_overwriting(
    spark, run, tmp_path, capsys
):
    run("build-table --data {data} --output {out}/table")
    assert [
        run("export-table --output {out}/table --to {out}/plain") for _ in range(2)
    ] == [0, 1]
    assert "exists already" in capsys.readouterr().err
    stored_df = Store(spark, str(tmp_path / "table")).read(Table("training_table"))
    assert sorted(spark.read.parquet(str(tmp_path / "plain")).collect()) == sorted(
        stored_df.collect()
    )


def test_scores_single_request_from_compacted_folder(run, capsys):
    run("compact --data {data} --output {out}")
    folder = capsys.readouterr().out.strip()
    run(
        f"score --data {{data}} --sensor-files csv:{folder} --aircraft XY-AAA --date 2024-3-1"
    )
    assert MAINTENANCE_MESSAGE in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("run-all", "answers", 6),
        ("score-fleet", "fleet_scores", 7),
        ("refresh-table --until 2024-04-01", "training_table", 7),
        ("validate", "validation_report", 8),
        ("ingest", "readings", 10),
        ("quarantine", "rejected_lines", 0),
        ("upsert-kpis", "current_kpis", 8),
        ("merge-means", "daily_means", 8),
        ("stream-ingest", "readings", 10),
        ("stream-means", "live_means", 8),
        ("stream-closed-days", "closed_days", 8),
        ("stream-table", "training_table", 7),
        ("stream-score", "answers", 6),
        ("stream-fleet", "fleet_status", 3),
        ("stream-outcomes", "request_outcomes", 5),
        ("stream-windows", "interruption_windows", 14),
    ],
)
def test_job_writes_output_table(spark, run, tmp_path, command, table, n_rows):
    assert run(command + " --data {data} --output {out} --rows 0") == 0
    assert Store(spark, str(tmp_path)).read(Table(table)).count() == n_rows


def test_scores_single_request_from_refreshed_table(run, capsys):
    run("refresh-table --data {data} --output {out} --rows 0")
    run(
        "score --days {out} --models {data}/tree_models.parquet --aircraft XY-AAA --date 2024-3-1"
    )
    assert MAINTENANCE_MESSAGE in capsys.readouterr().out


def test_strict_validation_fails_only_on_invalid_input(run, awkward, capsys):
    assert run("validate --strict --data {data} --output {out}") == 0
    assert run(f"validate --strict --data {awkward.folder} --output {{out}}") == 1
    assert "bad_file_name (10)" in capsys.readouterr().err


def test_processes_backlog_in_bounded_micro_batches(
    spark, run, golden, tmp_path, capsys
):
    golden.files.repartition(3).write.parquet(str(tmp_path / "landing"))
    run(
        "stream-closed-days --sensor-files {out}/landing --output {out}/days --batch-bytes 1"
    )
    store = Store(spark, str(tmp_path / "days"))
    assert store.version() == 3 and store.read(Table("closed_days")).count() == 8

    late_table = Table("late_readings")
    original_folders = store.snapshot().folders(late_table)
    n_late = store.read(late_table).count()
    run("consolidate --output {out}/days")
    run("unused --output {out}/days")
    assert set(original_folders) < set(capsys.readouterr().out.split())
    assert (
        len(store.snapshot().folders(late_table)) == 1
        and store.read(late_table).count() == n_late > 0
    )


def test_csv_sensor_files_support_streaming_and_strict_reads(
    spark, run, tmp_path, capsys
):
    for depth, value in enumerate([1, 3, "ERR"]):
        folder = tmp_path.joinpath("landing", *["deeper"] * depth)
        folder.mkdir()
        (folder / f"f{depth}-XY-AAA.csv").write_text(
            make_sensor_file(("2024-02-01", value))
        )
        run("stream-means --sensor-files csv:{out}/landing --output {out}/means")
    [mean_row] = (
        Store(spark, str(tmp_path / "means")).read(Table("live_means")).collect()
    )
    assert (mean_row.n_readings, mean_row.sensor_avg) == (2, 2.0)

    read_command = (
        "read-sensors --sensor-files csv:{out}/landing --output {out}/readings"
    )
    assert (run(read_command), run(read_command + " --strict")) == (0, 1)
    assert "f2-XY-AAA.csv, line 2: bad_value" in capsys.readouterr().err


def test_scores_request_with_imported_mllib_tree(spark, run, tmp_path, capsys):
    rows = [
        (Vectors.dense(sensor_avg, 0, 0, 0), float(sensor_avg > 50))
        for sensor_avg in (10, 20, 60, 90)
    ]
    model = DecisionTreeClassifier().fit(
        spark.createDataFrame(rows, ["features", "label"])
    )
    model.save(str(tmp_path / "mllib"))
    run("import-model --mllib-model {out}/mllib --output {out}/model")
    run("score --data {data} --models {out}/model --aircraft XY-AAA --date 2024-3-1")
    assert MAINTENANCE_MESSAGE in capsys.readouterr().out


def test_live_scoring_reads_retraining_output(run, capsys):
    run("stream-retraining --data {data} --output {out}/learner")
    run("stream-live-score --data {data} --learner {out}/learner --output {out}/live")
    run("show --output {out}/live --name answers")
    assert MAINTENANCE_MESSAGE in capsys.readouterr().out


def test_lists_and_runs_named_queries(run, capsys):
    assert run("query") == run("query --name subsystem_events --data {data}") == 0
    stdout = capsys.readouterr().out
    assert "inspection_schedule" in stdout and "XY-BBB" in stdout


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("train --output {out}", "no location is given for labeled_days"),
        (
            "train --labeled-days {data}/sensor_files.parquet --output {out}",
            "timeid is missing",
        ),
        ("train --labeled-days {out}/nowhere --output {out}", "nowhere does not exist"),
        ("build-table --data {data} --output {out} --horizon 0", "at least 1"),
        ("score --data {data} --aircraft XY-AAA", "go together"),
        (
            "stream-retraining --data {data} --output {out} --horizon 3",
            "not look 3 days ahead",
        ),
        ("query --name nonsense --data {data}", "no query named nonsense"),
    ],
)
def test_invalid_usage_exits_with_error_message(run, capsys, command, message):
    assert run(command) == 1
    assert message in capsys.readouterr().err
