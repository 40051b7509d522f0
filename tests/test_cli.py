"""End-to-end CLI tests covering CSV-to-warehouse loads, model training and prediction."""

import json
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql_definition,
    make_request,
    make_salary_record,
    table,
    write_csv,
)
from wagemill.cli import main
from wagemill.plans.incremental import RunningSummary
from wagemill.registry import discover_queries
from wagemill.schemas import (
    INGESTED_SALARY_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    REQUEST_SCHEMA,
    SALARY,
    SALARY_SNAPSHOT_SCHEMA,
)
from wagemill.sources.locations import open_table, read_table
from wagemill.streaming.monitors import get_prediction_windows_table


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_command(command):
        return main(
            [arg.format(data=tiny_dir, out=tmp_path) for arg in command.split()]
        )

    return run_command


def test_individual_stages_match_daily_command(spark, run, tmp_path):
    csv_option = "--csv {data}/salary_csv_records.parquet"
    log_option = "--log {data}/new_predictions.parquet"
    database_option = (
        "--salaries jdbc:derby:{out}/db;create=true#job_salaries:salary_in_usd"
    )
    commands = [
        "publish --topic {out}/topic " + csv_option,
        "ingest --topic {out}/topic --quarantine {out}/bad --checkpoint {out}/progress "
        + database_option,
        "snapshot --snapshots {out}/snapshots " + f"{database_option} {log_option}",
        "refresh --snapshots {out}/snapshots --stage {out}/stage --warehouse {out}/stepwise",
        "daily --run-id 1 --topic {out}/other --salaries {out}/salaries --work {out}/work"
        " --warehouse {out}/at_once " + f"{csv_option} {log_option}",
    ]
    assert [run(command) for command in commands] == [0] * 5
    stepwise_df, daily_df = (
        spark.read.parquet(f"{tmp_path}/{name}/salary_data")
        for name in ("stepwise", "at_once")
    )
    assert not daily_df.isEmpty()
    assert_same_rows(stepwise_df, daily_df.toArrow())


def test_batch_and_streaming_predictions_match(spark, run, tmp_path):
    input_options = " --requests {data}/prediction_requests.parquet --model {out}/model"
    common_options = input_options + " --log {out}/log --quarantine {out}/bad"
    assert (
        run("train --salaries {data}/job_salaries.parquet --model {out}/model --robust")
        == 0
    )
    assert run("predict --run-id 1 --replies {out}/batch" + common_options) == 0
    assert (
        run(
            "answer --checkpoint {out}/progress --replies {out}/stream" + common_options
        )
        == 0
    )
    batch_df, stream_df = (
        spark.read.parquet(f"{tmp_path}/{name}").drop("load_id")
        for name in ("batch", "stream")
    )
    assert not batch_df.isEmpty()
    assert_same_rows(stream_df, batch_df.toArrow())

    assert run("watch-predictions --output {out}/watch" + input_options) == 0
    windows_df = get_prediction_windows_table(spark, f"{tmp_path}/watch/windows").read()
    assert (
        sum(to_multiset(windows_df, "predictions").elements())
        == 4 * batch_df.filter("error IS NULL").count()
    )


def test_resent_export_merges_idempotently_into_ingested_table(spark, run, tmp_path):
    write_csv(tmp_path / "first.csv", [make_salary_record()])
    write_csv(
        tmp_path / "resent.csv",
        [make_salary_record(), make_salary_record(remote_ratio=50)],
    )
    commands = [
        "publish --csv {out}/first.csv --topic {out}/topic",
        "ingest --topic {out}/topic --salaries {out}/all --quarantine {out}/q --checkpoint {out}/p",
        *["merge --csv {out}/resent.csv --salaries {out}/all"] * 2,
    ]
    assert [run(command) for command in commands] == [0] * 4
    assert to_multiset(spark.read.parquet(f"{tmp_path}/all"), "remote_ratio") == {
        100: 1,
        50: 1,
    }


def read_titles_with_both_readers(spark, folder, schema):
    titles = to_multiset(read_table(spark, str(folder)), "job_title")
    assert (
        to_multiset(open_table(spark, str(folder), schema).read(), "job_title")
        == titles
    )
    return titles


def test_jobs_append_to_plain_parquet_salary_table(spark, run, tmp_path):
    existing_record = make_salary_record(job_title="Old", remote_ratio=33.5)
    resent_record = make_salary_record(job_title="Resent")
    table(spark, [existing_record] * 3, SALARY_SNAPSHOT_SCHEMA).write.parquet(
        f"{tmp_path}/all"
    )
    write_csv(tmp_path / "new.csv", [make_salary_record(job_title="New")])
    write_csv(
        tmp_path / "resent.csv", [existing_record, existing_record, resent_record]
    )
    commands = [
        "merge --csv {out}/resent.csv --salaries {out}/all",
        "daily --run-id 1 --csv {out}/new.csv --topic {out}/topic --salaries {out}/all"
        " --log {data}/new_predictions.parquet --work {out}/work --warehouse {out}",
        "ingest --topic {out}/topic --salaries {out}/all --quarantine {out}/q --checkpoint {out}/p",
    ]
    assert [run(command) for command in commands] == [0] * 3
    warehouse_df = spark.read.parquet(f"{tmp_path}/salary_data")
    assert to_multiset(warehouse_df, "job_title") == {"Old": 3, "Resent": 1, "New": 1}

    table(spark, [make_salary_record()], SALARY).write.parquet(
        f"{tmp_path}/all/load_id=unfinished"
    )
    (tmp_path / "all" / "load_id=unfinished" / "_SUCCESS").unlink()
    stored_titles = read_titles_with_both_readers(
        spark, tmp_path / "all", INGESTED_SALARY_SCHEMA
    )
    assert stored_titles == {"Old": 3, "Resent": 1, "New": 2}


@pytest.mark.parametrize("partitions", [None, ["work_year"]])
def test_predictions_append_to_plain_parquet_log(spark, run, tmp_path, partitions):
    log_df = table(
        spark, [make_salary_record(job_title="Old")] * 5, PREDICTION_LOG_SCHEMA
    )
    log_df.write.parquet(f"{tmp_path}/log", partitionBy=partitions)
    table(spark, [make_request(1, job_title="New")], REQUEST_SCHEMA).write.parquet(
        f"{tmp_path}/requests"
    )
    command = (
        "predict --run-id 1 --requests {out}/requests --model {data} --log {out}/log"
    )
    assert run(command + " --replies {out}/replies --quarantine {out}/bad") == 0
    assert read_titles_with_both_readers(
        spark, tmp_path / "log", PREDICTION_LOG_SCHEMA
    ) == {"Old": 5, "New": 1}
    assert to_multiset(read_table(spark, f"{tmp_path}/log"), "work_year") == {2023: 6}


def test_saved_eleven_feature_model_serves_and_logs_predictions(spark, run, tmp_path):
    salary_by_title = {"Analyst": 60_000, "Architect": 180_000}
    records = [
        make_salary_record(job_title=title, salary_in_usd=salary)
        for title, salary in salary_by_title.items()
    ]
    table(spark, records * 200, SALARY).write.parquet(f"{tmp_path}/salaries")
    requests = [
        make_request(n, job_title=title) for n, title in enumerate(salary_by_title)
    ]
    requests += [make_request(2, work_year="soon"), make_request(3, body="{}")]
    table(spark, requests, REQUEST_SCHEMA).write.parquet(f"{tmp_path}/requests")

    common_options = " --requests {out}/requests --model {out}/model --log {out}/log --quarantine {out}/bad"
    commands = [
        "train --salaries {out}/salaries --model {out}/model"
        " --countries {data}/country_codes.parquet",
        "predict --run-id 1 --replies {out}/batch" + common_options,
        "answer --checkpoint {out}/progress --replies {out}/stream" + common_options,
    ]
    assert [run(command) for command in commands] == [0] * 3
    for name in ("batch", "stream"):
        replies = (
            read_table(spark, f"{tmp_path}/{name}").orderBy("request_id").collect()
        )
        assert [json.loads(row.reply) for row in replies] == [
            *(
                {"predicted_salary": pytest.approx(salary, rel=0.03)}
                for salary in salary_by_title.values()
            ),
            {"error": "Invalid field: work_year"},
            {"error": "Missing field: work_year"},
        ]
    assert to_multiset(read_table(spark, f"{tmp_path}/log"), "job_title") == Counter(
        [*salary_by_title] * 2
    )
    assert to_multiset(read_table(spark, f"{tmp_path}/bad"), "request_id") == {
        2: 2,
        3: 2,
    }


def test_backfill_load_and_summarize(spark, run, tiny_dir, tmp_path):
    assert run("backfill --csv {data}/salary_csv_records.parquet --output {out}") == 0
    assert (
        run("load --run-id 1 --stage {data}/staged_salaries.parquet --warehouse {out}")
        == 0
    )
    assert (
        run("summarize --salaries {data}/job_salaries.parquet --output {out}/summary")
        == 0
    )
    outputs = {
        "csv_backfill": spark.read.parquet(f"{tmp_path}/all_data"),
        "load_by_name": spark.read.parquet(f"{tmp_path}/salary_data"),
        "incremental_summary_merge": RunningSummary(
            spark, f"{tmp_path}/summary"
        ).read(),
    }
    for name, df in outputs.items():
        assert_same_rows(df, run_sql_definition(tiny_dir, name))


def test_queries_are_listed_and_run_by_name(spark, run, tiny_dir, tmp_path, capsys):
    assert run("list") == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())
    assert run("query --name pay_bands --data {data} --output {out}/bands") == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bands"),
        run_sql_definition(tiny_dir, "pay_bands"),
    )


def test_failed_job_reports_error_and_exits_nonzero(run, capsys):
    assert (
        run(
            "refresh --snapshots {out}/none --stage {out}/stage --warehouse {out}/tables"
        )
        == 1
    )
    assert "no Parquet files" in capsys.readouterr().err
