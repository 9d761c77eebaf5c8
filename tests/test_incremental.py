"""Tests for restarts, reruns and late-arriving data in streams and the monthly refresh."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.support import assert_matches_sql, to_sorted_rows
from tonemill.jobs import vocabulary_refresh
from tonemill.jobs.vocabulary_refresh_sql import INCREMENTAL_VOCABULARY_REFRESH
from tonemill.plans.shared_sql import CSV_RECORDS
from tonemill.streaming import corpus, corpus_sql, runner, traffic, traffic_sql
from tonemill.streaming.merged_table import MergedTable, latest_by_key, sum_by_key

TABLES = samples.edge_case_tables()

STREAMS = {
    "stream_corpus_upsert": (corpus, corpus_sql, "review_csv"),
    "stream_term_counts": (corpus, corpus_sql, "reviews"),
    "stream_label_balance": (corpus, corpus_sql, "reviews"),
    "stream_score_requests": (traffic, traffic_sql, "scoring_requests"),
    "stream_daily_accuracy": (traffic, traffic_sql, "endpoint_replies"),
}


def _crash_before_committing_batch_one(stream, folder, handle):
    """Simulate the worst-case failure: batch 1 is written but not committed to the checkpoint."""

    def handle_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up stop")

    runner.catch_up(stream, folder, handle_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_and_processes_new_files(
    spark, tmp_path, monkeypatch, name
):
    module, sql_module, source = STREAMS[name]
    job, rows = getattr(module, name), TABLES[source]
    static_tables = {
        table: table_rows for table, table_rows in TABLES.items() if table != source
    }
    input_dir = samples.write_tables(tmp_path / "in", **static_tables)
    output_dir = f"{tmp_path}/out"
    for offset in range(3):
        samples.append_table_file(tmp_path / "in", source, rows[offset::4])

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(module, "catch_up", _crash_before_committing_batch_one)
        job(spark, input_dir, output_dir)
    samples.append_table_file(tmp_path / "in", source, rows[3::4])

    assert_matches_sql(
        job(spark, input_dir, output_dir), getattr(sql_module, name.upper()), input_dir
    )


def test_stream_rerun_is_idempotent_and_preserves_quarantine(spark, odd_data, tmp_path):
    first_run_rows = to_sorted_rows(
        traffic.stream_score_requests(spark, odd_data, str(tmp_path))
    )
    assert (
        to_sorted_rows(traffic.stream_score_requests(spark, odd_data, str(tmp_path)))
        == first_run_rows
    )
    assert len(list(tmp_path.glob("scores/batch=*"))) >= runner.MIN_BATCHES
    assert any(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    request_ids = {
        row[0] for row in TABLES["scoring_requests"] if row[2] == "application/json"
    }
    quarantined_ids = [
        row[0] for row in to_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    ]
    assert quarantined_ids == sorted(request_ids - {row[0] for row in first_run_rows})


def test_stream_rejects_modified_single_file_source(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path / "in", reviews=samples.train_reviews("a")
    )
    corpus.stream_label_balance(spark, input_dir, f"{tmp_path}/out")
    samples.write_tables(tmp_path / "in", reviews=samples.train_reviews("a", "b"))
    with pytest.raises(ValueError, match="has changed since this stream read it"):
        corpus.stream_label_balance(spark, input_dir, f"{tmp_path}/out")


def test_daily_accuracy_reads_reviews_once(spark, tmp_path, odd_data, monkeypatch):
    def corrupt_reviews_and_run(stream, folder, handle):
        (tmp_path / "reviews.parquet").write_bytes(b"made up: no longer Parquet")
        runner.catch_up(stream, folder, handle)

    monkeypatch.setattr(traffic, "catch_up", corrupt_reviews_and_run)
    result = traffic.stream_daily_accuracy(
        spark, samples.write_tables(tmp_path, **TABLES)
    )
    assert_matches_sql(result, traffic_sql.STREAM_DAILY_ACCURACY, odd_data)


def test_invalid_records_are_quarantined_and_corpus_can_be_reopened(
    spark, odd_data, tmp_path
):
    result = corpus.stream_corpus_upsert(spark, odd_data, str(tmp_path))
    assert to_sorted_rows(
        corpus.corpus_table(spark, str(tmp_path)).read()
    ) == to_sorted_rows(result)
    invalid_records_sql = f"""WITH {CSV_RECORDS} SELECT record_id, split, status, record
        FROM records JOIN review_csv USING (record_id, split) WHERE status <> 'ok'"""
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("batch"),
        invalid_records_sql,
        odd_data,
    )


def test_large_table_writes_deltas_and_compacts_later(
    spark, tmp_path, large_scale_plans
):
    def open_table():
        return MergedTable(
            spark, str(tmp_path), "id bigint, n bigint", sum_by_key("id")
        )

    table = open_table()
    for batch_id, batch_size in enumerate([20_000, 1, 1, 20_000, 1]):
        table.apply(spark.range(batch_size).selectExpr("id", "1L AS n"), batch_id)
        assert open_table().read().where("id = 0").first().n == batch_id + 1
    commit_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert commit_types == ["snapshot", "changes", "changes", "changes", "snapshot"]


def test_table_deletes_only_its_own_directories_and_ignores_uncommitted_ones(
    spark, tmp_path
):
    def open_table():
        return MergedTable(
            spark, str(tmp_path), "id bigint, v int", latest_by_key(["id"], "v")
        )

    def make_batch(version):
        return spark.range(1).selectExpr("id", f"{version} AS v")

    open_table().apply(make_batch(5), 0)
    # Simulate the directory left by a batch that crashed before writing its commit marker.
    make_batch(99).write.parquet(f"{tmp_path}/000000000001-snapshot-dead")
    existing_dirs = set(tmp_path.iterdir())
    table = open_table()
    for batch_id in range(1, 5):
        table.apply(make_batch(batch_id), batch_id)
    assert to_sorted_rows(table.read()) == [(0, 5)]
    assert len(set(tmp_path.iterdir()) - existing_dirs) == 2 and existing_dirs < set(
        tmp_path.iterdir()
    )


def test_monthly_refresh_recomputes_only_changed_months(spark, tmp_path):
    def make_review(review_id, month):
        return review_id, 1, "train", datetime(2024, month, 9), f"film month{month}", 1

    def refresh_and_list_january_files():
        result = vocabulary_refresh.incremental_vocabulary_refresh(
            spark, input_dir, str(output_dir)
        )
        assert_matches_sql(result, INCREMENTAL_VOCABULARY_REFRESH, input_dir)
        return set(output_dir.glob(f"{date(2024, 1, 1)}/totals/part-*"))

    input_dir = samples.write_tables(tmp_path / "in", stop_words=[])
    output_dir = tmp_path / "out"
    samples.append_table_file(
        tmp_path / "in", "reviews", [make_review(i, 1 + i % 2) for i in range(9)]
    )
    january_files = refresh_and_list_january_files()
    assert refresh_and_list_january_files() == january_files
    samples.append_table_file(
        tmp_path / "in", "reviews", [make_review(20, 4), make_review(21, 2)]
    )
    assert refresh_and_list_january_files() == january_files
    samples.write_tables(tmp_path / "in", stop_words=[("film", "general")])
    assert refresh_and_list_january_files() == january_files


def test_monthly_refresh_detects_updated_review_text(spark, tmp_path):
    for word in ("before", "afterwards"):
        input_dir = samples.write_tables(
            tmp_path / "in", reviews=samples.train_reviews(*[word] * 5), stop_words=[]
        )
        result = vocabulary_refresh.incremental_vocabulary_refresh(
            spark, input_dir, f"{tmp_path}/out"
        )
        assert [row.term for row in result.collect()] == [word]
