"""Every job gives the same rows when its work is split differently and its executor keeps losing all it holds."""

import random

import pytest

from chartlake.llm import jobs
from tests.llm.corpora import generate_text, generate_repetitive_texts, table
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, collect_dicts, settings

ALTERNATE_PARTITIONING_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.minPartitionNum": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

# Sums of floating-point numbers, whose last digits depend on the order of the rows.
ROUNDED_COLUMNS = {
    jobs.quality_scores: ("evidence", "host_rate", "path_rate", "quality"),
    jobs.document_languages: ("score", "languages"),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """All texts, pages and the token in them are made up."""
    rng = random.Random(13)
    folder = tmp_path_factory.mktemp("recovery")
    item = generate_text(rng, 30)
    texts = list(enumerate([*generate_repetitive_texts(13), f"{item} token=madeup123"]))
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string",
            [
                (doc, text, "aa" if (text or "").isascii() else "bb", f"site{doc % 5}")
                for doc, text in texts
            ],
        ),
        "labels": (
            "doc_id long, quality int",
            [(doc, int("\n" not in (text or ""))) for doc, text in texts[::2]],
        ),
        "benchmark": ("item_id long, text string", [(1, item)]),
        "pages": (
            "page_id long, url string, html string",
            [(doc, None, f"<main><p>{text}") for doc, text in texts],
        ),
        "embeddings": (
            "vec_id long, embedding array<float>",
            [
                (vector, [rng.randrange(-2, 3) / 2 for _ in range(4)])
                for vector in range(400)
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def simulate_executor_loss(spark):
    """Forget every shuffle file and cached block, as Spark does with those of an executor that died."""
    context = spark.sparkContext._jsc
    executor = context.sc().env()
    executor.mapOutputTracker().removeOutputsOnExecutor(executor.executorId())
    for cached in context.getPersistentRDDs():
        executor.blockManager().master().removeRdd(cached, True)


def test_the_loss_makes_finished_tasks_run_again(spark):
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        runs.add(1)
        yield from batches

    shuffled = (
        spark.range(10, numPartitions=1)
        .mapInArrow(counted, "id long")
        .repartition(2, "id")
    )
    assert shuffled.collect() == shuffled.collect() and runs.value == 1
    simulate_executor_loss(spark)
    assert len(shuffled.collect()) == 10 and runs.value == 2


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_a_job_survives_a_loss_after_each_of_its_checkpoints(
    spark, data_dir, monkeypatch, job
):
    undisturbed = job(spark, data_dir).drop(*ROUNDED_COLUMNS.get(job, ()))
    expected = collect_dicts(undisturbed)
    checkpoint = type(undisturbed).checkpoint

    def checkpoint_then_lose(rows):
        saved = checkpoint(rows)
        simulate_executor_loss(spark)
        return saved

    monkeypatch.setattr(type(undisturbed), "checkpoint", checkpoint_then_lose)
    with settings(spark, ALTERNATE_PARTITIONING_SETTINGS):
        disturbed = job(spark, data_dir).select(*undisturbed.columns)
        assert_same_rows(disturbed, expected)
        simulate_executor_loss(spark)
        assert_same_rows(disturbed, expected)
    assert expected
