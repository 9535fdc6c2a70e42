from pyspark.sql import functions as F

from emberwatch.llm.batches import BATCH_BYTES, map_batches, use_small_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_map_batches_limits_arrow_batch_size_for_long_texts(spark):
    texts = spark.newSession().range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000))
    sizes = map_batches(
        texts, lambda batches: ([[b.nbytes]] for b in batches), "size long"
    )
    assert BATCH_BYTES / 2 < sizes.agg(F.max("size")).first()[0] < BATCH_BYTES + 200_000


def test_use_small_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    use_small_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
